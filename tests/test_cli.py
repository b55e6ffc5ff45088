"""End-to-end CLI tests, from raw files to the published report. All stations are fictional."""

import json

import pytest

from smogmill.cli import main, parse_args
from smogmill.plans.report.series import DropFolder
from smogmill.sources.warehouse import Warehouse
from tests.interruptions import stopped_at_write
from tests.samples import make_feed_record, make_payload
from tests.support import as_tuples, parse_date, read_saved_watermarks


@pytest.fixture
def site(spark, tmp_path, monkeypatch):
    """Create a directory with a feed and a catalogue, and set the path environment variables."""
    for name in ("warehouse", "feed", "drop"):
        monkeypatch.setenv(f"SMOGMILL_{name.upper()}", str(tmp_path / name))
    locations = [
        {"id": 1, "name": "Żory; rynek", "locality": "Żory", "country_id": 77},
        {"id": 2, "name": "Gdańsk", "locality": "Gdańsk", "country_id": 77},
    ]
    write_json_lines(tmp_path / "catalogue" / "1.json", locations)
    write_json_lines(tmp_path / "catalogue" / "2.json", [])
    write_json_lines(
        tmp_path / "feed" / "noon.json",
        make_feed_record(1, "2024-04-07T10:00:00Z", "10"),
        make_feed_record(2, "2024-04-08T10:00:00Z", "20"),
        make_feed_record(3, "2024-04-08T11:00:00Z", "40"),
        make_feed_record(4, "2024-04-08T11:00:00Z", "50", station_id="2"),
    )
    return tmp_path


def write_json_lines(path, *documents):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(json.dumps(document, default=str) for document in documents)
    )


def run_cli(*args):
    assert main([str(arg) for arg in args]) == 0


def test_pipeline_builds_report_from_raw_files(spark, site, caplog):
    write_json_lines(
        site / "pages/station_id=1/run_no=1/1.json",
        [make_payload("2020-01-01T00:00:00Z", 5)],
    )
    write_json_lines(site / "marks.json", {"1": "2024-04-08T00:00:00Z"})
    run_cli("discover", "--catalogue", site / "catalogue")
    run_cli("load", "--checkpoint", site / "marks.json")
    run_cli("backfill", "--pages", site / "pages")
    run_cli("ingest")
    run_cli("aggregate")
    run_cli("report", "--date", "2024-04-09")

    series_df = DropFolder(spark, site / "drop").read_series(parse_date("2024-04-09"))
    assert as_tuples(series_df, "title", "day", "avg_value") == [
        ("Żory; rynek (ID: 1)", parse_date("2020-01-01"), 5),
        ("Żory; rynek (ID: 1)", parse_date("2024-04-08"), 30),
    ]
    assert (
        site / "drop/air_quality_report_2024-04-09/charts/v00000001/index.html"
    ).exists()
    assert read_saved_watermarks(Warehouse(spark, site / "warehouse")) == {
        "1": "2024-04-08T11:00:00Z"
    }
    assert "'avg_value': 30.0" in caplog.text


def test_cycle_accepts_manual_station_list(spark, site):
    (site / "list.csv").write_text("# watched\n2;Two\n")
    run_cli("cycle", "--stations", site / "list.csv", "--date", "2024-04-09")
    series_df = DropFolder(spark, site / "drop").read_series(parse_date("2024-04-09"))
    assert as_tuples(series_df, "name", "avg_value") == [("Two", 50)]


def test_stream_ingests_new_files_and_retains_superseded_versions(spark, site, capsys):
    run_cli("discover", "--catalogue", site / "catalogue", "--localities", "Gdańsk")
    run_cli("stream", "readings")
    write_json_lines(
        site / "feed" / "later.json",
        make_feed_record(5, "2024-04-08T11:00:00Z", "55", station_id="2"),
    )
    run_cli("stream", "readings")
    assert as_tuples(Warehouse(spark, site / "warehouse").readings.read(), "value") == [
        (55,)
    ]

    run_cli("superseded")
    superseded_paths = capsys.readouterr().out.splitlines()
    assert f"{site}/warehouse/readings/v00000001" in superseded_paths
    assert not any("v00000002" in path for path in superseded_paths)


def test_ingest_after_rewind_recovers_records_skipped_by_bad_watermark(spark, site):
    write_json_lines(site / "marks.json", {"1": "2030-01-01T00:00:00Z"})
    (site / "list.csv").write_text("1;One\n")
    run_cli("load", "--checkpoint", site / "marks.json")
    run_cli("rewind")
    assert read_saved_watermarks(Warehouse(spark, site / "warehouse")) == {
        "1": "2030-01-01T00:00:00Z"
    }
    run_cli("rewind", "--restart-empty")
    run_cli("ingest", "--stations", site / "list.csv", "--refresh-daily")
    daily_df = Warehouse(spark, site / "warehouse").daily.read()
    assert as_tuples(daily_df, "avg_value") == [(10,), (30,)]


@pytest.mark.parametrize("write", [3, 4])
def test_interrupted_ingest_refreshes_all_affected_days_on_retry(spark, site, write):
    (site / "list.csv").write_text("1;One\n")
    args = parse_args(
        ["ingest", "--stations", str(site / "list.csv"), "--refresh-daily"]
    )
    with stopped_at_write(write):
        args.job(spark, args)
    args.job(spark, args)
    daily_df = Warehouse(spark, site / "warehouse").daily.read()
    assert as_tuples(daily_df, "avg_value") == [(10,), (30,)]


def test_station_history_and_daily_csv_export_import(spark, site):
    (site / "list.csv").write_text("1;One\n2;Two\n")
    run_cli("ingest", "--stations", site / "list.csv", "--refresh-daily")
    run_cli(
        "history",
        "1",
        "--start",
        "2024-04-07T10:00",
        "--end",
        "2024-04-08T13:00+02:00",
        "--out",
        site / "one",
    )
    assert as_tuples(
        spark.read.parquet(str(site / "one/v00000001")), "row_no", "value"
    ) == [(1, 20), (2, 10)]

    run_cli(
        "export",
        "--out",
        site / "csv",
        "--match",
        "regex",
        "--keep",
        "[^n]",
        "--remove",
        "un",
    )
    run_cli("load", "--warehouse", site / "copy", "--daily-csv", site / "csv")
    imported_df = Warehouse(spark, site / "copy").daily.read()
    assert as_tuples(imported_df, "name", "unit", "avg_value") == [
        (None, None, mean) for mean in (10, 30, 50)
    ]


def test_runs_query_by_name(spark, odd_dir, tmp_path):
    run_cli("query", "checkpoint_audit", "--data", odd_dir, "--out", tmp_path)
    assert "drift_seconds" in spark.read.parquet(str(tmp_path / "v00000001")).columns


@pytest.mark.parametrize("job", ["ingest", "aggregate", "report"])
def test_missing_required_option_exits_with_usage_error(job, monkeypatch, capsys):
    monkeypatch.delenv("SMOGMILL_WAREHOUSE", raising=False)
    with pytest.raises(SystemExit, match="2"):
        main([job])
    assert "required: --warehouse" in capsys.readouterr().err


def test_failures_are_logged_and_return_nonzero_exit_code(site, caplog):
    assert main(["ingest"]) == 2
    assert "there is no station list" in caplog.text
    (site / "catalogue" / "3.json").write_text('[{"id": 3, "na')
    assert main(["discover", "--catalogue", str(site / "catalogue")]) == 1
    assert "discover failed" in caplog.text
