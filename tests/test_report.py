"""Tests for the series, charts and extracts published for each report date."""

import json
import re
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from smogmill.plans import report
from smogmill.plans.report import sql
from smogmill.plans.report.charts import run_chart_report, build_station_charts
from smogmill.plans.report.extracts import publish_sorted_export
from smogmill.plans.report.series import DropFolder, run_report
from smogmill.sources.tables import read_table
from tests.interruptions import stopped_at_write
from tests.samples import daily_row
from tests.support import (
    as_dicts,
    assert_matches_sql,
    assert_same_rows,
    parametrize_queries,
    create_df,
    parse_date,
    run_sql,
)

MONDAY = parse_date("2024-04-08")
TUESDAY = parse_date("2024-04-09")


@parametrize_queries(
    {
        report.report_sorted_export: sql.REPORT_SORTED_EXPORT,
        report.report_station_parameter_grid: sql.REPORT_STATION_PARAMETER_GRID,
        report.report_unit_audit: sql.REPORT_UNIT_AUDIT,
        report.short_list_series: sql.SHORT_LIST_SERIES,
        report.station_report: sql.STATION_REPORT,
    }
)
def test_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(spark, data_dir, query, sql)


@pytest.fixture
def drop(spark, tmp_path):
    return DropFolder(spark, tmp_path / "drop")


def read_in_file_order(folder, *columns):
    files = sorted(Path(folder.latest()).glob("*.parquet"))
    assert len(files) > 1
    rows = (row for file in files for row in as_dicts(pq.read_table(file)))
    return [tuple(row[name] for name in columns) for row in rows]


def test_rerun_atomically_overwrites_only_its_report_date(spark, drop):
    def publish(report_date, value):
        run_report(
            create_df(spark, "daily_averages", [daily_row("2024-04-01", value)]),
            drop,
            report_date,
        )

    publish(MONDAY, 1.0)
    publish(TUESDAY, 2.0)
    publish(TUESDAY, 3.0)
    with stopped_at_write(1):
        publish(TUESDAY, 4.0)
    assert [row.avg_value for row in drop.read_series(MONDAY).collect()] == [1]
    assert [row.avg_value for row in drop.read_series(TUESDAY).collect()] == [3]


@pytest.mark.usefixtures("many_partitions")
def test_series_are_written_sorted_with_summary_counts(spark, drop, odd_dir):
    run_report(read_table(spark, odd_dir, "daily_averages"), drop, MONDAY)
    folder = drop.part(MONDAY, "series")
    points = read_in_file_order(folder, "station_id", "parameter", "day")
    assert points == sorted(points)
    assert json.loads(Path(folder.latest(), "_summary.json").read_text()) == {
        "rows": len(points),
        "stations": len({station_id for station_id, _, _ in points}),
        "parameters": len({parameter for _, parameter, _ in points}),
    }


@pytest.mark.usefixtures("many_partitions")
def test_export_row_order_follows_file_name_order(spark, drop, odd_dir):
    folder = drop.part(MONDAY, "export")
    row_count = publish_sorted_export(
        read_table(spark, odd_dir, "daily_averages"), folder
    ).count()
    assert read_in_file_order(folder, "row_no") == [(i + 1,) for i in range(row_count)]


def test_charts_render_all_series_norm_lines_and_points(spark, data_dir):
    actual = []
    for chart in as_dicts(report.station_chart_pages(spark, data_dir)):
        figure = ElementTree.fromstring(chart["html"])
        paths = [path.get("d") for path in figure.iter("path")]
        counts = {
            "lines": len(figure.findall("table/tr[@class]")),
            "norm_lines": len(figure.findall("svg/line[@stroke-dasharray]")),
            "point_count": len(re.findall("[ML]", "".join(paths))),
        }
        assert figure.findtext("figcaption") == chart["title"]
        assert counts.items() <= chart.items()
        actual.append({"station_id": chart["station_id"]} | counts)
    assert_same_rows(actual, run_sql(sql.CHART_CONTENTS, data_dir))


def test_series_shares_scale_with_norm_line_and_breaks_at_missing_day(spark):
    values = {
        "2024-04-01": 5.0,
        "2024-04-02": 15.0,
        "2024-04-03": None,
        "2024-04-04": 50.0,
    }
    daily_df = create_df(
        spark, "daily_averages", [daily_row(*point) for point in values.items()]
    )
    figure = ElementTree.fromstring(build_station_charts(daily_df).first().html)
    commands, xs, ys = zip(
        *re.findall(r"([ML])([\d.]+) ([\d.]+)", figure.find("svg/path").get("d"))
    )
    assert commands == ("M", "L", "M")
    assert float(xs[0]) < float(xs[1]) < float(xs[2])
    assert float(ys[0]) > float(ys[1]) > float(ys[2])
    assert ys[1] == figure.find("svg/line[@stroke-dasharray]").get("y1")


@pytest.mark.usefixtures("many_partitions")
def test_index_links_to_all_charts_in_station_order_and_pages_link_back(
    spark, drop, odd_dir
):
    def extract_links(file):
        return [
            (a.text, *a.get("href").partition("#")[::2])
            for a in ElementTree.parse(file).iter("a")
        ]

    daily_df = read_table(spark, odd_dir, "daily_averages")
    charts_df = run_chart_report(
        daily_df, drop, MONDAY, charts_per_page=3, stations_per_list=4
    )
    index = Path(drop.part(MONDAY, "charts").latest(), "index.html")
    titles, pages = [], set()
    for station_list in (
        index.parent / target for _, target, _ in extract_links(index)
    ):
        for title, target, anchor in extract_links(station_list)[1:]:
            page = (station_list.parent / target).resolve()
            assert (
                ElementTree.parse(page).findtext(f".//*[@id='{anchor}']//figcaption")
                == title
            )
            assert (page.parent / extract_links(page)[0][1]).samefile(index)
            titles.append(title)
            pages.add(page)
    assert titles == [
        chart.title for chart in charts_df.orderBy("station_id").collect()
    ]
    assert len(pages) == 3 and len(extract_links(index)) > 1
