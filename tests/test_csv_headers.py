"""Tests for header detection in CSV files that span multiple partitions."""

from smogmill.session import session_defaults
from smogmill.sources.csv_files import read_csv
from tests.support import as_tuples, get_physical_plan


def test_detects_headers_in_split_files_without_sorting(spark, tmp_path, monkeypatch):
    for name, header in {
        "one": "a,b",
        "two": '"a","b"',
        "three": "b,a",
        "four": "b,a",
    }.items():
        (tmp_path / f"{name}.csv").write_text(f"{header}\n" + "1,2\n" * 500)
    df_class, plans = type(spark.range(0)), []
    real_collect = df_class.collect

    def collect_spy(df):
        plans.append(get_physical_plan(df))
        return real_collect(df)

    monkeypatch.setattr(df_class, "collect", collect_spy)
    with session_defaults(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        csv_df = read_csv(spark, str(tmp_path))
    assert plans and not any("Sort" in plan for plan in plans)
    assert as_tuples(
        csv_df.groupBy("a", "b", "header").count(), "a", "b", "header", "count"
    ) == [
        ("1", "2", ["a", "b"], 1_000),
        ("2", "1", ["b", "a"], 1_000),
    ]
