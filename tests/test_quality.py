"""Tests for data quality audits and sensor fault detection on stored readings."""

import math
import zlib
from datetime import timedelta

from smogmill.plans import quality
from smogmill.plans.quality import sql
from smogmill.plans.quality.audits import (
    find_upper_limit_losses,
    publish_screened_readings,
)
from smogmill.sources.schemas import SERIES_KEY
from smogmill.sources.tables import read_table
from tests import brute_force
from tests.samples import reading
from tests.support import (
    EPOCH,
    as_tuples,
    assert_matches_sql,
    assert_same_rows,
    parametrize_queries,
    create_df,
    group_rows,
    fetch_sql_rows,
)

VALID_READINGS_SQL = "FROM measurements WHERE value BETWEEN 0 AND 1000"


@parametrize_queries(
    {
        quality.co_range_losses: sql.CO_RANGE_LOSSES,
        quality.daily_completeness: sql.DAILY_COMPLETENESS,
        quality.outlier_audit: sql.OUTLIER_AUDIT,
        quality.reading_gaps: sql.READING_GAPS,
        quality.refetch_ranges: sql.REFETCH_RANGES,
        quality.robust_spikes: sql.ROBUST_SPIKES,
        quality.stuck_sensor_runs: sql.STUCK_SENSOR_RUNS,
    }
)
def test_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(spark, data_dir, query, sql)


def test_sigma_clipped_means_match_brute_force(spark, data_dir):
    columns = (*SERIES_KEY, "readings", "kept", "rounds", "clipped_mean", "max_kept")
    expected = [
        dict(
            zip(
                columns,
                series_key + brute_force.sigma_clip([row["value"] for row in rows]),
            )
        )
        for series_key, rows in group_rows(
            fetch_sql_rows(VALID_READINGS_SQL, data_dir), *SERIES_KEY
        ).items()
    ]
    assert_same_rows(quality.sigma_clipped_means(spark, data_dir), expected)


def compute_row_checksum(row):
    value = row["value"]
    scaled_value = (
        math.floor(value * 1000) if value is not None and abs(value) <= 1e9 else None
    )
    epoch_ms = (row["measure_date"] - EPOCH) // timedelta(milliseconds=1)
    fields = [*(row[name] for name in SERIES_KEY), epoch_ms, scaled_value]
    return zlib.crc32(
        "|".join("" if field is None else str(field) for field in fields).encode()
    )


def test_checksums_match_zlib(spark, data_dir):
    readings = fetch_sql_rows(
        "SELECT *, measure_date::DATE AS day FROM measurements", data_dir
    )
    expected = []
    for (station_id, day), rows in group_rows(readings, "station_id", "day").items():
        checksum = 0
        for row in rows:
            checksum ^= compute_row_checksum(row)
        expected.append(
            {
                "station_id": station_id,
                "day": day,
                "readings": len(rows),
                "checksum": f"{checksum:x}",
            }
        )
    assert_same_rows(quality.station_day_checksums(spark, data_dir), expected)


def test_screened_readings_are_partitioned_by_verdict(spark, warehouse, odd_dir):
    readings_df = read_table(spark, odd_dir, "measurements")
    folder = warehouse.folder("screened")
    assert_same_rows(
        publish_screened_readings(readings_df, folder).drop("verdict"), readings_df
    )
    valid_df = spark.read.parquet(f"{folder.latest()}/verdict=kept")
    assert_same_rows(valid_df, fetch_sql_rows(VALID_READINGS_SQL, odd_dir))


def test_range_filter_can_hide_daily_co_exceedance(spark):
    values = {"10:00": 1000.0, "11:00": 9000.0, "12:00": 99999.0}
    rows = [
        reading(f"2024-04-01 {time}", value, parameter="co")
        for time, value in values.items()
    ]
    losses_df = find_upper_limit_losses(create_df(spark, "measurements", rows))
    assert as_tuples(losses_df, "kept_mean", "full_mean", "hides_exceedance") == [
        (1000, 5000, True)
    ]
