"""Audit the stored readings for range check failures, missing data and changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    floor,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    unix_millis,
    when,
)

from smogmill.functions.instants import (
    MICROS_PER_HOUR,
    micros_between,
    utc_day,
    utc_hour,
)
from smogmill.functions.pollutants import (
    GUIDELINE_LEVELS,
    MAX_VALUE_OVERRIDES,
    micrograms_factor,
)
from smogmill.functions.text import compute_crc32, to_lower_hex
from smogmill.functions.values import (
    FAULT_CODES,
    RANGE_STATUSES,
    in_range,
    get_range_status,
)
from smogmill.operators.timeseries import find_gaps, merge_intervals
from smogmill.plans.series import POLLUTANT_KEY
from smogmill.sources.folders import VersionedFolder
from smogmill.sources.tables import read_table
from smogmill.sources.warehouse import Warehouse

MIN_HOURS_FOR_COMPLETE_DAY = 18
MAX_CHECKSUMMED_VALUE = 1e9


def publish_screened_readings(
    readings: DataFrame, folder: VersionedFolder
) -> DataFrame:
    """Write in-range and rejected readings in one pass, partitioned by ``verdict``."""
    screened = readings.withColumn("verdict", get_range_status(col("value")))
    return folder.publish_rows(screened, partition_by="verdict")


def count_verdicts(screened: DataFrame) -> DataFrame:
    """Count rows by range status, with the in-range min and max, per station and parameter."""
    range_status = col("verdict")
    # Adding zero normalizes -0.0 to 0.
    in_range_value = when(range_status == "kept", col("value") + lit(0).cast("float"))
    return screened.groupBy(*POLLUTANT_KEY).agg(
        count("*").alias("readings"),
        *(count_if(range_status == name).alias(name) for name in RANGE_STATUSES),
        F.min(in_range_value).alias("min_kept"),
        F.max(in_range_value).alias("max_kept"),
    )


def find_upper_limit_losses(
    readings: DataFrame,
    pollutant: str = "co",
    fault_codes: Sequence[float] = FAULT_CODES,
) -> DataFrame:
    """Find station-days on which the range check rejects high but physically plausible readings.

    ``kept_mean`` excludes those readings and ``full_mean`` includes them, both in µg/m³.
    ``hides_exceedance`` is true if only the full mean exceeds the guideline. ``fault_codes`` are
    sentinel values and are excluded from all aggregates.
    """
    value = col("value")
    guideline = GUIDELINE_LEVELS[pollutant]
    micrograms = value.cast("double") * micrograms_factor(lit(pollutant), col("unit"))
    hides_exceedance = (col("full_mean") > guideline) & (
        coalesce("kept_mean", lit(0)) <= guideline
    )
    return (
        readings.filter(
            (col("parameter") == pollutant) & ~value.isin(list(fault_codes))
        )
        .filter(in_range(micrograms, high=MAX_VALUE_OVERRIDES[pollutant]))
        .groupBy("station_id", utc_day(col("measure_date")).alias("day"))
        .agg(
            count("*").alias("readings"),
            count_if(~in_range(value)).alias("dropped"),
            avg(when(in_range(value), micrograms)).alias("kept_mean"),
            avg(micrograms).alias("full_mean"),
        )
        .filter(col("dropped") > 0)
        .withColumn("hides_exceedance", hides_exceedance)
    )


def compute_daily_completeness(
    readings: DataFrame, min_hours: int = MIN_HOURS_FOR_COMPLETE_DAY
) -> DataFrame:
    """Count hours with an in-range value per station and parameter, for every day in the table.

    Each day's hours are aggregated into a bitmask. The number of calendar days bounds the size of
    both the day list sent to every task and the map collected for each station-parameter pair.
    """
    timestamp = col("measure_date")
    hours = col("hours")
    dated_readings = readings.withColumns(
        {"day": utc_day(timestamp), "hour": utc_hour(timestamp)}
    )
    all_days = dated_readings.select("day").distinct().agg(collect_list("day")).scalar()
    hour_bit = when(in_range(col("value")), expr("shiftleft(1, hour)")).otherwise(0)
    status = when(hours >= min_hours, "complete").when(hours > 0, "partial")
    return (
        dated_readings.filter(col("parameter").isNotNull())
        .groupBy(*POLLUTANT_KEY, "day")
        .agg(bit_count(bit_or(hour_bit)).alias("hours"))
        .groupBy(*POLLUTANT_KEY)
        .agg(map_from_entries(collect_list(struct("day", hours))).alias("by_day"))
        .withColumn("day", explode(all_days))
        .withColumn("hours", coalesce(try_element_at("by_day", "day"), lit(0)))
        .select(
            *POLLUTANT_KEY, "day", hours, status.otherwise("missing").alias("status")
        )
    )


def find_hourly_gaps(readings: DataFrame) -> DataFrame:
    """Find gaps of more than an hour between consecutive readings per station and parameter."""
    readings_with_parameter = readings.filter(col("parameter").isNotNull())
    gap_hours = micros_between(col("gap_start"), col("gap_end")) / MICROS_PER_HOUR
    gaps = find_gaps(
        readings_with_parameter, POLLUTANT_KEY, "measure_date", MICROS_PER_HOUR
    )
    return gaps.withColumn("missing_hours", ceil(gap_hours) - 1)


def compute_refetch_ranges(readings: DataFrame) -> DataFrame:
    """Merge each station's gaps across all parameters into non-overlapping time ranges.

    Downloads are requested per station, not per parameter, and an outage affects all parameters.
    """
    ranges = merge_intervals(
        find_hourly_gaps(readings), ["station_id"], "gap_start", "gap_end"
    )
    return ranges.toDF("station_id", "fetch_from", "fetch_to", "gaps")


def compute_daily_checksums(readings: DataFrame) -> DataFrame:
    """Compute an order-independent checksum per station-day as the XOR of each row's CRC-32."""
    value = col("value").cast("double")
    scaled_value = when(F.abs(value) <= MAX_CHECKSUMMED_VALUE, floor(value * 1000))
    fields = [
        *map(col, (*POLLUTANT_KEY, "unit")),
        unix_millis("measure_date"),
        scaled_value,
    ]
    serialized_row = concat_ws(
        "|", *(coalesce(field.cast("string"), lit("")) for field in fields)
    )
    return readings.groupBy(
        "station_id", utc_day(col("measure_date")).alias("day")
    ).agg(
        count("*").alias("readings"),
        to_lower_hex(bit_xor(compute_crc32(serialized_row))).alias("checksum"),
    )


def outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the readings partitioned by range status and summarize the range check results.

    Returns one row per station and parameter, with a count for each status and the minimum and
    maximum in-range values.
    """
    folder = Warehouse.for_one_run(spark, "audit").folder("screened_readings")
    readings = read_table(spark, data_dir, "measurements")
    return count_verdicts(publish_screened_readings(readings, folder))


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly coverage as a measure of each daily mean's reliability.

    Returns one row per station, parameter and day in the table, even without data. A day is
    ``complete`` with in-range values in at least 18 hours, otherwise ``partial`` or ``missing``.
    """
    return compute_daily_completeness(read_table(spark, data_dir, "measurements"))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour in the readings of each station and parameter.

    Returns one row per gap, with the timestamps of the surrounding readings and ``missing_hours``.
    """
    return find_hourly_gaps(read_table(spark, data_dir, "measurements"))


def refetch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each station's gaps into the fewest download ranges needed to backfill them.

    Returns one row per time range, with the number of ``gaps`` it covers across all parameters.
    """
    return compute_refetch_ranges(read_table(spark, data_dir, "measurements"))


def co_range_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where co is understated because the range check's upper limit is below its guideline.

    Returns one row per station-day on which plausible readings were rejected, with the mean
    including and excluding those readings.
    """
    return find_upper_limit_losses(read_table(spark, data_dir, "measurements"))


def station_day_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute checksums for reconciling two copies of the readings without transferring them.

    Returns one row per station and UTC day, with the reading count and a checksum that is
    independent of row order.
    """
    return compute_daily_checksums(read_table(spark, data_dir, "measurements"))
