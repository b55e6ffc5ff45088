"""Network-wide aggregations over low-cardinality keys with very large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_float,
    kll_sketch_agg_float,
    kll_sketch_get_quantile_float,
    lit,
    row_number,
    trunc,
    unix_date,
    weekday,
    when,
    xxhash64,
)

from smogmill.functions.instants import utc_day, utc_hour
from smogmill.operators.keyed import join_on_keys
from smogmill.operators.quantiles import (
    rank_for_percentile,
    value_counts,
    get_values_at_ranks,
)
from smogmill.plans.catalogue.crawls import get_latest_records
from smogmill.plans.series import (
    POLLUTANT_KEY,
    compute_daily_values,
    filter_microgram_rows,
    filter_in_range_readings,
)
from smogmill.sources.tables import read_table

# At this size the KLL sketch has a rank error below 0.1% with 99% confidence.
QUANTILE_SKETCH_SIZE = 3000
# 2^14 registers give the HyperLogLog sketch a standard error of about 0.8%.
SKETCH_PRECISION = 14


def aggregate_station_months(daily_averages: DataFrame) -> DataFrame:
    """Count and sum the daily values in µg/m³ per station, parameter and month."""
    return (
        compute_daily_values(filter_microgram_rows(daily_averages))
        .groupBy(*POLLUTANT_KEY, trunc("day", "month").alias("month"))
        .agg(count("*").alias("days"), F.sum("day_value").alias("total"))
    )


def rank_worst_stations(
    daily_averages: DataFrame, top_n: int = 10, min_days: int = 20
) -> DataFrame:
    """Return the ``top_n`` stations by monthly mean; each task shuffles only its local top N."""
    rank_window = Window.partitionBy("parameter", "month").orderBy(
        desc("monthly_mean"), "station_id"
    )
    return (
        aggregate_station_months(daily_averages)
        .filter(col("days") >= min_days)
        .withColumn("monthly_mean", col("total") / col("days"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .withColumn("days", col("days").cast("int"))
        .select("parameter", "month", "place", "station_id", "monthly_mean", "days")
    )


def compute_area_means(daily_averages: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Roll up daily values to monthly means per locality, per country and across all stations."""
    station_areas = get_latest_records(catalogue, "country_id", "locality").select(
        col("id").cast("string").alias("station_id"), "country_id", "locality"
    )
    base_keys = ["parameter", "month"]
    grouping_sets = [
        base_keys,
        [*base_keys, "country_id"],
        [*base_keys, "country_id", "locality"],
    ]
    scope = (
        when(grouping("country_id") == 1, "all")
        .when(grouping("locality") == 1, "country")
        .otherwise("locality")
    )
    agg_exprs = {
        "stations": count("*"),
        "station_days": F.sum("days"),
        "mean_value": F.sum("total") / F.sum("days"),
    }
    return (
        aggregate_station_months(daily_averages)
        .join(station_areas, "station_id", "left")
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            scope.alias("scope"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        .select(*base_keys, "scope", "country_id", "locality", *agg_exprs)
    )


def compute_weekly_profile(readings: DataFrame) -> DataFrame:
    """Compute the mean and the exact p50 and p95 per parameter, unit, weekday and UTC hour."""
    timestamp = col("measure_date")
    keys = ["parameter", "unit", "weekday", "hour"]
    binned_readings = filter_in_range_readings(readings).withColumns(
        {"weekday": weekday(utc_day(timestamp)) + 1, "hour": utc_hour(timestamp)}
    )
    summary = binned_readings.groupBy(*keys).agg(
        count("*").alias("readings"),
        count_distinct("station_id").alias("stations"),
        avg("value").alias("mean_value"),
    )
    counts = value_counts(binned_readings, keys, col("value").cast("double"))
    percentiles = get_values_at_ranks(
        counts, keys, p50=rank_for_percentile(50), p95=rank_for_percentile(95)
    )
    return join_on_keys(summary, percentiles.drop("total"), keys)


def estimate_quantiles(
    readings: DataFrame, percentiles: tuple[int, ...] = (50, 90, 98)
) -> DataFrame:
    """Estimate percentiles per parameter and unit, for each UTC day and overall (null ``day``).

    Each reading is added to one daily sketch; these are merged for the overall estimates.
    """
    group_keys = ["parameter", "unit"]
    merged_sketch = kll_merge_agg_float("sketch", QUANTILE_SKETCH_SIZE)

    def estimate_percentile(percentile: int) -> Column:
        value = kll_sketch_get_quantile_float(merged_sketch, lit(percentile / 100))
        return value.cast("double").alias(f"p{percentile}")

    return (
        filter_in_range_readings(readings)
        .groupBy(*group_keys, utc_day(col("measure_date")).alias("day"))
        .agg(
            count("*").alias("readings"),
            kll_sketch_agg_float("value", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupingSets([[*group_keys, "day"], group_keys], *group_keys, "day")
        .agg(
            F.sum("readings").alias("readings"), *map(estimate_percentile, percentiles)
        )
    )


def estimate_active_stations(
    daily_averages: DataFrame, window_sizes: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Estimate distinct stations over trailing windows, from one sketch per parameter and day."""
    day_window = Window.partitionBy("parameter").orderBy(unix_date("day"))

    def estimate_station_count(num_days: int) -> Column:
        merged_sketch = hll_union_agg("sketch").over(
            day_window.rangeBetween(1 - num_days, Window.currentRow)
        )
        return hll_sketch_estimate(merged_sketch).alias(f"stations_{num_days}d")

    return (
        daily_averages.filter(col("parameter").isNotNull())
        .groupBy("parameter", "day")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("station_id"), SKETCH_PRECISION).alias("sketch"),
        )
        .select(
            "parameter", "day", "row_count", *map(estimate_station_count, window_sizes)
        )
    )


def worst_stations_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the highest mean for each pollutant and month.

    A station needs at least 20 days of data in the month. Ties are broken by station ID in
    ascending lexicographic order.
    """
    return rank_worst_stations(read_table(spark, data_dir, "daily_averages"))


def locality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly means by locality, by country and for the whole network.

    Returns one row per parameter, month and area at each ``scope``. Station-days are weighted
    equally, and stations missing from the catalogue are grouped under a null country and locality.
    """
    return compute_area_means(
        read_table(spark, data_dir, "daily_averages"),
        read_table(spark, data_dir, "location_records"),
    )


def weekly_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network's hour-of-week profile, showing rush-hour and weekend patterns.

    Returns one row per parameter, unit, weekday (Monday is 1) and UTC hour, with the mean and the
    exact 50th and 95th percentiles.
    """
    return compute_weekly_profile(read_table(spark, data_dir, "measurements"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each parameter's quantiles, for choosing range limits and chart scales.

    Returns one row per parameter, unit and UTC day, plus an overall row with a null day. The rank
    error of each percentile is within 0.5%.
    """
    return estimate_quantiles(read_table(spark, data_dir, "measurements"))


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active stations over time.

    Returns one row per parameter and day, with distinct station counts for the trailing 7 and 30
    days, accurate to within a few percent.
    """
    return estimate_active_stations(read_table(spark, data_dir, "daily_averages"))
