"""Detection of smog events across consecutive days and nearby stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
)

from smogmill.operators.components import with_component
from smogmill.operators.proximity import build_proximity_edges
from smogmill.plans.norms.exceedance import find_exceedance_episodes
from smogmill.plans.spatial.sites import get_station_positions
from smogmill.session import materialize
from smogmill.sources.tables import read_table


def find_smog_events(
    daily_averages: DataFrame,
    catalogue: DataFrame,
    parameter: str = "pm10",
    radius_km: float = 25,
) -> DataFrame:
    """Find smog events as connected components of station-days above the guideline level.

    Each station's consecutive days are first merged into an episode, so the graph needs no temporal
    edges. Episodes at stations within ``radius_km`` are then linked if they overlap on any day.
    """
    episodes = find_exceedance_episodes(
        daily_averages.filter(col("parameter") == parameter), min_days=1
    )
    nodes = materialize(episodes.withColumn("node", monotonically_increasing_id()))
    points = materialize(
        nodes.join(get_station_positions(catalogue), "station_id").select(
            "node", "position", explode(sequence("first_day", "last_day")).alias("day")
        )
    )
    return (
        with_component(nodes, build_proximity_edges(points, radius_km, scope=["day"]))
        .groupBy("component")
        .agg(
            F.min("first_day").alias("first_day"),
            min_by("station_id", struct("first_day", "station_id")).alias(
                "first_station"
            ),
            F.max("last_day").alias("last_day"),
            count_distinct("station_id").alias("stations"),
            F.sum("days").alias("station_days"),
            F.max("peak_value").alias("peak_value"),
        )
        .drop("component")
    )


def regional_smog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect smog events across consecutive days and stations up to 25 km apart.

    Returns one row per connected component of station-days above the pm10 guideline level, with its
    date range, extent and peak value.
    """
    return find_smog_events(
        read_table(spark, data_dir, "daily_averages"),
        read_table(spark, data_dir, "location_records"),
    )
