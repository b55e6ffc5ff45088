"""Registry of queries that can be run by name against a directory of input tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from smogmill import streaming
from smogmill.plans import (
    catalogue,
    daily,
    ingest,
    models,
    norms,
    quality,
    report,
    spatial,
    stations,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    stations,
    ingest,
    daily,
    report,
    streaming,
    catalogue,
    quality,
    norms,
    trends,
    spatial,
    models,
)


def get_named_queries() -> dict[str, Query]:
    """Return the ``(spark, data_dir)`` functions exported by the query packages, keyed by name."""
    return {
        name: getattr(package, name)
        for package in QUERY_PACKAGES
        for name in package.__all__
    }
