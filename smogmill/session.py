"""Spark session defaults and the shared checkpoint directory for intermediate results."""

from __future__ import annotations

import atexit
import json
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from smogmill.errors import SettingsError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings that Spark reads only at startup.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One ingest batch compiles more than the default 100 classes, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression dominates plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split join partitions skewed by a high-volume station, even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress so well that the default minimum of 4 MB per scan task leaves cores idle.
    "spark.sql.files.openCostInBytes": "1m",
    # Unlike the default encoding, this one has min/max statistics for timestamp filter pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# AQE coalesces and splits shuffle partitions by their compressed size. Sorting needs about ten
# times that in memory, so the default of 64 MB would exceed the memory available to a task.
SORT_PARTITION_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def build_session(
    app_name: str = "smogmill", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; ``conf`` overrides them.

    Settings from ``spark-submit`` and the cluster configuration also override the SQL defaults.
    These only affect performance: results are the same in any session and any time zone.
    """
    settings = {**STARTUP_DEFAULTS, **(conf or {})}
    spark = SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
    apply_default_settings(spark, SQL_DEFAULTS)
    return spark


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply defaults for the keys not already set in the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults with :func:`apply_default_settings` for the duration of a ``with`` block."""
    applied_keys = apply_default_settings(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset. It then gets a temporary
    folder, which is removed when the process ends.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise SettingsError(
                f"set {CHECKPOINT_DIR_KEY} to a folder shared by the cluster"
            )
        sc.setCheckpointDir(configured_dir or _get_temp_dir())
    return configured_dir or sc.getCheckpointDir()


def get_unique_run_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for this run under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Checkpoint ``rows`` with :func:`materialize`, computing small ``aggregates`` in the same pass.

    Metrics are returned as decoded JSON values. Task retries may inflate counts and sums.
    """
    metric_exprs = (aggregate.alias(str(i)) for i, aggregate in enumerate(aggregates))
    observed_df = rows.observe(
        "measured", to_json(struct(*metric_exprs), {"ignoreNullFields": "false"})
    )
    checkpointed_df = materialize(observed_df)
    # An Observation would leave the session in a state in which MLlib models can't be applied.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("measured")
    return checkpointed_df, list(json.loads(metrics.getString(0)).values())


def run_concurrently(spark: SparkSession, jobs: Sequence[Callable[[], object]]) -> None:
    """Run independent jobs concurrently so that straggler tasks don't leave cores idle.

    Waits for all jobs, then raises the first failure, if any. The jobs share one session, so
    ``SORT_PARTITION_CONF``, the default for table writes, is applied around all of them.
    Otherwise the first job to finish would unset it while the others were still running.
    """
    get_shared_dir(spark)
    with session_defaults(spark, SORT_PARTITION_CONF), ThreadPoolExecutor(
        len(jobs)
    ) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()


def _get_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="smogmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
