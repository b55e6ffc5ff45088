"""Fixtures that configure Spark to process small inputs like large ones."""

import pytest


@pytest.fixture
def tiny_batches(spark, many_partitions):
    """Reduce the Arrow batch size so that groups of rows span several batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
