"""Helpers for reading corpus tables and materializing intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from smogmill.session import get_unique_run_dir, session_defaults
from smogmill.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, toxic bigint",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

MAX_ID = 2**63 - 1

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema.

    A small single-file table may have only one row group, so it is repartitioned across all cores.
    """
    df = spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )
    parallelism = spark.sparkContext.defaultParallelism
    is_small = df.rdd.getNumPartitions() <= parallelism and len(df.inputFiles()) == 1
    return df.repartition(parallelism) if is_small else df


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a temporary Parquet table in the shared directory and read it back.

    The table survives executor loss, so upstream shuffle files are released immediately. Unlike a
    checkpoint, it supports column pruning. It is deleted when the application exits.
    """
    spark = df.sparkSession
    output_dir = get_unique_run_dir(spark, label)
    with session_defaults(spark, SHUFFLE_CLEANUP_CONF):
        df.write.option("parquet.block.size", 32 * 2**20).parquet(
            output_dir, compression="zstd"
        )
    path = spark._jvm.org.apache.hadoop.fs.Path(output_dir)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(output_dir)


def sanitize_text(column: str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def document_key() -> Column:
    """Build a sortable document key that handles duplicate or null ``doc_id``. Nulls sort last."""
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(MAX_ID))
    return struct(doc_id.alias("doc"), xxhash64(sanitize_text()).alias("variant"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the shuffle partition count, for compute-heavy stages that AQE must not coalesce."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
