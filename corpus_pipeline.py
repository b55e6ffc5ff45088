"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``labels`` and ``benchmark`` tables. All stages except the last preserve the input columns. Rows with
a null text or id are processed like any other row, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from smogmill.llm.decontamination import drop_contaminated
from smogmill.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from smogmill.llm.queries import PACKING_VOCABULARY, is_held_out
from smogmill.llm.secret_scan import (
    fit_secret_model,
    redact_secrets,
    build_rule_labelled_findings,
)
from smogmill.llm.simhash import drop_near_duplicates
from smogmill.llm.tables import read_corpus_table, materialize, unique_column_name
from smogmill.llm.tokenizer import resolve_tokenizer_path
from smogmill.llm.toxicity import drop_toxic, fit_toxicity
from smogmill.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled training documents and drop the documents it flags."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_toxic(docs, fit_toxicity(docs, train_labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each SimHash group."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. No rows are dropped."""
    original_col = unique_column_name(docs, "original")
    model = fit_secret_model(build_rule_labelled_findings(docs))
    redacted_df = redact_secrets(docs.withColumn(original_col, col("text")), model)
    n_chars = when(col("text") != col(original_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    chunks_df = tokenize_pieces(docs, resolve_tokenizer_path(PACKING_VOCABULARY))
    return pack_pieces(chunks_df).select(
        "doc_id",
        "piece",
        "start",
        "length",
        crc32("token_ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as the next one's input."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--out", required=True, help="new folder for the sequences, as Parquet"
    )
    args = parser.parse_args(argv)
    packed_df = run(build_session("corpus pipeline"), args.data)
    assemble_sequences(packed_df).write.parquet(args.out)


if __name__ == "__main__":
    main()
