"""Queries that take (spark, data_dir) and run the operators over that directory's full tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    greatest,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from smogmill.llm.decontamination import flag_contamination
from smogmill.llm.license_templates import PHRASE_TEMPLATES
from smogmill.llm.licenses import with_licenses
from smogmill.llm.main_text import with_main_text
from smogmill.llm.neighbours import find_nearest_neighbours
from smogmill.llm.packing import pack_pieces, tokenize_pieces
from smogmill.llm.repeats import remove_duplicate_substrings
from smogmill.llm.secret_scan import (
    RULES,
    fit_secret_model,
    build_rule_labelled_findings,
    with_secrets,
)
from smogmill.llm.simhash import find_near_duplicate_groups
from smogmill.llm.tables import read_corpus_table, sanitize_text
from smogmill.llm.tokenizer import resolve_tokenizer_path
from smogmill.llm.toxicity import THRESHOLD, fit_toxicity, with_toxicity

PACKING_VOCABULARY = "word_bpe_49k.json"

# Vectors whose id is a multiple of this are used as queries in the nearest neighbour search.
QUERY_STRIDE = 20


def is_held_out() -> Column:
    """Flag the 20% of documents whose labels are held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per rule, a hash of those matches, and all secret spans.

    A rule's span covers its entire match, so an assignment's span starts at the keyword.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    scanned_df = with_secrets(
        documents, fit_secret_model(build_rule_labelled_findings(documents))
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column, index: Column) -> Column:
        span = concat_ws(":", secret["kind"], secret["match_start"], secret["end"])
        return struct(secret["match_start"], index, span.alias("span"))

    def format_spans(secrets: Column) -> Column:
        return array_join(sort_array(transform(secrets, to_sortable_span))["span"], ",")

    return scanned_df.select(
        "doc_id",
        *(_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in RULES),
        sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its token id checksum, sequence id and offset."""
    documents = read_corpus_table(spark, data_dir, "documents")
    pieces = tokenize_pieces(documents, resolve_tokenizer_path(PACKING_VOCABULARY))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return with_toxicity(documents, fit_toxicity(documents, train_labels)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in benchmark n-grams and a hash of matched item ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return flag_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = with_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the nearest neighbours of every twentieth one."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes that duplicate earlier text and a hash of the rest."""
    spans = col("removed_spans")
    removed_bytes = aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        octet_length(sanitize_text()).cast("bigint").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        _array_size(spans).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's short licence phrase positions and all matched template labels.

    ``score`` is the fraction of words covered by licence matches, close to 1 for a licence file.
    """
    phrase_names = [phrase.name for phrase in PHRASE_TEMPLATES]
    phrase_matches = F.filter(
        "licenses", lambda match: match["template"].isin(phrase_names)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return with_licenses(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _array_size(phrase_matches).alias("n_base"),
        array_min(phrase_matches["start"]).alias("first_word"),
        array_max(phrase_matches["start"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        (col("n_license_words") / greatest("n_words", lit(1))).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def _array_size(values: Column | str) -> Column:
    return size(values).cast("bigint")
