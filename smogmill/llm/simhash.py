"""Near-duplicate detection using SimHash fingerprints and anchor-point covering.

The anchors are the codewords of a Hamming code, which has covering radius 1: every word is within
one bit of exactly one anchor, its home anchor. Each fingerprint is replicated to every anchor
within the covering radius plus the threshold, so it is compared with each neighbour at that
neighbour's home anchor
(Afrati, Das Sarma, Menestrina, Parameswaran and Ullman, "Fuzzy joins using MapReduce", 2012).

Distances to anchors are computed after XOR-folding the 64 bits to the code length. Folding never
increases Hamming distance, so no matching pair is missed. The default 31-bit code has 67 million
anchors and replicates each fingerprint to 156 of them; the 63-bit code would need 652.
"""

from __future__ import annotations

import operator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    coalesce,
    col,
    count,
    shiftrightunsigned,
)
from xxhash import xxh64_intdigest

from smogmill.llm.arrays import (
    iter_chunks,
    expand_ranges,
    lengths_to_row_indices,
    run_offsets,
)
from smogmill.llm.batches import (
    Batches,
    to_numpy_columns,
    rebatch_by_key,
    with_computed_columns,
)
from smogmill.llm.tables import (
    document_key,
    get_shuffle_partitions,
    sanitize_text,
    unique_column_name,
)
from smogmill.llm.words import NON_WHITESPACE_BYTES, split_words
from smogmill.operators.components import find_min_reachable_nodes, with_component
from smogmill.operators.sizing import materialize_lookup
from smogmill.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# A Hamming code with this many check bits has codewords of 2**CHECK_BITS - 1 bits.
CHECK_BITS = 5
COVERING_RADIUS = 1


def with_fingerprint(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace ``fingerprint``: the 64-bit SimHash of ``text`` as a bigint.

    Text is split on whitespace and ASCII letters are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, including duplicates. Text shorter than a shingle
    is treated as one shingle. Null text and text without words have fingerprint 0.
    """
    kernel = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed_columns(
        documents, kernel, [sanitize_text()], "fingerprint bigint"
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``documents``.

    Fingerprints within Hamming distance ``max_distance`` share an edge. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and is null only if all its ids are null.
    Fingerprints are deduplicated before the search, so any number of exact copies costs one row.
    """
    fingerprints = with_fingerprint(
        documents.select("doc_id", "text"), shingle_words
    ).drop("text")
    grouped = _with_group_minimum(materialize(fingerprints), "doc_id", max_distance)
    return grouped.select("doc_id", "fingerprint", col("minimum").alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each near-duplicate group, unchanged.

    Null ids sort last, ties are broken by text hash, and duplicate rows are reduced to one. Texts
    without words form a single group and are deduplicated like any other.
    """
    keyed = documents.select(document_key().alias("key"), "text")
    fingerprints = (
        with_fingerprint(keyed, shingle_words).groupBy("key", "fingerprint").count()
    )
    grouped = _with_group_minimum(materialize(fingerprints), "key", max_distance)
    is_canonical = col("key") == col("minimum")
    duplicates = materialize(
        grouped.filter(~is_canonical | (col("count") > 1)).select(
            "key", is_canonical.alias("stays")
        )
    )

    key_col = unique_column_name(documents, "key")
    rows = documents.withColumn(key_col, document_key())
    deduplicated = rows.join(
        materialize_lookup(duplicates.select("key").toDF(key_col)), key_col, "left_anti"
    )
    repeated_canonical_keys = duplicates.filter("stays").select("key").toDF(key_col)
    if not repeated_canonical_keys.isEmpty():
        canonical_rows = rows.join(
            materialize_lookup(repeated_canonical_keys), key_col, "left_semi"
        ).dropDuplicates([key_col])
        deduplicated = deduplicated.unionByName(canonical_rows)
    return deduplicated.drop(key_col)


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    check_bits: int = CHECK_BITS,
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct fingerprints that produce the same connected
    components as all pairs within ``max_distance``."""
    word = _xor_fold(col("fingerprint"), 2**check_bits - 1)
    bit_flips = _build_bit_flip_table(
        fingerprints.sparkSession, check_bits, COVERING_RADIUS + max_distance
    )
    return (
        fingerprints.repartition(get_shuffle_partitions(fingerprints), "fingerprint")
        .select("fingerprint", word.alias("word"))
        .withColumn("syndrome", _compute_syndrome(col("word"), check_bits))
        .join(broadcast(bit_flips), "syndrome")
        .select(
            col("word").bitwiseXOR(col("flips")).alias("anchor"),
            "fingerprint",
            "at_home",
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(partial(_compare_per_anchor, max_distance), "a bigint, b bigint")
    )


def _with_group_minimum(
    fingerprints: DataFrame, column: str, max_distance: int
) -> DataFrame:
    """Add ``minimum``, the smallest value of ``column`` in each row's near-duplicate group."""
    nodes = materialize(
        fingerprints.groupBy(col("fingerprint").alias("node")).agg(
            F.min(column).alias("least"), count("*").alias("rows")
        )
    )
    edges = build_fingerprint_edges(
        nodes.select(col("node").alias("fingerprint")), max_distance
    )
    members = materialize(with_component(nodes, edges))
    groups = members.groupBy("component").agg(
        F.min("least").alias("minimum"), F.sum("rows").alias("rows")
    )
    duplicate_members = members.join(
        materialize_lookup(groups.filter(col("rows") > 1)), "component"
    )
    minimums = materialize_lookup(
        duplicate_members.select(col("node").alias("fingerprint"), "minimum")
    )
    labelled = fingerprints.join(minimums, "fingerprint", "left")
    return labelled.withColumn("minimum", coalesce("minimum", column))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray]:
    words = split_words(texts, NON_WHITESPACE_BYTES)
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = expand_ranges(words.offsets[:-1], shingle_counts)
    row = lengths_to_row_indices(shingle_counts)
    ends = np.minimum(starts + shingle_words, words.offsets[1:][row])
    data, space_offsets = words.spaced()
    shingle_slices = map(
        slice, (space_offsets[starts] + 1).tolist(), space_offsets[ends].tolist()
    )
    digests = map(
        xxh64_intdigest,
        map(data.tobytes().__getitem__, shingle_slices),
        repeat(HASH_SEED),
    )
    hash_bytes = np.fromiter(digests, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)

    # A histogram per byte takes 8 passes, whereas counting each bit would take 64.
    byte_to_bits = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
    bit_counts = [
        np.bincount(256 * row + column, minlength=256 * len(texts)).reshape(-1, 256)
        @ byte_to_bits
        for column in hash_bytes.T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return (np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel(),)


def _xor_fold(fingerprint: Column, num_bits: int) -> Column:
    parts = (shiftrightunsigned(fingerprint, shift) for shift in range(0, 64, num_bits))
    return reduce(lambda left, right: left.bitwiseXOR(right), parts).bitwiseAND(
        2**num_bits - 1
    )


def _compute_syndrome(word: Column, check_bits: int) -> Column:
    """Return the XOR of the 1-based positions of the set bits. Anchors have syndrome 0."""
    positions = range(1, 2**check_bits)
    parity_masks = (
        sum(1 << pos - 1 for pos in positions if pos >> i & 1)
        for i in range(check_bits)
    )
    return sum(
        bit_count(word.bitwiseAND(mask)) % 2 * 2**i
        for i, mask in enumerate(parity_masks)
    )


def _build_bit_flip_table(
    spark: SparkSession, check_bits: int, radius: int
) -> DataFrame:
    """Build a table of all masks that flip up to ``radius`` bits and the syndromes they correct."""
    rows = [
        {
            "syndrome": reduce(operator.xor, positions, 0),
            "flips": sum(1 << pos - 1 for pos in positions),
            "at_home": num_flips <= COVERING_RADIUS,
        }
        for num_flips in range(radius + 1)
        for positions in combinations(range(1, 2**check_bits), num_flips)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _compare_per_anchor(max_distance: int, batches: Batches) -> Batches:
    """Compare each fingerprint with all those replicated to its home anchor, in chunks."""
    for batch in rebatch_by_key(batches, "anchor"):
        anchors, fingerprints, is_home_anchor = to_numpy_columns(
            batch, "anchor", "fingerprint", "at_home"
        )
        offsets = run_offsets(anchors)
        home_indices = np.flatnonzero(is_home_anchor)
        group = lengths_to_row_indices(np.diff(offsets))[home_indices]
        starts = offsets[group]
        sizes = np.diff(offsets)[group]
        for chunk in iter_chunks(sizes, 2**20):
            a = np.repeat(fingerprints[home_indices[chunk]], sizes[chunk])
            b = fingerprints[expand_ranges(starts[chunk], sizes[chunk])]
            is_match = (a < b) & (
                np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            )
            if is_match.any():
                yield _build_spanning_edges(a[is_match], b[is_match])


def _build_spanning_edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Return one edge per non-root fingerprint to avoid emitting every pair in a dense cluster."""
    nodes, endpoints = np.unique(np.r_[a, b], return_inverse=True)
    roots = nodes[find_min_reachable_nodes(endpoints.reshape(2, -1), len(nodes))]
    return pa.record_batch({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
