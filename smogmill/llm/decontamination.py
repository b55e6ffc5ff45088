"""Benchmark decontamination: find and remove test data in training documents.

The benchmark's word windows (n-grams) are indexed in a broadcast hash set. Documents are scanned
within their partitions, without a shuffle, and every hash match is verified word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    when,
    xxhash64,
)

from smogmill.llm.arrays import (
    GOLDEN,
    RANGES_TYPE,
    Ranges,
    build_binary_array,
    to_byte_buffers,
    expand_ranges,
    build_list_array,
    lengths_to_offsets,
    run_offsets,
)
from smogmill.llm.batches import with_computed_columns
from smogmill.llm.tables import materialize, sanitize_text, unique_column_name
from smogmill.llm.words import TokenizedTexts, split_words
from smogmill.operators.sizing import materialize_lookup

WINDOW_WORDS = 10

# Bytes of benchmark text per broadcast. The resulting hash set is about six times as large.
MAX_BENCHMARK_BYTES = 16 * 2**20

_IDS_TYPE = "array<string>"


def flag_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Flag the words in each ``text`` that match a window from ``benchmark`` (item_id, text).

    Words are runs of letters and digits, with ASCII letters lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. Adds or
    replaces ``n_words``, ``n_hit`` (words covered by a matching window), ``hit_spans`` (their
    ranges, as word offsets), ``item_ids`` (distinct, sorted strings) and ``contaminated``.

    A benchmark larger than ``max_benchmark_bytes`` is broadcast in shards, with one corpus pass
    per shard. Every row gets its own result regardless of its id, and a null text has no words.
    Items without words match nothing; items with a null id match but are left out of ``item_ids``.
    """
    items_df = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    ).distinct()
    (total_bytes,) = items_df.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()
    num_shards = math.ceil((total_bytes or 1) / max_benchmark_bytes)

    def match_shard(rows: DataFrame, shard: int) -> DataFrame:
        in_shard = pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        return _scan(
            rows,
            BenchmarkWindowIndex.of(items_df.filter(in_shard).toArrow(), window_words),
        )

    empty_hits = {
        "hit_spans": array().cast(RANGES_TYPE),
        "item_ids": array().cast(_IDS_TYPE),
    }
    if num_shards == 1:
        return match_shard(documents.withColumns(empty_hits), 0)

    # Materialize only the hits for every shard but shard 0, then merge them in the shard 0 pass.
    join_key = unique_column_name(documents, "key")
    keyed_df = documents.drop(*empty_hits).withColumn(
        join_key, sha2(sanitize_text(), 256)
    )
    texts_df = keyed_df.select(join_key, "text").withColumns(empty_hits)
    hit_dfs = []
    for shard in range(1, num_shards):
        shard_hits_df = (
            match_shard(texts_df, shard)
            .filter("contaminated")
            .select(join_key, *empty_hits)
        )
        hit_dfs.append(materialize(shard_hits_df.distinct(), "benchmark-hits"))
    agg_exprs = (flatten(collect_list(name)).alias(name) for name in empty_hits)
    prior_hits_df = reduce(DataFrame.union, hit_dfs).groupBy(join_key).agg(*agg_exprs)
    return match_shard(
        keyed_df.join(materialize_lookup(prior_hits_df), join_key, "left").drop(
            join_key
        ),
        0,
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by :func:`flag_contamination` and return the rest unchanged."""
    flagged_df = flag_contamination(_wrap_rows(documents), benchmark, **options)
    return flagged_df.filter(~col("contaminated")).select("row.*")


def remove_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Remove the spans found by :func:`flag_contamination` from ``text``, keeping every row."""
    flagged_df = flag_contamination(_wrap_rows(documents), benchmark, **options)
    cleaned_df = with_computed_columns(
        flagged_df, _remove_spans, [sanitize_text(), col("hit_spans")], "rest string"
    )
    cleaned_text = when(col("text").isNotNull(), col("rest"))
    return cleaned_df.select(
        col("row").withField("text", cleaned_text).alias("row")
    ).select("row.*")


class BenchmarkWindowIndex(NamedTuple):
    """Index of a benchmark's distinct windows, sorted by hash and bucketed by hash prefix."""

    vocabulary: pa.Array
    word_ids: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bucket_offsets: np.ndarray
    item_offsets: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, benchmark: pa.Table, window_words: int) -> BenchmarkWindowIndex:
        """Build the index from a table of benchmark items (item_id, text)."""
        words = split_words(benchmark["text"].combine_chunks())
        vocabulary = pc.unique(words.values)
        ids = words.ids(vocabulary)
        word_counts = np.diff(words.offsets)
        starts = expand_ranges(
            words.offsets[:-1],
            np.maximum(word_counts - window_words + 1, word_counts > 0),
        )
        lengths = np.minimum(word_counts, window_words)[words.places.row[starts]]
        hashes = np.zeros(len(starts), np.uint64)
        for length, window_hashes in _rolling_hashes(ids, lengths):
            hashes[lengths == length] = window_hashes[starts[lengths == length]]

        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = starts[order]
        lengths = lengths[order]
        candidates = (
            np.flatnonzero((hashes[1:] == hashes[:-1]) & (lengths[1:] == lengths[:-1]))
            + 1
        )
        is_new = np.ones(len(starts), bool)
        is_new[candidates] = ~_windows_equal(
            ids, starts[candidates], ids, starts[candidates - 1], lengths[candidates]
        )
        item_offsets = run_offsets(np.cumsum(is_new))
        bucket_bits = (2 * len(item_offsets)).bit_length()
        buckets = (hashes[is_new] >> np.uint64(64 - bucket_bits)).astype(np.int64)
        return cls(
            vocabulary,
            ids,
            hashes[is_new],
            starts[is_new].astype(np.int32),
            lengths[is_new].astype(np.int16),
            lengths_to_offsets(np.bincount(buckets, minlength=2**bucket_bits)).astype(
                np.int32
            ),
            item_offsets.astype(np.int32),
            words.places.row[starts].astype(np.int32),
            benchmark["item_id"].combine_chunks(),
        )

    def occurrences(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and the window index of every verified match."""
        ids = words.ids(self.vocabulary)
        shift = np.uint64(65 - (len(self.bucket_offsets) - 1).bit_length())
        candidates = [np.zeros((2, 0), np.int64)]
        for length, window_hashes in _rolling_hashes(ids, self.lengths):
            buckets = (window_hashes >> shift).view(np.int64)
            bucket_starts = self.bucket_offsets[buckets]
            bucket_sizes = self.bucket_offsets[1:][buckets] - bucket_starts
            pos = np.flatnonzero(bucket_sizes)
            pos, windows = np.repeat(pos, bucket_sizes[pos]), expand_ranges(
                bucket_starts[pos], bucket_sizes[pos]
            )
            is_match = (self.hashes[windows] == window_hashes[pos]) & (
                self.lengths[windows] == length
            )
            candidates.append(np.stack([pos[is_match], windows[is_match]]))
        pos, windows = np.concatenate(candidates, axis=1)
        lengths = self.lengths[windows]
        verified = _windows_equal(
            ids, pos, self.word_ids, self.starts[windows], lengths
        )
        verified &= words.places.row[pos] == words.places.row[pos + lengths - 1]
        return pos[verified], windows[verified]

    def items_by_row(
        self, rows: np.ndarray, windows: np.ndarray, row_count: int
    ) -> pa.Array:
        """For each row, return the ids of the items that contain any of its matched windows."""
        rows, windows = np.divmod(np.unique(rows << 32 | windows), 2**32)
        item_counts = self.item_offsets[windows + 1] - self.item_offsets[windows]
        items = self.items[expand_ranges(self.item_offsets[windows], item_counts)]
        rows, items = np.divmod(
            np.unique(np.repeat(rows, item_counts) << 32 | items), 2**32
        )
        return build_list_array(rows, row_count, self.item_ids.take(items))


def _scan(flagged_df: DataFrame, window_index: BenchmarkWindowIndex) -> DataFrame:
    """Match documents against one benchmark shard and merge its hits with the existing ones."""
    broadcast_index = flagged_df.sparkSession.sparkContext.broadcast(
        tuple(window_index)
    )

    def find_hits(texts: pa.Array, prior_spans: pa.Array) -> tuple:
        index = BenchmarkWindowIndex(*broadcast_index.value)
        words = split_words(texts)
        row_count = len(texts)
        pos, windows = index.occurrences(words)
        rows = words.places.row[pos]
        starts = pos - words.offsets[rows]
        hits = Ranges(rows, starts, starts + index.lengths[windows])
        spans = hits.merged(Ranges.from_arrow(prior_spans))
        items = index.items_by_row(rows, windows, row_count)
        return (
            np.diff(words.offsets),
            spans.totals(row_count),
            spans.to_arrow(row_count),
            items,
        )

    matched_ids_col = unique_column_name(flagged_df, "found")
    schema = f"n_words bigint, n_hit bigint, hit_spans {RANGES_TYPE}, {matched_ids_col} {_IDS_TYPE}"
    scanned_df = with_computed_columns(
        flagged_df, find_hits, [sanitize_text(), col("hit_spans")], schema
    )
    item_ids = array_union(
        coalesce("item_ids", array()), array_compact(matched_ids_col)
    )
    summary_columns = {
        "item_ids": sort_array(item_ids),
        "contaminated": col("n_hit") > 0,
    }
    return scanned_df.withColumns(summary_columns).drop(matched_ids_col)


def _rolling_hashes(
    ids: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct window length in ``lengths`` with the window hash at every position."""
    ids, hashes = ids.astype(np.uint64), np.ones(len(ids) + 1, np.uint64)
    for offset, window_count in enumerate(np.bincount(lengths)[1:]):
        hashes = (hashes[:-1] + ids[offset:]) * GOLDEN
        if window_count:
            yield offset + 1, hashes


def _windows_equal(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    is_equal = np.ones(len(lengths), bool)
    for step in range(lengths.max(initial=0)):
        offsets = np.minimum(step, lengths - 1)
        is_equal &= left[left_starts + offsets] == right[right_starts + offsets]
    return is_equal


def _remove_spans(texts: pa.Array, hit_spans: pa.Array) -> tuple[pa.Array]:
    data, offsets = to_byte_buffers(texts)
    words, (row, start, end) = split_words(texts), Ranges.from_arrow(hit_spans)
    first_word = words.offsets[row] + start
    last_word = words.offsets[row] + end - 1
    spans = Ranges(row, words.places.start[first_word], words.places.end[last_word])
    cleaned = build_binary_array(
        data[~spans.to_mask(offsets)],
        offsets - lengths_to_offsets(spans.totals(len(texts))),
    )
    return (cleaned.cast(pa.string()),)


def _wrap_rows(documents: DataFrame) -> DataFrame:
    """Select ``text`` and the full row as a struct, so flagging can't overwrite input columns."""
    return documents.select("text", struct("*").alias("row"))
