"""Suffix-array deduplication: remove every long byte string that has occurred before.

The suffix array of a corpus is built per bucket. Windows are bucketed by their anchor (minimizer),
the minimum hash of the shorter substrings they contain, so identical windows always share a bucket.
Adjacent windows usually share an anchor and are shuffled together as one text segment.

1. Shuffle only the anchors. Windows with a unique anchor can't be duplicates and are filtered out.
2. Extract the remaining segments and deduplicate them before the shuffle, keeping the earliest.
   Buckets that are still skewed are split again with longer anchors.
3. Sort each bucket's suffixes with deep-shallow sorting to find every window's first occurrence.
4. Remove the candidate windows from step 1 that step 3 didn't mark as first occurrences.

Hashes only determine where bytes are compared, so collisions affect run time but not the result.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, struct

from smogmill.llm.arrays import (
    GOLDEN,
    RANGES_TYPE,
    Ranges,
    build_binary_array,
    to_byte_buffers,
    iter_chunks,
    sliding_uint64,
    expand_ranges,
    build_list_array,
    mix64,
    lengths_to_offsets,
    find_row_indices,
    lengths_to_row_indices,
    run_offsets,
)
from smogmill.llm.batches import (
    SLICE_BYTES,
    Batches,
    map_text_batches,
    to_numpy_columns,
    iter_text_slices,
    rebatch_by_key,
    with_computed_columns,
)
from smogmill.llm.suffix_sort import sort_suffixes
from smogmill.llm.tables import (
    document_key,
    get_shuffle_partitions,
    materialize,
    sanitize_text,
    unique_column_name,
)
from smogmill.operators.sizing import split_skewed_groups

WINDOW_BYTES = 100

# Anchor lengths as percentages of the window: the default, then fallbacks for skewed buckets.
ANCHOR_PERCENTS = (32, 72, 92, 100)

# Maximum number of distinct segments in a bucket before it is split further.
MAX_BUCKET_SIZE = 2_000

_POSITION_SCHEMA = "doc bigint, variant bigint, start bigint"


def remove_duplicate_substrings(
    documents: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    most_in_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Remove every UTF-8 byte of ``text`` covered by a window that also occurs earlier.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same document. Windows may
    overlap but never span documents, and all are evaluated against the original input. Adds or
    replaces ``removed_spans`` (the maximal removed byte ranges), ``kept`` (the remaining bytes) and
    ``kept_text`` (``kept`` decoded as text, with partial characters replaced by U+FFFD).

    Null text is treated as empty. Null ids sort last, different texts with the same id are ordered
    by hash, and duplicate rows count as one document and all receive the same result.
    """
    if window_bytes < 8:
        raise ValueError("window_bytes must be at least 8")
    texts = documents.select(
        document_key().alias("key"), sanitize_text().cast("binary").alias("bytes")
    )
    candidates = materialize(
        _collect_ranges_by_document(
            _find_candidate_windows(texts, window_bytes), "suspects"
        ),
        "suspects",
    )
    regions = materialize(
        _extract_candidate_regions(texts.join(candidates, "key"), window_bytes),
        "regions",
    )
    first_ranges = (
        _bucket_segments(regions, window_bytes, most_in_bucket)
        .repartition(get_shuffle_partitions(documents), "anchor")
        .sortWithinPartitions("anchor", "doc", "variant", "start")
        .mapInArrow(
            partial(_find_first_occurrences, window_bytes),
            f"{_POSITION_SCHEMA}, end bigint",
        )
    )
    first_occurrences = materialize(
        _collect_ranges_by_document(first_ranges, "firsts"), "firsts"
    )

    key_col = unique_column_name(documents, "key")
    windows_col = unique_column_name(documents, "windows")
    window_ranges = candidates.join(first_occurrences, "key", "left").select(
        col("key").alias(key_col), struct("suspects", "firsts").alias(windows_col)
    )
    deduplicated = with_computed_columns(
        documents.withColumn(key_col, document_key()).join(
            window_ranges, key_col, "left"
        ),
        partial(_remove_duplicate_windows, window_bytes),
        [sanitize_text(), col(windows_col)["suspects"], col(windows_col)["firsts"]],
        f"removed_spans {RANGES_TYPE}, kept binary",
    )
    return deduplicated.drop(key_col, windows_col).withColumn(
        "kept_text", sanitize_text("kept")
    )


def _collect_ranges_by_document(ranges: DataFrame, output_col: str) -> DataFrame:
    keyed = ranges.select(struct("doc", "variant").alias("key"), "start", "end")
    return keyed.groupBy("key").agg(
        collect_set(struct("start", "end")).alias(output_col)
    )


def _find_candidate_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return the ranges of window starts whose anchor occurs more than once in the corpus."""
    schema = f"anchor bigint, {_POSITION_SCHEMA}, end bigint, repeated boolean"
    return (
        map_text_batches(
            texts.select("key.*", "bytes"), partial(_emit_anchor_rows, window), schema
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_filter_repeated_anchors, schema)
    )


def _extract_candidate_regions(candidate_texts: DataFrame, window: int) -> DataFrame:
    """Return the position and bytes of each maximal run of candidate windows."""
    inputs = [col("bytes"), col("suspects")]
    schema = "regions array<struct<start: bigint, bytes: binary>>"
    with_regions = with_computed_columns(
        candidate_texts, partial(_slice_regions, window), inputs, schema
    )
    return with_regions.select("key.*", inline("regions"))


def _bucket_segments(texts: DataFrame, window: int, most_in_bucket: int) -> DataFrame:
    """Bucket the earliest occurrence of each segment by anchor, splitting skewed buckets."""
    bucketed_dfs = []
    schema = f"anchor bigint, {_POSITION_SCHEMA}, bytes binary"
    for anchor_percent in ANCHOR_PERCENTS:
        earliest = (
            map_text_batches(
                texts, partial(_emit_segment_rows, window, anchor_percent), schema
            )
            .groupBy("anchor", "bytes")
            .agg(F.min(struct("doc", "variant", "start")).alias("place"))
            .select("anchor", "place.*", "bytes")
        )
        non_skewed, skewed = split_skewed_groups(
            materialize(earliest, "stretches"), ["anchor"], most_in_bucket
        )
        bucketed_dfs.append(non_skewed)
        if skewed is None:
            break
        texts = skewed
    else:
        bucketed_dfs.append(skewed)
    return reduce(DataFrame.unionByName, bucketed_dfs)


def _split_runs_by_anchor(
    texts: pa.Array, window: int, anchor_percent: int
) -> tuple[np.ndarray, Ranges]:
    """Split window starts into runs that share the same occurrence of their anchor.

    That occurrence has a different offset in each window, so all windows in a run are distinct.
    """
    data, offsets = to_byte_buffers(texts)
    anchor_bytes = max(8, window * anchor_percent // 100)
    words = sliding_uint64(np.r_[data, np.zeros(window, np.uint8)])
    hashes = (
        mix64(_sliding_reduce(words, 8, anchor_bytes, lambda a, b: mix64(a) + b))
        * GOLDEN
    )
    min_hashes = _sliding_reduce(hashes, 1, window - anchor_bytes + 1, np.minimum)[
        : len(data) + 1
    ]
    is_boundary = np.r_[
        True,
        (min_hashes[1:] != min_hashes[:-1])
        | (min_hashes == hashes[: len(min_hashes)])[:-1],
    ]
    ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary[offsets] = is_boundary[ends] = True
    boundaries = np.flatnonzero(is_boundary)
    row = find_row_indices(offsets, boundaries[:-1])
    in_bounds = boundaries[:-1] < ends[row]
    row = row[in_bounds]
    start = boundaries[:-1][in_bounds]
    end = boundaries[1:][in_bounds]
    return min_hashes[start].view(np.int64), Ranges(
        row, start - offsets[row], end - offsets[row]
    )


def _sliding_reduce(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding aggregates from ``width`` to ``target_width`` positions by doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _emit_anchor_rows(window: int, batches: Batches) -> Batches:
    """Emit one row per distinct anchor in each slice. Later runs of an anchor are already known
    to be candidates, so they are keyed by position to keep frequent anchors from causing skew.
    """
    for batch in batches:
        for row_slice in iter_text_slices(batch["bytes"]):
            doc, variant = to_numpy_columns(batch[row_slice], "doc", "variant")
            anchors, runs = _split_runs_by_anchor(
                batch["bytes"][row_slice], window, ANCHOR_PERCENTS[0]
            )
            anchors, first_indices, counts = np.unique(
                anchors, return_index=True, return_counts=True
            )
            repeated_runs = Ranges(
                *(np.delete(values, first_indices) for values in runs)
            ).merged()
            row, start, end = (
                np.r_[values[first_indices], repeated]
                for values, repeated in zip(runs, repeated_runs)
            )
            position_keys = (
                doc[repeated_runs.row]
                + variant[repeated_runs.row]
                + repeated_runs.start
            )
            yield pa.record_batch(
                {
                    "anchor": np.r_[anchors, position_keys],
                    "doc": doc[row],
                    "variant": variant[row],
                    "start": start,
                    "end": end,
                    "repeated": np.r_[counts > 1, np.ones(len(position_keys), bool)],
                }
            )


def _filter_repeated_anchors(batches: Batches) -> Batches:
    """Keep repeated anchors from anchor-sorted input, buffering only one row between batches."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        anchors, repeated = to_numpy_columns(rows, "anchor", "repeated")
        same_anchor = anchors[1:] == anchors[:-1]
        yield rows.filter(
            repeated | np.r_[same_anchor, False] | np.r_[False, same_anchor]
        )
        carryover = [rows[-1:]]


def _slice_regions(window: int, texts: pa.Array, suspects: pa.Array) -> tuple[pa.Array]:
    data, offsets = to_byte_buffers(texts)
    row, start, end = Ranges.from_arrow(suspects).merged()
    content = _extract_byte_ranges(data, offsets[row] + start, end - start + window - 1)
    regions = pa.StructArray.from_arrays([start, content], ["start", "bytes"])
    return (build_list_array(row, len(texts), regions),)


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return build_binary_array(
        data[expand_ranges(starts, sizes)], lengths_to_offsets(sizes)
    )


def _emit_segment_rows(window: int, anchor_percent: int, batches: Batches) -> Batches:
    """Emit the bytes covered by each run of windows, in chunks because segments overlap."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["bytes"]):
            doc, variant, base = to_numpy_columns(
                batch[row_slice], "doc", "variant", "start"
            )
            data, offsets = to_byte_buffers(batch["bytes"][row_slice])
            anchors, runs = _split_runs_by_anchor(
                batch["bytes"][row_slice], window, anchor_percent
            )
            sizes = runs.end - runs.start + window - 1
            for chunk in iter_chunks(sizes, SLICE_BYTES):
                row, start = runs.row[chunk], runs.start[chunk]
                content = _extract_byte_ranges(data, offsets[row] + start, sizes[chunk])
                position = {
                    "doc": doc[row],
                    "variant": variant[row],
                    "start": base[row] + start,
                }
                segments = pa.record_batch(
                    {"anchor": anchors[chunk], **position, "bytes": content}
                )
                # Periodic text produces consecutive duplicate segments; only the first is needed.
                is_new = (np.diff(row) > 0) | np.asarray(
                    pc.not_equal(content[1:], content[:-1])
                )
                yield segments.filter(np.r_[True, is_new])


def _find_first_occurrences(window: int, batches: Batches) -> Batches:
    """Yield the ranges of first occurrences from segments sorted by anchor and position."""
    for batch in rebatch_by_key(batches, "anchor"):
        anchors, doc, variant, base = to_numpy_columns(
            batch, "anchor", "doc", "variant", "start"
        )
        data, offsets = to_byte_buffers(batch["bytes"])
        window_counts = np.diff(offsets) - window + 1
        bucket_offsets = run_offsets(anchors)
        is_first = Ranges(
            np.arange(len(window_counts)), 0 * window_counts, window_counts
        ).to_mask(offsets)

        suffix_counts = np.where(
            np.diff(bucket_offsets)[lengths_to_row_indices(np.diff(bucket_offsets))]
            > 1,
            window_counts,
            0,
        )
        starts = expand_ranges(offsets[:-1], suffix_counts)
        order, tied = sort_suffixes(
            data, starts, np.add.reduceat(suffix_counts, bucket_offsets[:-1]), window
        )
        is_first[starts] = False
        is_first[np.minimum.reduceat(starts[order], np.flatnonzero(~tied))] = True

        row, start, end = Ranges.from_mask(is_first, offsets)
        doc_key = {"doc": doc[row], "variant": variant[row]}
        yield pa.record_batch(
            {**doc_key, "start": base[row] + start, "end": base[row] + end}
        )


def _remove_duplicate_windows(
    window: int, texts: pa.Array, suspects: pa.Array, firsts: pa.Array
) -> tuple:
    data, offsets = to_byte_buffers(texts)
    is_candidate, is_first = (
        Ranges.from_arrow(ranges).to_mask(offsets) for ranges in (suspects, firsts)
    )
    row, start, end = Ranges.from_mask(is_candidate & ~is_first, offsets)
    removed = Ranges(row, start, end + window - 1).merged()
    kept_offsets = offsets - lengths_to_offsets(removed.totals(len(texts)))
    return removed.to_arrow(len(texts)), build_binary_array(
        data[~removed.to_mask(offsets)], kept_offsets
    )
