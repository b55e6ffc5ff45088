"""Test substring deduplication against a brute-force reference, and suffix sorting against ``sorted``."""

import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from xxhash import xxh64_digest

from smogmill.llm import queries
from smogmill.llm.repeats import remove_duplicate_substrings
from smogmill.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    to_multiset,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def brute_force_remove_repeats(rows, window=100):
    """Return (doc_id, byte length, removed span count, retained bytes) for each row."""

    def sort_key(row):
        digest = xxh64_digest((row[1] or "").encode(), 42)
        return row[0] is None, row[0] or 0, int.from_bytes(digest, "big", signed=True)

    seen, results = set(), {}
    for row in sorted(set(rows), key=sort_key):
        data = (row[1] or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        retained = bytes(
            byte for byte, removed in zip(data, removed_mask) if not removed
        )
        results[row] = (
            row[0],
            len(data),
            sum(removed for removed, _ in groupby(removed_mask)),
            retained,
        )
    return [results[row] for row in rows]


def assert_equals_brute_force(spark, rows, window=100, **options):
    deduplicated_df = remove_duplicate_substrings(
        create_documents_df(spark, rows), window, **options
    )
    actual = to_multiset(
        deduplicated_df.selectExpr("doc_id", "size(removed_spans)", "kept")
    )
    assert actual == Counter(
        (i, span_count, retained)
        for i, _, span_count, retained in brute_force_remove_repeats(rows, window)
    )


def test_query_matches_brute_force(spark, medium_dir):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(retained),
            span_count,
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, span_count, retained in brute_force_remove_repeats(
            read_table_rows(medium_dir, "documents", "doc_id", "text")
        )
    )
    assert to_multiset(queries.repeated_bytes(spark, medium_dir)) == expected


def test_handles_boundaries_overlaps_duplicates_and_edge_case_rows(spark, tiny_batches):
    # Synthetic texts with lengths close to the window size.
    window_text = "".join(f"{n:04d}" for n in range(25))
    long_text = generate_text(3, 160_000)
    rows = [
        (5, window_text),
        (4, f"<{window_text}>"),
        (6, window_text[:99]),
        (7, window_text[:50]),
        (8, window_text[50:]),
        (9, "ab" * 50),
        (10, "abc" * 35),
        (11, "é" * 51 + "x"),
        (12, long_text + long_text[500:900]),
        *(
            (
                20 + n,
                generate_text(n, 30)
                + generate_text(99, 60)
                + generate_text(50 + n, 30),
            )
            for n in range(12)
        ),
        *((100 + n, generate_text(98, 80)) for n in range(60)),
        *EDGE_CASE_DOCUMENTS,
        (907, generate_text(97, 50) + "a"),
        (907, generate_text(97, 50) + "b"),
        (None, generate_text(97, 50)),
    ]
    assert_equals_brute_force(spark, rows)


def test_splitting_oversized_buckets_preserves_result(spark, tiny_batches):
    rng = random.Random(0)
    shared_text = generate_text(1, 40).encode()[:94].decode(errors="ignore")

    def generate_noise():
        return "".join(rng.choices("xy", k=40))

    rows = [(n, generate_noise() + shared_text + generate_noise()) for n in range(150)]
    assert_equals_brute_force(spark, rows, most_in_bucket=3)


@pytest.mark.parametrize("window", [8, 21])
def test_custom_window_sizes_on_small_alphabet(spark, window):
    rng = random.Random(window)
    rows = [
        (n, "".join(rng.choices("a\0", [3, 1], k=rng.randint(0, 90))))
        for n in range(80)
    ]
    assert_equals_brute_force(spark, rows, window)


def test_preserves_other_columns_and_replaces_truncated_character(spark):
    input_df = create_documents_df(spark, [(1, "0123456ä"), (2, "x0123456ö!")])
    deduplicated_df = remove_duplicate_substrings(
        with_conflicting_columns(input_df, "KEPT"), window_bytes=8
    )
    assert_conflicting_columns_preserved(deduplicated_df)
    assert to_multiset(deduplicated_df, "kept_text") == Counter(
        [("0123456ä",), ("x\N{REPLACEMENT CHARACTER}!",)]
    )


@pytest.mark.parametrize(
    "length, shallow_depth", [(8, 16), (100, 16), (100, 0), (37, 8), (37, 999)]
)
def test_suffixes_are_sorted_within_their_buckets(length, shallow_depth):
    rng = np.random.default_rng(length)
    data = np.tile(rng.choice([0, 97, 255], 41), 90).astype(np.uint8)
    data[rng.integers(len(data), size=40)] = rng.integers(256, size=40)
    starts = rng.permutation(len(data) - length + 1)
    bucket_sizes = np.array([0, 1, 2, 700, len(starts) - 703])
    order, tied = sort_suffixes(data, starts, bucket_sizes, length, shallow_depth)

    keys = list(
        zip(
            np.repeat(range(5), bucket_sizes),
            (data[s : s + length].tobytes() for s in starts),
        )
    )
    ordered_keys = [keys[i] for i in order]
    assert sorted(order) == list(range(len(starts))) and ordered_keys == sorted(keys)
    assert tied.tolist() == [
        a == b for a, b in zip([None, *ordered_keys], ordered_keys)
    ]
