"""Tests that sequence packing preserves all token IDs, with no gaps and little unused capacity."""

import math
import random
import struct
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from smogmill.llm import queries
from smogmill.llm.packing import assemble_sequences, pack_pieces, tokenize_pieces
from smogmill.llm.packing_plan import (
    build_linear_groups,
    solve_configuration_lp,
    plan_bins,
)
from smogmill.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    to_multiset,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import create_df, group_rows


def compute_expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_VOCABULARY))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_idx, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, chunk_idx, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_gapless_sequences(packed_rows, capacity):
    sequences = group_rows(
        sorted(packed_rows, key=lambda row: row.offset), "sequence_id"
    )
    for pieces in sequences.values():
        ends = [row.offset + row.length for row in pieces]
        assert [row.offset for row in pieces] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return len(sequences)


def test_packs_every_piece_into_near_minimal_number_of_sequences(spark, medium_dir):
    packed_rows = queries.packed_pieces(spark, medium_dir).collect()
    expected_pieces = list(
        compute_expected_chunks(
            read_table_rows(medium_dir, "documents", "doc_id", "text"), 2048
        )
    )
    assert Counter(row[:5] for row in packed_rows) == Counter(
        (*p[:4], zlib.crc32(p[4])) for p in expected_pieces
    )
    lower_bound = math.ceil(sum(row.length for row in packed_rows) / 2048)
    assert count_gapless_sequences(packed_rows, 2048) <= 1.01 * lower_bound


def test_edge_case_documents_round_trip_through_packed_sequences(
    spark, many_partitions
):
    # Synthetic texts, three of which end just before, at and just after a sequence boundary.
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *((n, "a " * n) for n in (62, 63, 64)),
        (1, generate_text(1, 20_000)),
    ]
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_VOCABULARY)
    pieces_df = tokenize_pieces(
        with_conflicting_columns(create_documents_df(spark, rows), "pieces"),
        tokenizer_path,
        64,
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df, "offset"), 64)
    assert_conflicting_columns_preserved(packed_df)
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(count_gapless_sequences(packed_rows, 64)))
    unpacked_pieces = Counter(
        (
            *row[:4],
            sequences[row.sequence_id].token_ids[4 * row.offset :][: 4 * row.length],
        )
        for row in packed_rows
    )
    assert unpacked_pieces == Counter(compute_expected_chunks(rows, 64))


def test_pieces_with_invalid_length_get_null_sequence_id(spark):
    lengths = [None, 0, 11, 10]
    pieces_df = create_df(
        spark, "doc_id bigint, piece int, length bigint", [(1, 0, n) for n in lengths]
    )
    expected = Counter(zip(lengths, [None, None, None, 0]))
    assert to_multiset(pack_pieces(pieces_df, 10), "length", "sequence_id") == expected


def test_linear_grouping_splits_items_evenly_and_rounds_lengths_up():
    assert build_linear_groups({9: 1, 8: 4, 6: 1, 5: 2}, groups=3) == {
        9: {9: 1, 8: 2},
        8: {8: 2, 6: 1},
        5: {5: 2},
    }


def test_configuration_lp_solves_best_fit_decreasing_worst_case():
    sizes = [51, 27, 26, 23]
    demands = [600, 600, 600, 1200]
    configurations = solve_configuration_lp(sizes, demands, 100)
    assert 898 <= sum(count for _, count in configurations) <= 900
    plan = plan_bins(dict(zip(sizes, demands)), 100, large_share=0.2)
    assert sum(bins.count for bins in plan) <= 901


@pytest.mark.parametrize("seed", range(12))
def test_plan_assigns_every_item_exactly_once_at_any_scale(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 100, 300])
    max_count = rng.choice([1, 20, 10**10])
    histogram = {
        rng.randint(1, capacity): rng.randint(1, max_count)
        for _ in range(rng.randint(1, 200))
    }
    planned_counts = Counter()
    for bins in plan_bins(histogram, capacity, groups=rng.choice([1, 8, 64])):
        assert (
            0
            <= bins.free
            == capacity - sum(length * repeats for length, repeats in bins.contents)
        )
        for length, repeats in bins.contents:
            planned_counts[length] += repeats * bins.count
    assert planned_counts == histogram
