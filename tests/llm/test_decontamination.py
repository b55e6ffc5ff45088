"""Tests for benchmark overlap against brute-force and SQL references. All texts are synthetic."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from smogmill.llm import decontamination, queries, sql
from smogmill.llm.decontamination import (
    BenchmarkWindowIndex,
    remove_contaminated_spans,
    drop_contaminated,
    flag_contamination,
)
from smogmill.llm.words import split_words
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    to_multiset,
    create_documents_df,
    plain_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, get_physical_plan

NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve"
BENCHMARK_ITEMS = [
    (10, NUMBER_WORDS),
    (9, NUMBER_WORDS),
    (9, NUMBER_WORDS),
    (2, "Short, item!"),
    (3, "漢字"),
    (4, "..."),
    (5, None),
    (None, "without an id"),
    (6, "la " * 12),
    (7, generate_text(1, 40)),
]
DOCUMENTS = [
    (1, "Say: ONE two three four five six seven eight nine ten, then stop."),
    (2, "one two three four five six seven eight nine"),
    (3, "ten is not enough, and neither is short"),
    (4, "item; but a short item is. " + NUMBER_WORDS),
    (5, "la " * 30),
    (6, generate_text(2, 200_000) + generate_text(1, 25)),
    *EDGE_CASE_DOCUMENTS,
]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, "item_id bigint, text string", items)


def brute_force_contamination(text):
    words = plain_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, plain_words(text)) for item_id, text in BENCHMARK_ITEMS
    ):
        size = min(len(item_words), 10)
        windows = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + size]) in windows
        ):
            hit_positions |= set(range(start, start + size))
            item_ids |= {str(item_id)} - {"None"}
    return (
        len(words),
        len(hit_positions),
        ",".join(sorted(item_ids)),
        bool(hit_positions),
    )


@pytest.mark.parametrize("most_bytes", [10**6, 200], ids=["one broadcast", "several"])
def test_contamination_flags_match_brute_force(spark, most_bytes):
    flagged_df = flag_contamination(
        create_documents_df(spark, DOCUMENTS),
        create_benchmark_df(spark),
        10,
        most_bytes,
    )
    result_df = flagged_df.selectExpr(
        "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')", "contaminated"
    )
    assert to_multiset(result_df) == Counter(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in DOCUMENTS
    )


def test_benchmark_overlap_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql.BENCHMARK_OVERLAP_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, medium_dir), expected)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(decontamination, "GOLDEN", np.uint64(0))
    index = BenchmarkWindowIndex.of(
        pa.table({"item_id": ["1", "2"], "text": ["a b", "c d"]}), 10
    )
    positions, _ = index.occurrences(split_words(pa.array(["b a d c d x a", "b"])))
    assert positions.tolist() == [3]


def test_removes_contaminated_spans_or_documents_and_preserves_other_columns(spark):
    rows = [(1, "Äh: short ITEM; rest"), (2, "clean"), (3, None)]
    input_df = with_conflicting_columns(create_documents_df(spark, rows), "n_hit")
    spans_removed_df = remove_contaminated_spans(input_df, create_benchmark_df(spark))
    filtered_df = drop_contaminated(input_df, create_benchmark_df(spark))
    assert to_multiset(spans_removed_df, "doc_id", "text") == Counter(
        [(1, "Äh: ; rest"), *rows[1:]]
    )
    assert to_multiset(filtered_df, "doc_id", "n_hit") == Counter(
        [(2, "n_hit"), (3, "n_hit")]
    )
    assert spans_removed_df.columns == filtered_df.columns == input_df.columns
    assert_conflicting_columns_preserved(
        flag_contamination(input_df, create_benchmark_df(spark))
    )


def test_empty_benchmark_keeps_all_documents_in_one_pass_without_shuffle(spark):
    input_df = create_df(spark, "doc_id bigint, text string", EDGE_CASE_DOCUMENTS)
    filtered_df = drop_contaminated(input_df, create_benchmark_df(spark, []))
    plan = get_physical_plan(filtered_df)
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1
    assert to_multiset(filtered_df) == Counter(EDGE_CASE_DOCUMENTS)
