"""Tests for the five-stage pipeline using injected cases. All texts and credentials are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from smogmill.llm import queries
from smogmill.llm.tables import read_corpus_table, materialize
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

CLEAN_DOCUMENTS = [(n, generate_text(n, 80)) for n in range(100)]
TOXIC_DOCUMENTS = [
    (n, f"{generate_text(n, 40)} idiot {generate_text(-n - 999, 40)} moron")
    for n in range(100, 125)
]
INJECTED_DOCUMENTS = [
    (200, f"{generate_text(200, 40)} 1d10t {generate_text(201, 40)} m o r o n"),
    (201, CLEAN_DOCUMENTS[0][1]),
    (202, CLEAN_DOCUMENTS[1][1].replace("ka", "KA").replace(" ", "  ")),
    (203, generate_text(203, 50) + generate_text(5_000, 12)),
    (204, "the password=abcdef123456789 is here"),
]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    documents = (
        CLEAN_DOCUMENTS + TOXIC_DOCUMENTS + INJECTED_DOCUMENTS + EDGE_CASE_DOCUMENTS
    )
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (i, text, None, "source", text and len(text) or None)
            for i, text in documents
        ],
        labels=[(i, int(i >= 100)) for i, _ in CLEAN_DOCUMENTS + TOXIC_DOCUMENTS],
        benchmark=[(1, generate_text(5_000, 30))],
    )
    docs_df = with_conflicting_columns(
        read_corpus_table(spark, corpus_dir, "documents"), "score", "original"
    )
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, corpus_dir), name)
        assert output_df.dtypes == docs_df.dtypes
        removed_by_stage[name] = Counter(
            i
            for i, in (
                to_multiset(docs_df, "doc_id") - to_multiset(output_df, "doc_id")
            ).elements()
        )
        docs_df = output_df
    assert removed_by_stage == {
        "toxicity": Counter([*range(100, 125), 200]),
        "near_duplicates": Counter([201, 202, 901, 902, 906, None]),
        "decontamination": Counter([203]),
        "secrets": Counter(),
    }
    redacted_text = "the password=[REDACTED] is here"
    assert docs_df.filter("doc_id = 204").select("text", "n_chars").collect() == [
        (redacted_text, len(redacted_text))
    ]
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    assert to_multiset(packed_df.filter("piece = 0"), "doc_id") == to_multiset(
        docs_df, "doc_id"
    )


def test_cli_writes_sequences(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, documents=[(1, "a"), (2, "a b c d")])
    corpus_pipeline.main(["--data", corpus_dir, "--out", f"{corpus_dir}/out"])
    (sequence,) = spark.read.parquet(f"{corpus_dir}/out").collect()
    assert (sequence.offsets, len(sequence.token_ids)) == ([0, 5], 4 * 7)


@pytest.mark.parametrize(
    "query",
    [
        queries.secret_spans,
        queries.packed_pieces,
        queries.toxicity_scores,
        queries.benchmark_overlap,
        queries.page_texts,
        queries.similar_vectors,
        queries.repeated_bytes,
        queries.license_labels,
        queries.near_duplicates,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
