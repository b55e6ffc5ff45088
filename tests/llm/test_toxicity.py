"""Test deobfuscation and toxicity scoring. The insults and their obfuscations are synthetic test data."""

import itertools
import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from smogmill.llm import queries
from smogmill.llm.deobfuscation import (
    SUBSTITUTION_COST,
    CHAR_SUBSTITUTIONS,
    SEPARATOR_COST,
    SEPARATORS,
    ALPHABET_SIZE,
    with_restored_text,
)
from smogmill.llm.toxicity import drop_toxic, fit_toxicity, with_toxicity
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    to_multiset,
    create_documents_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df

INSULTS = ["idiot", "stupid", "moron", "loser"]
OBFUSCATED_INSULTS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "m o r o n": "moron",
    "l.o.s.e.r": "loser",
    "stuuuupiiid": "stupid",
    "m 0 r 0 n.": "moron.",
    "id*ot": "idiot",
    "l\N{CYRILLIC SMALL LETTER O}s\N{ZERO WIDTH SPACE}er": "loser",
}
LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_text_with_words(seed, *words):
    return "".join(
        generate_text(10 * seed + n, 25) + f"{word} "
        for n, word in enumerate([*words, "hello"])
    )


CORPUS = [
    (
        n,
        generate_text_with_words(
            n, *random.Random(n).sample(INSULTS if n % 4 == 0 else ["a", "b"], 2)
        ),
    )
    for n in range(240)
]


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(240)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (900, 0),
    ]
    return fit_toxicity(
        create_documents_df(spark, CORPUS + EDGE_CASE_DOCUMENTS),
        create_df(spark, LABELS_SCHEMA, labels),
    )


def test_restores_obfuscated_text_and_preserves_plain_text(spark, model):
    plain_texts = ["hello, kami toren.", "2024 1000 3.14", "1 2 3", ""]
    expected = (
        OBFUSCATED_INSULTS
        | dict(zip(plain_texts, plain_texts))
        | {None: "", " Two\n\nwords ": "two words"}
    )
    restored_df = with_restored_text(
        create_documents_df(spark, enumerate(expected)), model.characters
    )
    assert dict(restored_df.select("text", "restored").collect()) == expected


def test_viterbi_finds_minimum_cost_path(model):
    symbols, costs = model.characters

    def iter_candidates(char):
        yield char, 0
        yield from (
            (letter, SUBSTITUTION_COST) for letter in CHAR_SUBSTITUTIONS.get(char, "")
        )
        yield from [("", SEPARATOR_COST)] * (char in SEPARATORS)

    def compute_cost(path):
        total = sum(channel_cost for _, channel_cost in path)
        context = 0
        for char in path_to_text(path) + " ":
            ngram = context * ALPHABET_SIZE + int(symbols[ord(char)])
            total = total + float(costs[ngram])
            context = ngram % ALPHABET_SIZE**3
        return total

    def path_to_text(path):
        return "".join(char for char, _ in path)

    rng = random.Random(0)
    words = [
        "".join(["m", *rng.sample("0134$*rtidn", n % 6 + 1), "o"]) for n in range(200)
    ]
    for word, decoded in zip(
        words, model.characters.restore(pa.array(words)).to_pylist()
    ):
        paths = list(itertools.product(*map(iter_candidates, word)))
        decoded_cost = min(
            compute_cost(path) for path in paths if path_to_text(path) == decoded
        )
        assert decoded_cost == pytest.approx(min(map(compute_cost, paths)))


def test_obfuscated_and_plain_insults_have_equal_scores(model):
    obfuscated_scores, plain_scores = (
        model.score(
            pa.array([generate_text_with_words(500, word, word) for word in words])
        )
        for words in (OBFUSCATED_INSULTS, OBFUSCATED_INSULTS.values())
    )
    assert (
        obfuscated_scores.tolist() == plain_scores.tolist() and plain_scores.min() > 0.5
    )
    assert (
        model.score(
            pa.array([generate_text_with_words(500 + n, "a") for n in range(50)])
        ).max()
        < 0.5
    )


def test_detects_toxicity_at_end_of_long_text(model):
    long_text = generate_text(1, 150_000) + "x1" * 50_000 + "*" * 500_000
    clean_score, toxic_score = model.score(
        pa.array([long_text, long_text + " idiot moron"])
    )
    assert clean_score < 0.5 < toxic_score


def test_edge_case_rows_are_scored_and_retained(spark, model):
    input_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_DOCUMENTS, CORPUS[0]]), "score"
    )
    assert_conflicting_columns_preserved(
        with_toxicity(input_df, model).filter("score BETWEEN 0 AND 1")
    )
    filtered_df = drop_toxic(input_df, model)
    assert to_multiset(filtered_df, "doc_id", "text", "score") == Counter(
        (*row, "score") for row in EDGE_CASE_DOCUMENTS
    )


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(1, 0)]])
def test_drops_no_rows_when_training_labels_lack_a_class(spark, labels):
    input_df = create_documents_df(spark, CORPUS[:8])
    assert (
        drop_toxic(
            input_df, fit_toxicity(input_df, create_df(spark, LABELS_SCHEMA, labels))
        ).count()
        == 8
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "toxic"))
    scored_rows = sorted(queries.toxicity_scores(spark, medium_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    held_out = [row for row in scored_rows if row.held_out and row.doc_id in labels]
    assert sum(row.predicted == labels[row.doc_id] for row in held_out) >= 0.93 * len(
        held_out
    )
    toxic_scores, clean_scores = (
        [r.score for r in held_out if labels[r.doc_id] == label] for label in (1, 0)
    )
    assert sum(a > b for a in toxic_scores for b in clean_scores) >= 0.85 * len(
        toxic_scores
    ) * len(clean_scores)

    flipped_labels = labels | {row.doc_id: 1 - labels[row.doc_id] for row in held_out}
    documents = read_table_rows(medium_dir, "documents", "doc_id", "text")
    corpus_dir = write_corpus(
        tmp_path, documents=documents, labels=flipped_labels.items()
    )
    rescored_rows = sorted(queries.toxicity_scores(spark, corpus_dir).collect())
    assert [row.score for row in rescored_rows] == pytest.approx(
        [row.score for row in scored_rows]
    )
