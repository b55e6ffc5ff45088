"""Test incremental token counts against full re-encoding, using synthetic texts and edits."""

import json
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from smogmill.llm import tokenizer as segments
from smogmill.llm.token_counts import (
    EDITS_TYPE,
    apply_edits,
    with_edits,
    with_token_trees,
)
from smogmill.llm.tokenizer import SegmentEncoder, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    to_multiset,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
EDGE_CASE_FRAGMENTS = [
    *"abS19.,'!<é漢😀Σİ\t\n\r\0\x1c\x85\xa0    ",
    *map(chr, [0x301, 0x1680, 0x180E, 0x2003, 0x2028, 0x205F, 0x3000, 0xFEFF]),
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def generate_edge_case_text(rng, max_fragments):
    return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))


def encode_full_texts(name, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_segment_encoding_matches_full_encoding_regardless_of_cache_state(
    name, monkeypatch
):
    monkeypatch.setattr(segments, "MOST_REMEMBERED_BYTES", 20_000)
    rng = random.Random(0)
    letters = [" "] * 9 + [c for c in map(chr, range(400)) if c.isalpha()]
    texts = [
        generate_edge_case_text(rng, 30) + "".join(rng.choices(letters, k=3))
        for _ in range(5_000)
    ]
    encoder = SegmentEncoder(resolve_tokenizer_path(name))
    encoder.encode(pa.array(texts[::2]))
    encoded = encoder.encode(pa.array(texts))
    ids = encoded.ids.to_pylist()
    packed_ids = [
        b"".join(ids[a:b]) for a, b in zip(encoded.offsets, encoded.offsets[1:])
    ]
    assert [
        memoryview(data).cast("I").tolist() for data in packed_ids
    ] == encode_full_texts(name, texts)


def test_rejects_tokenizer_with_cross_word_context(tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(VOCABULARIES[0])).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="don't end where words end"):
        SegmentEncoder(str(tmp_path / "other.json"))


@pytest.mark.parametrize("name", VOCABULARIES)
def test_counts_and_trees_stay_exact_over_successive_edits(spark, name):
    rng = random.Random(1)
    path = resolve_tokenizer_path(name)
    texts = [text for _, text in EDGE_CASE_DOCUMENTS] + [
        generate_edge_case_text(rng, 900) for _ in range(300)
    ]
    rows, expected_texts = [], []
    for text in texts:
        current_text, edit_batches = text or "", []
        for _ in range(3):
            offsets = sorted(
                rng.choices(range(len(current_text) + 1), k=2 * rng.randint(0, 4))
            )
            ends = [
                rng.choice([a, min(a + 1, b), b])
                for a, b in zip(offsets[::2], offsets[1::2])
            ]
            edits = [
                (a, b, generate_edge_case_text(rng, rng.choice([0, 2, 900])))
                for a, b in zip(offsets[::2], ends)
            ]
            for start, end, replacement in reversed(edits):
                current_text = current_text[:start] + replacement + current_text[end:]
            edit_batches.append(edits)
        rows.append((len(rows), text, *edit_batches))
        expected_texts.append(current_text)

    schema = (
        f"doc_id bigint, text string, a {EDITS_TYPE}, b {EDITS_TYPE}, c {EDITS_TYPE}"
    )
    counts_df = with_token_trees(create_df(spark, schema, rows).coalesce(2), path)
    assert [row.n_tokens for row in counts_df.collect()] == list(
        map(len, encode_full_texts(name, texts))
    )
    for edits_column in "abc":
        counts_df = apply_edits(counts_df, path, edits_column)
    for row, text, ids in zip(
        counts_df.collect(),
        expected_texts,
        encode_full_texts(name, expected_texts),
        strict=True,
    ):
        assert (row.text, row.n_tokens, row.tree_chars[1]) == (
            text,
            len(ids),
            len(text),
        )
        for tree in (row.tree_chars, row.tree_tokens):
            assert all(
                tree[i] == tree[2 * i] + tree[2 * i + 1]
                for i in range(1, len(tree) // 2)
            )


def test_edit_in_long_text_reencodes_only_nearby_text(spark):
    path = resolve_tokenizer_path(VOCABULARIES[0])
    text = generate_text(0, 300_000)
    schema = "doc_id bigint, start bigint, end bigint, replacement string"
    edits_df = create_df(
        spark,
        schema,
        [(1, 70_000, 70_003, "new")] * 2 + [(3, 0, 1, "x"), (None, 0, 1, "x")],
    )
    input_df = with_conflicting_columns(
        create_documents_df(spark, [(1, text), (2, "same")]), "N_TOKENS", "edits"
    )
    edited_df = apply_edits(
        with_edits(with_token_trees(input_df, path), edits_df), path
    )
    edited_row, unchanged_row = (
        edited_df.select("doc_id", "n_tokens", "n_reencoded")
        .orderBy("doc_id")
        .collect()
    )
    (ids,) = encode_full_texts(VOCABULARIES[0], [text[:70_000] + "new" + text[70_003:]])
    assert edited_row.n_tokens == len(ids) and 0 < edited_row.n_reencoded < 400
    assert unchanged_row.n_reencoded == 0
    assert_conflicting_columns_preserved(edited_df)


def test_edge_case_edits_produce_expected_text(spark):
    cases = [
        (None, "abcdef"),
        ([None, (None, 2, "x")], "abcdef"),
        ([(2, None, "x")], "abxcdef"),
        ([(2, 4, None)], "abef"),
        ([(4, 2, "x")], "abcdxef"),
        ([(99, 100, ">"), (-5, 0, "<")], "<abcdef>"),
        ([(1, 4, "x"), (2, 5, "y")], "axyf"),
        ([(3, 3, "2"), (3, 3, "1")], "abc21def"),
        ([(0, 6, "")], ""),
    ]
    path = resolve_tokenizer_path(VOCABULARIES[0])
    schema = f"text string, edits {EDITS_TYPE}, wanted string"
    input_df = create_df(spark, schema, [("abcdef", *case) for case in cases]).coalesce(
        1
    )
    edited_df = apply_edits(with_token_trees(input_df, path), path)
    assert to_multiset(edited_df, "text", "wanted") == Counter(
        (expected, expected) for _, expected in cases
    )


def test_recomputes_token_count_when_tree_is_missing(spark):
    texts = [generate_text(0, 500), None]
    schema = f"text string, edits {EDITS_TYPE}, tree_chars array<int>, tree_tokens array<int>"
    input_df = create_df(spark, schema, [{"text": text} for text in texts])
    actual = apply_edits(input_df, resolve_tokenizer_path(VOCABULARIES[0])).collect()
    assert [row.n_tokens for row in actual] == list(
        map(len, encode_full_texts(VOCABULARIES[0], texts))
    )
