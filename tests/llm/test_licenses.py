"""Tests for licence template matching against phrase search and regexes. All texts are synthetic."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from smogmill.llm import queries
from smogmill.llm.licenses import with_licenses
from smogmill.llm.token_automaton import compile_templates
from smogmill.llm.words import split_words
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_conflicting_columns_preserved,
    create_documents_df,
    plain_words,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    write_corpus,
)

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
* Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. """
NO_ENDORSEMENT = """3. Neither the name of {} nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""


def brute_force_phrase_search(doc_id, text):
    words = plain_words(text)
    matches = [
        (start, label)
        for phrase, label in (
            (phrase.split(), label) for phrase, label in PHRASES.items()
        )
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_license_labels_match_brute_force_phrase_search(spark, medium_dir, tmp_path):
    synthetic_texts = [
        "CC BY-NC cc_by_nc UNDER the MIT\nlicense",
        "ends with cc by",
        "nc",
        "cc by ncé",
    ]
    rows = [
        *read_table_rows(medium_dir, "documents", "doc_id", "text"),
        *enumerate(
            [*synthetic_texts, generate_text(0, 200_000) + "Apache License, Version 2"],
            start=-100,
        ),
        *EDGE_CASE_DOCUMENTS,
    ]
    results = queries.license_labels(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert Counter(row[:6] for row in results) == Counter(
        brute_force_phrase_search(*row) for row in rows
    )
    for row in results:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)
    assert {"gpl-3", "all-rights-reserved"} <= {row.labels for row in results}


def test_only_optional_and_replaceable_text_may_differ_from_template(spark):
    expected = {
        BSD + "THIS SOFTWARE IS PROVIDED AS IS": {"bsd-2-clause"},
        BSD + NO_ENDORSEMENT.format("Example Mills, Inc."): {"bsd-3-clause"},
        BSD + NO_ENDORSEMENT.format(""): set(),
        BSD + NO_ENDORSEMENT.format("word " * 11): set(),
        BSD.replace("are\npermitted", "are not permitted")
        + NO_ENDORSEMENT.format("X"): set(),
        "SPDX-License-Identifier: GPL-2.0-only": {"gpl-2"},
        "Released under the GNU Lesser General Public License v2.1": {"lgpl-2.1"},
        "a Creative Commons Attribution-ShareAlike 4.0 work": {"cc-by-sa"},
        "CC BY-NC-ND 3.0": {"cc-by-nc", "cc-by-nc-nd"},
        "I studied at MIT and have a driving license": set(),
    }
    result_df = with_licenses(
        with_conflicting_columns(
            create_documents_df(spark, enumerate(expected)), "n_words"
        )
    )
    assert {
        row.text: {m.label for m in row.licenses} for row in result_df.collect()
    } == expected
    assert_conflicting_columns_preserved(result_df)


def generate_random_template(rng, depth=0):
    """Generate random template markup and an equivalent regex over one-letter words."""
    markup, pattern = "", ""
    for _ in range(rng.randint(1, 3)):
        kind = rng.choice("wwwv[{" if depth < 2 else "w")
        letter = rng.choice("abc")
        if kind in "wv":
            fragment = (letter, letter) if kind == "w" else ("<<any:2>>", ".{1,2}")
        else:
            inner_markup, inner_pattern = map(
                "|".join, zip(*(generate_random_template(rng, depth + 1) for _ in "12"))
            )
            optional = f"[[{inner_markup}]]", f"(?:{inner_pattern})?"
            fragment = (
                optional
                if kind == "["
                else ("{{" + inner_markup + "}}", f"(?:{inner_pattern})")
            )
        markup = f"{markup} {fragment[0]} "
        pattern = pattern + fragment[1]
    return markup, pattern


def test_automaton_matches_equivalent_regex():
    rng = random.Random(0)
    templates = [
        t
        for t in (generate_random_template(rng) for _ in range(60))
        if not re.fullmatch(t[1], "")
    ]
    texts = ["".join(rng.choices("abcd", k=rng.randint(0, 14))) for _ in range(40)]
    words = split_words(pa.array([" ".join(text) for text in texts]))
    expected = {
        (offset + start, template_id): offset + end
        for text, offset in zip(texts, words.offsets)
        for template_id, (_, pattern) in enumerate(templates)
        for start in range(len(text))
        for end in range(start + 1, len(text) + 1)
        if re.fullmatch(pattern, text[start:end])
    }
    start, template_id, end = compile_templates(
        [markup for markup, _ in templates]
    ).matches(words)
    assert dict(zip(zip(start, template_id), end)) == expected


@pytest.mark.parametrize("markup", ["a [[b", "a }}", "{{a]]", "[[all optional]]", ""])
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        compile_templates([markup])
