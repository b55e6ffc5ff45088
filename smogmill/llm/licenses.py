"""Template-based licence detection: a match requires all of a template's mandatory words."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smogmill.llm.arrays import Ranges, build_list_array
from smogmill.llm.batches import with_computed_columns
from smogmill.llm.license_templates import TEMPLATES, LicenseTemplate
from smogmill.llm.tables import sanitize_text
from smogmill.llm.token_automaton import TokenAutomaton, compile_templates
from smogmill.llm.words import split_words

_MATCHES_TYPE = (
    "array<struct<template: string, label: string, start: bigint, end: bigint>>"
)


def with_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Add or replace ``licenses``, ``n_words`` and ``n_license_words`` without a shuffle.

    Words are runs of letters and digits, with A to Z lowercased. ``licenses`` holds the longest
    match of each template at each word position in ``text`` as (template, label, start, end),
    sorted by start and template. ``n_license_words`` counts the words covered by any match.
    Rows are scanned independently, and a null text has no words.
    """
    automaton = compile_templates([template.markup for template in templates])
    names = pa.array([template.name for template in templates], pa.string())
    labels = pa.array([template.label for template in templates], pa.string())
    schema = f"licenses {_MATCHES_TYPE}, n_words bigint, n_license_words bigint"
    return with_computed_columns(
        documents, partial(_scan, automaton, names, labels), [sanitize_text()], schema
    )


def _scan(
    automaton: TokenAutomaton, names: pa.Array, labels: pa.Array, texts: pa.Array
) -> tuple:
    words, num_rows = split_words(texts), len(texts)
    starts, template_indices, ends = automaton.matches(words)
    row_indices = words.places.row[starts]
    spans = Ranges(
        row_indices,
        starts - words.offsets[row_indices],
        ends - words.offsets[row_indices],
    )
    matches = pa.StructArray.from_arrays(
        [
            names.take(template_indices),
            labels.take(template_indices),
            spans.start,
            spans.end,
        ],
        ["template", "label", "start", "end"],
    )
    return (
        build_list_array(row_indices, num_rows, matches),
        np.diff(words.offsets),
        spans.merged().totals(num_rows),
    )
