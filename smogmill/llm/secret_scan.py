"""Credential detection and redaction.

Three regex rules detect high-confidence secrets. Broader patterns generate additional candidates,
and a character-level network scores each candidate in context. Its logits are calibrated on
held-out findings, which are also used to choose a threshold that meets the target recall.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    inline,
    left,
    lit,
    regexp_extract_all,
    right,
    xxhash64,
)

from smogmill.llm.batches import with_computed_columns
from smogmill.llm.secret_examples import generate_synthetic_findings
from smogmill.llm.secret_network import (
    CONTEXT_AFTER,
    CONTEXT_BEFORE,
    WINDOW_CHARS,
    SecretNetwork,
    CandidateContext,
    sigmoid,
    train_network,
)
from smogmill.llm.tables import sanitize_text, unique_column_name

# Rule name -> (pattern, minimum secret length). The last capture group holds the secret.
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Candidates for the network: any assigned value, and any long token that isn't a plain word.
ASSIGNED_VALUE_PATTERN = (
    r"""[A-Za-z]["']? {0,3}(?:= {0,3}["']?|: {0,3}["'])([\w+/.!#$%*^-]{8,}=?=?)"""
)
LONG_TOKEN_PATTERN = r"([\w+/-][\w+/.-]{8,}[\w+/-](?:==?(?![\w\"']))?)"
MIXED_CHARS_PATTERN = r"[A-Za-z][\w+/.-]?\d|\d[A-Za-z]|[a-z][A-Z]"
LEARNED_KIND = "learned"

TARGET_RECALL = 0.98
MAX_TRAINING_FINDINGS = 10_000
NUM_SYNTHETIC_FINDINGS = 8_000
REDACTION_MARKER = "[REDACTED]"

_FINDINGS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, probability: double,"
    " match_start: bigint>>"
)
_PREFILTER_PATTERN = "|".join(
    [*(rule for rule, _ in RULES.values()), ASSIGNED_VALUE_PATTERN, MIXED_CHARS_PATTERN]
)


class SecretModel(NamedTuple):
    """A trained network with its Platt scaling parameters and decision threshold."""

    network: SecretNetwork
    slope: float
    intercept: float
    threshold: float

    def probabilities(self, contexts: Sequence[CandidateContext]) -> np.ndarray:
        """Return the calibrated probability that each candidate is a secret."""
        return sigmoid(self.slope * self.network.logits(contexts) + self.intercept)


def fit_secret_model(
    findings: DataFrame,
    target_recall: float = TARGET_RECALL,
    max_findings: int = MAX_TRAINING_FINDINGS,
    generated: int = NUM_SYNTHETIC_FINDINGS,
) -> SecretModel:
    """Train a model on labelled ``findings`` with columns (before, value, after, is_secret).

    Samples up to ``max_findings`` distinct findings by hash. A long value counts once per window,
    and findings without a value or label are ignored. ``generated`` is the number of synthetic
    findings to add, and can be 0 if there are enough reviewed ones. A quarter of the values are
    held out for calibration. The threshold is 0.5, lowered as needed to reach ``target_recall`` on
    the held-out set.
    """
    window_pattern = f"(?s).{{1,{WINDOW_CHARS}}}"
    sample = (
        findings.filter(col("is_secret").isNotNull())
        .select(
            right(sanitize_text("before"), lit(CONTEXT_BEFORE)).alias("before"),
            explode(regexp_extract_all("value", lit(window_pattern), 0)).alias("value"),
            left(sanitize_text("after"), lit(CONTEXT_AFTER)).alias("after"),
            col("is_secret").cast("boolean"),
        )
        .distinct()
        .orderBy(xxhash64("before", "value", "after", "is_secret"))
        .take(max_findings)
    )
    vocabulary = sorted(
        {word for row in sample for word in re.findall(r" ([^\W\d_]+)", row.before)}
    )
    labelled = [(CandidateContext(*row[:3]), row.is_secret) for row in sample]
    labelled += generate_synthetic_findings(generated, vocabulary)
    splits = [], []
    for finding in labelled:
        splits[zlib.crc32(finding[0].value.encode()) % 4 == 0].append(finding)
    if any(len({is_secret for _, is_secret in split}) < 2 for split in splits):
        raise ValueError(
            "too few findings: training and calibration both need both classes"
        )

    (train_contexts, train_labels), (holdout_contexts, holdout_labels) = (
        zip(*split) for split in splits
    )
    network = train_network(train_contexts, np.array(train_labels))
    holdout_labels = np.array(holdout_labels)
    model = SecretModel(
        network,
        *_fit_platt_scaling(network.logits(holdout_contexts), holdout_labels),
        threshold=0.5,
    )
    positive_scores = np.sort(model.probabilities(holdout_contexts)[holdout_labels])
    max_false_negatives = max(
        math.floor((1 - target_recall) * (len(positive_scores) + 1)) - 1, 0
    )
    return model._replace(
        threshold=float(
            positive_scores[max_false_negatives:].min(initial=model.threshold)
        )
    )


def build_rule_labelled_findings(documents: DataFrame) -> DataFrame:
    """Build weakly labelled findings for :func:`fit_secret_model` when none have been reviewed.

    Rule matches are labelled as secrets. Other candidates are labelled as non-secrets if they have
    at most three word, uppercase or digit runs. Ambiguous candidates get a null label.
    """
    schema = "found array<struct<before: string, value: string, after: string, is_secret: boolean>>"
    labelled = with_computed_columns(
        documents.select("text"), _label_by_rules, [sanitize_text()], schema
    )
    return labelled.select(inline("found"))


def with_secrets(documents: DataFrame, model: SecretModel) -> DataFrame:
    """Add or replace ``secrets``: the (kind, start, end, probability) of each secret in ``text``.

    Offsets are in code points and ``end`` is exclusive. ``kind`` is a key of ``RULES`` or
    ``LEARNED_KIND``. Rule matches are kept regardless of probability and may overlap. The list is
    sorted by start, then by kind in that order. Rows are scanned independently, and null text has
    no secrets.

    A fifth field, ``match_start``, is the offset of the full rule match: the start of the keyword
    for ``assign``, and equal to ``start`` for all other kinds.
    """
    kernel = partial(_detect_secrets, model)
    return with_computed_columns(
        documents, kernel, [sanitize_text()], f"secrets {_FINDINGS_TYPE}"
    )


def redact_secrets(
    documents: DataFrame, model: SecretModel, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace each run of secret characters in ``text`` with ``marker``, preserving nulls."""
    redacted_col = unique_column_name(documents, "redacted")
    kernel = partial(_redact_texts, model, marker)
    redacted = with_computed_columns(
        documents, kernel, [sanitize_text()], f"{redacted_col} string"
    )
    return redacted.withColumn("text", coalesce(redacted_col, "text")).drop(
        redacted_col
    )


class _Candidate(NamedTuple):
    row: int
    kind: str
    start: int
    end: int
    match_start: int
    sighting: CandidateContext


def _iter_candidates(texts: pa.Array) -> Iterator[_Candidate]:
    """Yield candidates in order, using one combined regex to skip texts that can't have any."""
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        for kind, start, end, match_start in sorted(
            _iter_candidate_spans(text), key=lambda span: span[1]
        ):
            yield _Candidate(
                row,
                kind,
                start,
                end,
                match_start,
                CandidateContext.at(text, start, end),
            )


def _iter_candidate_spans(text: str) -> Iterator[tuple[str, int, int, int]]:
    """Yield rule match spans, then broader candidates that don't end inside an earlier span."""
    covered = bytearray(len(text))
    candidate_rules = [
        (LEARNED_KIND, (ASSIGNED_VALUE_PATTERN, 1)),
        (LEARNED_KIND, (LONG_TOKEN_PATTERN, 1)),
    ]
    for kind, (pattern, min_length) in [*RULES.items(), *candidate_rules]:
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(1)
            if end - start < min_length or kind == LEARNED_KIND and covered[end - 1]:
                continue
            if pattern is not LONG_TOKEN_PATTERN or re.search(
                MIXED_CHARS_PATTERN, match[1]
            ):
                covered[start:end] = b"\1" * (end - start)
                yield kind, start, end, start if kind == LEARNED_KIND else match.start()


def _label_by_rules(texts: pa.Array) -> tuple[list]:
    findings = [[] for _ in range(len(texts))]
    for row, kind, *_, context in _iter_candidates(texts):
        is_wordlike = len(re.findall(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+", context.value)) <= 3
        findings[row].append(
            (*context, True if kind != LEARNED_KIND else False if is_wordlike else None)
        )
    return (findings,)


def _detect_secrets(model: SecretModel, texts: pa.Array) -> tuple[list]:
    candidates = list(_iter_candidates(texts))
    secrets = [[] for _ in range(len(texts))]
    probabilities = model.probabilities(
        [candidate.sighting for candidate in candidates]
    )
    for candidate, probability in zip(candidates, probabilities.tolist()):
        row, kind, start, end, match_start, _ = candidate
        if kind != LEARNED_KIND or probability >= model.threshold:
            secrets[row].append((kind, start, end, probability, match_start))
    return (secrets,)


def _redact_texts(model: SecretModel, marker: str, texts: pa.Array) -> tuple[list]:
    """Return the redacted texts, with null for rows that contain no secrets."""
    (secrets,), redacted = _detect_secrets(model, texts), [None] * len(texts)
    for row in (row for row, findings in enumerate(secrets) if findings):
        text, parts, cursor = texts[row].as_py(), [], 0
        for _, start, end, *_ in secrets[row]:
            if start > cursor or not parts:
                parts += text[cursor:start], marker
            cursor = max(cursor, end)
        redacted[row] = "".join([*parts, text[cursor:]])
    return (redacted,)


def _fit_platt_scaling(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression with Newton's method, using smoothed targets (Platt, 1999)."""
    targets = np.where(labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2))
    design_matrix = np.stack([logits, np.ones(len(logits))], axis=1)
    coefficients = np.zeros(2)
    for _ in range(30):
        probabilities = sigmoid(design_matrix @ coefficients)
        hessian = design_matrix.T * (
            probabilities * (1 - probabilities)
        ) @ design_matrix + np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design_matrix.T @ (targets - probabilities)
        )
    return tuple(coefficients.tolist())
