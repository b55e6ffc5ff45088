"""Test secret scanning. All credentials are fake, built from random or repeated characters."""

import hashlib
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from smogmill.llm import queries, secret_network
from smogmill.llm.secret_examples import generate_synthetic_findings
from smogmill.llm.secret_network import SecretNetwork, CandidateContext
from smogmill.llm.secret_scan import (
    fit_secret_model,
    redact_secrets,
    build_rule_labelled_findings,
    with_secrets,
)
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

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"
HEX, ACCESS = "0f" * 12, "AKIA" + "X7" * 8
EDGE_CASES = [
    f"😀 TOKEN\" : '{HEX}' {HEX[:-1]} {ACCESS} {ACCESS[:-1]} x{HEX}g",
    "password=12345 passwd=123456 Api_Key:a/b+c=d apikey\t=abcdefg",
    "token:token:abcdefg secret=secret=abcdef",
    "to\N{KELVIN SIGN}en=abcdefg \N{LATIN SMALL LETTER LONG S}ecret=abcdefg token=abcäöü",
    f"AKIA{ACCESS}{'1' * 30}",
    generate_text(0, 150_000) + "secret = " + "ab12" * 20_000,
]


def find_rule_spans(text):
    assignment_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern += r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
    spans = [(*m.span(), "assign") for m in assignments if len(m[2]) >= 6]
    spans += [
        (*m.span(), "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    spans.sort(key=lambda span: span[0])
    return [f"{kind}:{start}:{end}" for start, end, kind in spans]


def create_findings_df(spark, findings):
    return create_df(
        spark,
        FINDINGS_SCHEMA,
        [(*candidate, is_secret) for candidate, is_secret in findings],
    )


@pytest.fixture(scope="module")
def model(spark):
    documents = [
        (
            n,
            f"{generate_text(n, 9)}password={HEX} {generate_text(n, 9)}mail{n}.example.com",
        )
        for n in range(40)
    ]
    return fit_secret_model(
        build_rule_labelled_findings(
            create_documents_df(spark, documents + EDGE_CASE_DOCUMENTS)
        )
    )


def test_query_returns_all_rule_spans_and_no_learned_spans_in_plain_text(
    spark, medium_dir, tmp_path
):
    corpus_rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    rows = [*corpus_rows, *enumerate(EDGE_CASES, start=-100), *EDGE_CASE_DOCUMENTS]
    actual = queries.secret_spans(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()

    def build_expected_row(doc_id, text):
        spans = ",".join(find_rule_spans(text or ""))
        counts = (spans.count(kind) for kind in ("assign", "access", "hex"))
        return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans

    def drop_learned_spans(spans):
        return ",".join(
            span for span in spans.split(",") if not span.startswith("learned")
        )

    rule_results = Counter((*row[:5], drop_learned_spans(row.spans)) for row in actual)
    assert rule_results == Counter(build_expected_row(*row) for row in rows)
    assert not any("learned" in row.spans for row in actual if (row.doc_id or 0) >= 0)


def test_assignment_span_covers_full_match_and_sorts_by_keyword_offset(spark, tmp_path):
    rows = [
        (1, f'😀 token = "{HEX}"'),
        (2, "password=12345"),
        (3, f"{ACCESS}TOKEN:{ACCESS}"),
    ]
    expected = {
        1: "assign:2:35,hex:11:35",
        2: "",
        3: "access:0:25,assign:20:46,access:26:46",
    }
    actual = queries.secret_spans(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert {row.doc_id: (row.spans, row.base_sha256) for row in actual} == {
        doc_id: (spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in expected.items()
    }


def test_network_detects_secrets_missed_by_rules_and_ignores_hard_negatives(
    spark, model
):
    token = "".join(
        random.Random(0).choices(string.ascii_letters + string.digits, k=36)
    )
    positives = [
        f"use ghp_{token} here",
        f"Authorization: Bearer {token}",
        f'pwd = "{token[:9]}#4!"',
    ]
    negatives = [
        "call getUserNameFromConfig now",
        "id=123e4567-e89b-42d3-a456-426614174000",
        "see /usr/lib64/report.txt or mail7.example.com",
        "password = ********",
    ]
    scanned_rows = with_secrets(
        create_documents_df(spark, enumerate(positives + negatives)), model
    ).collect()
    secrets_by_text = {
        row.text: [row.text[s.start : s.end] for s in row.secrets]
        for row in scanned_rows
    }
    assert [secrets_by_text[text] for text in positives] == [
        [f"ghp_{token}"],
        [token],
        [f"{token[:9]}#4!"],
    ]
    assert not any(secrets_by_text[text] for text in negatives)


def test_model_meets_recall_target_and_is_calibrated_on_unseen_findings(model):
    candidates, labels = zip(*generate_synthetic_findings(2_000, seed=7))
    probabilities = model.probabilities(candidates)
    labels = np.array(labels)
    predictions = probabilities >= model.threshold
    assert predictions[labels].mean() >= 0.97 and predictions[~labels].mean() <= 0.04
    assert abs(probabilities.mean() - labels.mean()) < 0.02
    assert np.mean((probabilities - labels) ** 2) < 0.03


def test_threshold_is_lowered_to_meet_target_recall(spark):
    def generate_noisy_findings(seed):
        """Generate findings with 10% of negatives mislabelled as secrets, regardless of content."""
        findings = enumerate(generate_synthetic_findings(4_000, seed=seed))
        return [
            (candidate, is_secret or n % 20 == 1)
            for n, (candidate, is_secret) in findings
        ]

    model = fit_secret_model(
        create_findings_df(spark, generate_noisy_findings(1)),
        target_recall=0.97,
        generated=0,
    )
    secrets = [
        candidate for candidate, is_secret in generate_noisy_findings(2) if is_secret
    ]
    assert model.threshold < 0.3
    assert np.mean(model.probabilities(secrets) >= model.threshold) >= 0.95


def test_fit_rejects_single_class_findings(spark):
    findings_df = create_df(
        spark, FINDINGS_SCHEMA, [(None, "x", None, True), ("", None, "", False)]
    )
    with pytest.raises(ValueError, match="both classes"):
        fit_secret_model(findings_df, generated=0)


def test_gradients_match_finite_differences(model):
    candidates = [
        CandidateContext("key=", "aB3xY9", " z"),
        CandidateContext("", "word", ""),
    ]
    labels = np.array([0, 1])
    network = SecretNetwork(*(0.5 * w.astype(float) for w in model.network))

    def compute_loss(weights):
        logits = secret_network._ForwardPass(SecretNetwork(*weights), candidates).logits
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for layer, gradient in enumerate(
        secret_network._ForwardPass(network, candidates).gradients(labels)
    ):
        step = np.random.default_rng(layer).normal(0, 1e-7, gradient.shape)
        perturbed = [
            weights + step if i == layer else weights
            for i, weights in enumerate(network)
        ]
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            np.sum(gradient * step), rel=1e-3
        )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, model):
    rows = [(1, f"é token='{HEX}' and {ACCESS}"), (2, f"{HEX}."), *EDGE_CASE_DOCUMENTS]
    input_df = with_conflicting_columns(create_documents_df(spark, rows), "secrets")
    redacted_df = redact_secrets(input_df, model)
    expected = [
        (1, "é token='[REDACTED]' and [REDACTED]"),
        (2, "[REDACTED]."),
        *EDGE_CASE_DOCUMENTS,
    ]
    expected[expected.index((905, "a" * 3_000))] = (905, "[REDACTED]")
    assert (
        to_multiset(redacted_df, "doc_id", "text") == Counter(expected)
        and redacted_df.columns == input_df.columns
    )
    assert_conflicting_columns_preserved(with_secrets(input_df, model))
