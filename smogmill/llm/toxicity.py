"""Toxicity scoring for deobfuscated text.

Texts are first deobfuscated by :mod:`smogmill.llm.deobfuscation`, then scored with a noisy-OR model
over words and word stems. Any term can make a text toxic on its own, with a probability that grows
with its relative frequency. Terms that only co-occur with toxic terms are explained away and get
no weight.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    log,
    when,
    xxhash64,
)

from smogmill.llm.arrays import (
    to_byte_buffers,
    sliding_uint64,
    expand_ranges,
    build_list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
)
from smogmill.llm.batches import (
    Batches,
    map_text_batches,
    to_numpy_columns,
    iter_text_slices,
    with_computed_columns,
)
from smogmill.llm.deobfuscation import (
    CharacterModel,
    fit_character_model,
    with_restored_text,
)
from smogmill.llm.tables import (
    get_shuffle_partitions,
    sanitize_text,
    unique_column_name,
)
from smogmill.llm.words import split_words
from smogmill.session import materialize

MAX_TRAINING_DOCUMENTS = 20_000
MAX_VOCAB_SIZE = 4_096
THRESHOLD = 0.5

STEM_BYTES = (4, 5, 6, 7)

# Minimum log-likelihood ratio in favour of the toxic class for a term to be selected.
MIN_EVIDENCE = 3.0

# Term strength is (count per USUAL_WORDS) ** DAMPING, with text length floored at FEWEST_WORDS.
DAMPING, USUAL_WORDS, FEWEST_WORDS = 0.75, 200, 50

# Longer texts are scored in equal-sized passages, so clean text can't dilute a toxic section.
PASSAGE_WORDS = 1_000

# Noisy-OR leak: the baseline hazard of a text with no toxic terms.
LEAK_PROBABILITY = 0.005

_EM_ITERATIONS = 60
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class ToxicityModel(NamedTuple):
    """A character model for deobfuscation, and the weight of each toxic term."""

    characters: CharacterModel
    terms: np.ndarray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability, taken as the maximum over its passages."""
        words = split_words(self.characters.restore(texts))
        n_words = np.diff(words.offsets)
        n_passages = n_words // PASSAGE_WORDS + 1
        row = lengths_to_row_indices(n_passages)
        starts = (
            words.offsets[row]
            + expand_ranges(0 * n_passages, n_passages)
            * n_words[row]
            // n_passages[row]
        )
        lengths = np.diff(starts, append=len(words.values))
        passage, term, strength = _compute_term_strengths(
            words.values, lengths, self.terms
        )
        hazards = np.bincount(passage, strength * self.weights[term], len(row))
        return -np.expm1(
            -LEAK_PROBABILITY
            - np.maximum.reduceat(hazards, lengths_to_offsets(n_passages)[:-1])
        )


def fit_toxicity(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Fit the character model on all of ``documents_df`` and the term weights on ``labels_df``.

    ``labels_df`` has ``doc_id`` and ``toxic`` (0 or 1). Up to ``max_documents`` labelled documents
    are sampled by hash, then deduplicated by text. Null labels are ignored, and conflicting labels
    resolve to toxic. Unless both classes are present, every text scores near 0.
    """
    sampled_labels_df = (
        labels_df.filter(col("toxic").isNotNull() & col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    training_df = (
        documents_df.select("doc_id", sanitize_text().alias("text"))
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .repartition(get_shuffle_partitions(documents_df), "doc_id")
    )
    char_model = fit_character_model(documents_df)
    restored = with_restored_text(training_df, char_model).groupBy("restored")
    restored = materialize(restored.agg(F.max("toxic").alias("toxic")))
    terms, evidence = _select_toxic_terms(restored)
    schema = "terms array<int>, strengths array<float>"
    features_df = with_computed_columns(
        restored, partial(_build_term_arrays, terms), [col("restored")], schema
    )
    examples = features_df.select(
        xxhash64("restored").alias("id"), "toxic", "terms", "strengths"
    ).toArrow()
    return ToxicityModel(
        char_model, terms, _fit_weights(examples.sort_by("id"), evidence)
    )


def with_toxicity(
    documents_df: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the toxicity probability (0 to 1) of the full ``text``.

    The score depends only on the text. Null and empty texts get the minimum score.
    """
    return with_computed_columns(
        documents_df,
        partial(_score_column, model),
        [sanitize_text()],
        f"`{output_col}` double",
    )


def drop_toxic(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    score_col = unique_column_name(documents_df, "score")
    return (
        with_toxicity(documents_df, model, score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def _score_column(model: ToxicityModel, texts: pa.Array) -> tuple[np.ndarray]:
    return (model.score(texts),)


def _word_terms(words: pa.Array) -> np.ndarray:
    """Return one row per word: its hash, then its prefix stems (0 where the word is too short)."""
    data, offsets = to_byte_buffers(words)
    windows = sliding_uint64(data)
    lengths = np.diff(offsets)
    prefix = windows[offsets[:-1]] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    suffix = windows[np.maximum(offsets[1:] - 8, 0)] * (lengths > 8)
    stems = (
        (prefix & _LOW_BYTE_MASKS[size]) * (lengths >= size) for size in STEM_BYTES
    )
    return np.stack([mix64(mix64(prefix) + suffix), *stems], axis=1).view(np.int64)


def _compute_term_strengths(
    words: pa.Array, lengths: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return sparse (row, term index, strength) arrays, given per-row word counts ``lengths``."""
    word_terms = _word_terms(words)
    term_indices = (
        pc.index_in(word_terms.ravel(), pa.array(terms)).fill_null(-1).to_numpy()
    )
    matches = np.flatnonzero(term_indices >= 0)
    keys, counts = np.unique_counts(
        lengths_to_row_indices(lengths)[matches // word_terms.shape[1]] << 32
        | term_indices[matches]
    )
    row, term = np.divmod(keys, 2**32)
    length_norm = np.maximum(lengths, FEWEST_WORDS) / USUAL_WORDS
    return row, term, (counts / length_norm[row]) ** DAMPING


def _build_term_arrays(terms: np.ndarray, restored: pa.Array) -> list[pa.Array]:
    words = split_words(restored)
    row, term, strength = _compute_term_strengths(
        words.values, np.diff(words.offsets), terms
    )
    columns = term.astype(np.int32), strength.astype(np.float32)
    return [
        build_list_array(row, len(restored), pa.array(column)) for column in columns
    ]


def _count_terms(batches: Batches) -> Batches:
    """Yield each term's total and toxic document frequencies for every batch slice."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["restored"]):
            words = split_words(batch["restored"][row_slice])
            (is_toxic,) = to_numpy_columns(batch[row_slice], "toxic")
            terms, term_indices = np.unique_inverse(_word_terms(words.values))
            keys, _ = np.unique_counts(words.places.row[:, None] << 32 | term_indices)
            row, term_indices = np.divmod(keys, 2**32)
            toxic_counts = np.bincount(
                term_indices[is_toxic[row]], minlength=len(terms)
            )
            yield pa.record_batch(
                {
                    "term": terms,
                    "texts": np.bincount(term_indices),
                    "toxic": toxic_counts,
                }
            )


def _select_toxic_terms(restored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms most associated with toxic texts, and their log-likelihood ratios."""
    (prior,) = restored.agg(avg(col("toxic").cast("int"))).first()
    if prior in (None, 0, 1):
        return np.zeros(0, np.int64), np.zeros(0)
    n_texts, n_toxic = F.sum("texts"), F.sum("toxic")
    toxic_rate = n_toxic / n_texts
    clean_llr = coalesce(
        (n_texts - n_toxic) * log((1 - toxic_rate) / (1 - prior)), lit(0)
    )
    top_terms = (
        map_text_batches(
            restored, _count_terms, "term bigint, texts bigint, toxic bigint"
        )
        .groupBy("term")
        .agg(
            when(
                toxic_rate > prior, n_toxic * log(toxic_rate / prior) + clean_llr
            ).alias("evidence")
        )
        .filter((col("evidence") >= MIN_EVIDENCE) & (col("term") != 0))
        .orderBy(desc("evidence"), "term")
        .limit(MAX_VOCAB_SIZE)
        .toArrow()
    )
    return top_terms["term"].to_numpy(), top_terms["evidence"].to_numpy()


def _fit_weights(examples: pa.Table, evidence: np.ndarray) -> np.ndarray:
    """Fit term weights by expectation maximization, attributing each toxic label to its terms."""
    if not len(evidence):
        return np.zeros(0)
    row = lengths_to_row_indices(pc.list_value_length(examples["terms"]).to_numpy())
    term, strength = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("terms", "strengths")
    )
    is_toxic = examples["toxic"].to_numpy()[row]
    # False positives cost more than false negatives, so clean texts get double weight.
    exposure = np.bincount(term, strength * np.where(is_toxic, 1, 2), len(evidence))
    row = row[is_toxic]
    term = term[is_toxic]
    strength = strength[is_toxic]

    # Terms with weaker evidence get lower initial weights and stronger regularization.
    penalty = (10 / evidence) ** 2
    weights = evidence**3
    weights /= np.median(np.bincount(row, strength * weights[term])[np.unique(row)])
    for _ in range(_EM_ITERATIONS):
        hazards = strength * weights[term]
        responsibilities = (
            hazards / -np.expm1(-LEAK_PROBABILITY - np.bincount(row, hazards))[row]
        )
        weights = np.bincount(term, responsibilities, len(weights)) / (
            exposure + penalty * (0.05 + weights)
        )
    return weights
