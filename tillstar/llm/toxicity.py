"""Toxicity scoring: predicts a text's expected severity with cumulative-link ordinal regression.

Features are binary indicators for lowercased words and word stems. Weights are non-negative and
there is no length normalisation, so a few toxic terms in a long document aren't diluted. Scoring
requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstar.llm.arrays import HashIndex, is_run_start
from tillstar.llm.batches import (
    broadcast,
    list_array,
    flatten_lists,
    struct_array,
    make_text_udf,
    expand_struct,
)
from tillstar.llm.ordinal import fit_ordinal, sigmoid
from tillstar.llm.training import sample_labelled_documents
from tillstar.llm.words import extract_normalised_words

STEM_BYTES = (4, 5, 6, 7)
# Smoothing pseudo-count, in average documents, which shrinks the log-odds of rare terms.
PRIOR_DOCUMENTS = 10
# Minimum log-odds for a word to count as toxic when splitting the top grade.
TOXIC_TERM_THRESHOLD = 1.0

_PREDICTION_SCHEMA = (
    "struct<severity: double, p_toxic: double, grade: int, toxic: boolean>"
)


def _hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 31-bit term hashes (even for words, odd for stems) and the text index of each."""
    words = extract_normalised_words(texts)
    text_indices = words.owners()
    lengths = words.ends - words.starts
    parts = [(words.hashes() >> 34 << 1, text_indices)]
    for stem_length in STEM_BYTES:
        word_indices = np.flatnonzero(lengths > stem_length)
        parts.append(
            (
                words.prefix_hashes(word_indices, stem_length) >> 33 | 1,
                text_indices[word_indices],
            )
        )
    hashes, text_indices = map(np.concatenate, zip(*parts, strict=True))
    return hashes.view(np.int64), text_indices


def _deduplicate_terms_per_text(
    terms: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed_keys = np.sort(text_indices << 31 | terms)
    packed_keys = packed_keys[is_run_start(packed_keys)]
    return packed_keys & (2**31 - 1), packed_keys >> 31


def _build_term_lists(texts: pa.Array) -> pa.Array:
    terms, text_indices = _deduplicate_terms_per_text(*_hash_terms(texts))
    return list_array(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), terms.astype(np.int32)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: ``terms``, their ``weights`` and the ``thresholds`` between ``grades``."""

    terms: HashIndex
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def verdicts(self, texts: pa.Array, min_probability: float) -> pa.Array:
        """Predict the ``score_toxicity`` output columns for a batch of texts."""
        terms, text_indices = _hash_terms(texts)
        matched, term_indices = self.terms.find(terms)
        term_indices, text_indices = _deduplicate_terms_per_text(
            term_indices, text_indices[matched]
        )
        latent_scores = np.bincount(
            text_indices, self.weights[term_indices], len(texts)
        )
        cumulative_probs = sigmoid(self.thresholds - latent_scores[:, None])
        grade_probs = np.diff(cumulative_probs, axis=1, prepend=0.0, append=1.0)
        grade = self.grades[(1 - cumulative_probs >= min_probability).sum(axis=1)]
        return struct_array(
            severity=grade_probs @ self.grades,
            p_toxic=grade_probs @ (self.grades > 0),
            grade=grade.astype(np.int32),
            toxic=grade > 0,
        )


def _compute_log_odds(
    term_indices: np.ndarray, offsets: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Compute each term's smoothed log ratio of toxic to clean document frequency."""
    in_toxic = np.repeat(is_toxic, np.diff(offsets))
    frequencies = []
    for in_class, num_documents in (
        (in_toxic, is_toxic.sum()),
        (~in_toxic, (~is_toxic).sum()),
    ):
        frequency = np.full(
            term_indices.max(initial=-1) + 1, PRIOR_DOCUMENTS / max(len(is_toxic), 1)
        )
        np.add.at(frequency, term_indices[in_class], 1 / max(num_documents, 1))
        frequencies.append(frequency)
    return np.log(frequencies[0] / frequencies[1])


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    *,
    split_top_grade: bool = False,
    max_rows: int = 20_000,
    penalty: float = 3.0,
) -> ToxicityModel:
    """Fit a toxicity model on the grades in ``label_column``, where 0 is clean and higher is worse.

    Args:
        split_top_grade: Intended for binary labels. Moves top-grade documents up one grade if they
            contain more toxic words than the median for that grade.
        max_rows: Maximum size of the labelled sample, whose terms are collected to the driver. See
            ``sample_labelled_documents`` for which rows are eligible.
        penalty: Regularisation strength for a term with log-odds of 1. As in the adaptive lasso,
            more predictive terms are penalised less.
    """
    features = make_text_udf(_build_term_lists, "array<int>")("text")
    sample = sample_labelled_documents(
        documents, labels, label_column, features, max_rows
    )
    term_ids, offsets = flatten_lists(sample["features"])
    targets = sample["label"].to_numpy()
    encoded = pa.array(term_ids).dictionary_encode()
    terms = encoded.dictionary.to_numpy().astype(np.int64)
    term_ids = encoded.indices.to_numpy()
    log_odds = _compute_log_odds(term_ids, offsets, targets > 0)

    if split_top_grade and targets.any():
        is_toxic_word = (terms % 2 == 0) & (log_odds >= TOXIC_TERM_THRESHOLD)
        is_top_grade = targets == targets.max()
        toxic_word_counts = np.diff(
            np.searchsorted(np.flatnonzero(is_toxic_word[term_ids]), offsets)
        )
        targets = targets + (
            is_top_grade
            & (toxic_word_counts > np.median(toxic_word_counts[is_top_grade]))
        )
    grades, ranks = np.unique(targets, return_inverse=True)
    fit = fit_ordinal(
        term_ids, offsets, ranks, penalty / np.maximum(log_odds, 1e-3) ** 4
    )

    nonzero_indices = np.flatnonzero(fit.weights)
    nonzero_indices = nonzero_indices[np.argsort(terms[nonzero_indices])]
    grades = grades if len(grades) else np.zeros(1, np.int64)
    return ToxicityModel(
        HashIndex(terms[nonzero_indices]),
        fit.weights[nonzero_indices],
        fit.thresholds,
        grades,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, min_probability: float = 0.25
) -> DataFrame:
    """Add toxicity predictions for each row's full ``text``, replacing columns of the same name.

    - ``severity``: the expected grade
    - ``p_toxic``: the probability of a grade above 0
    - ``grade``: the highest grade reached with a probability of at least ``min_probability``
    - ``toxic``: whether ``grade`` is above 0

    The default threshold treats a false negative as three times as costly as a false positive. A
    null or empty text scores the same as one with no toxic terms. A model trained on a single grade
    always predicts that grade, and one trained on no labels predicts every text as clean.
    """
    broadcast_model = broadcast(documents.sparkSession, model)
    predict_udf = make_text_udf(
        lambda texts: broadcast_model.value.verdicts(texts, min_probability),
        _PREDICTION_SCHEMA,
    )
    return expand_struct(documents, predict_udf("text"))
