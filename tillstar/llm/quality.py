"""Quality scoring by k-nearest-neighbour voting on latent semantic analysis (LSA) embeddings.

A text's terms are its words, word shapes such as ``Aa,`` or ``A!!``, word lengths and repetition
flags. Weighted term frequencies are projected onto the leading singular vectors of a labelled
sample. The sample's embeddings are broadcast, each document's exact cosine similarity to all of
them is computed in batches, and its nearest neighbours cast similarity-weighted votes. Scoring
requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tillstar.llm.arrays import is_run_start, ngram_hashes, mix64, lengths_to_offsets
from tillstar.llm.batches import (
    binary_array,
    broadcast,
    list_array,
    flatten_lists,
    make_text_udf,
)
from tillstar.llm.training import sample_labelled_documents
from tillstar.llm.words import Words

# Bucket count and weight for each term type: words, shapes, lengths and repetition flags.
TERM_BUCKETS = (512, 487, 21, 4)
TERM_WEIGHTS = (0.3, 1.0, 0.3, 1.0)
REPEAT_NGRAM_SIZE = 4
# A neighbour's vote weight is its cosine similarity raised to this power.
SHARPNESS = 16
COSINES_PER_BATCH = 1 << 20

# Maps each byte to its shape class: uppercase, digit or other letter. Other bytes are unchanged.
_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_SHAPES[ord("0") : ord("9") + 1] = ord("0")
_SHAPES[ord("a") : ord("z") + 1] = _SHAPES[0x80:] = ord("a")


def _shape_hashes(words: Words) -> np.ndarray:
    shapes = _SHAPES[words.data]
    is_new_run = is_run_start(shapes)
    is_new_run[words.starts] = True
    run_starts = np.flatnonzero(is_new_run)
    return Words(
        binary_array(
            shapes[run_starts], np.searchsorted(run_starts, words.text_offsets)
        )
    ).hashes()


def _repetition_flags(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Flag each word: 1 if it repeats the previous word, plus 2 if it ends an n-gram seen in its text."""
    salted_hashes = hashes + mix64(text_indices)
    flags = (~is_run_start(salted_hashes)).astype(np.int64)
    ngram_codes = (
        pa.array(ngram_hashes(salted_hashes, REPEAT_NGRAM_SIZE))
        .dictionary_encode()
        .indices.to_numpy()
    )
    flags[REPEAT_NGRAM_SIZE - 1 :] += 2 * ~is_run_start(
        np.maximum.accumulate(ngram_codes)
    )
    return flags


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return a document-term matrix of ``sqrt(term count / word count)``, one row per text."""
    words = Words(texts)
    hashes = words.hashes()
    text_indices = words.owners()
    terms_by_type = (
        hashes % TERM_BUCKETS[0],
        _shape_hashes(words) % TERM_BUCKETS[1],
        np.minimum(words.ends - words.starts, TERM_BUCKETS[2] - 1),
        _repetition_flags(hashes, text_indices),
    )
    counts = [
        np.bincount(
            text_indices * n_buckets + terms.view(np.int64),
            minlength=len(texts) * n_buckets,
        )
        for terms, n_buckets in zip(terms_by_type, TERM_BUCKETS, strict=True)
    ]
    counts = np.hstack([part.reshape(len(texts), -1) for part in counts])
    return np.sqrt(counts / np.maximum(np.diff(words.offsets), 1)[:, None]).astype(
        np.float32
    )


def _term_frequency_arrays(texts: pa.Array) -> pa.Array:
    offsets = lengths_to_offsets(np.full(len(texts), sum(TERM_BUCKETS)))
    return list_array(offsets, term_frequencies(texts).ravel())


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model with a term-to-latent-space ``projection`` and labelled unit embeddings."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        similarities = vectors @ self.vectors.T
        cutoff_rank = max(len(self.labels) - self.neighbours, 0)
        cutoff = np.partition(similarities, cutoff_rank, axis=1)[:, cutoff_rank, None]
        query_indices, neighbour_indices = np.divmod(
            np.flatnonzero(similarities >= cutoff - 1e-12), len(self.labels)
        )
        weights = (
            np.maximum(similarities[query_indices, neighbour_indices], 1e-3)
            ** SHARPNESS
        )
        return np.bincount(
            query_indices, weights * self.labels[neighbour_indices]
        ) / np.bincount(query_indices, weights)

    def embed(self, term_matrix: np.ndarray) -> np.ndarray:
        """Project ``term_frequencies`` to latent unit vectors; texts with no words map to zero."""
        return _l2_normalise(term_matrix @ self.projection)

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the similarity-weighted fraction of each text's neighbours labelled as good."""
        term_matrix = term_frequencies(texts)
        scores = term_matrix.any(axis=1).astype(np.float64)
        if len(self.labels):
            vectors = self.embed(term_matrix)
            batch_size = COSINES_PER_BATCH // len(self.labels) + 1
            for start in range(0, len(texts), batch_size):
                scores[start : start + batch_size] *= self._vote(
                    vectors[start : start + batch_size]
                )
        return pa.array(scores)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    dimensions: int = 32,
    neighbours: int = 9,
) -> QualityModel:
    """Fit a model on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    Args:
        max_rows: Maximum size of the labelled sample, collected at 4 kB per row and broadcast at
            ``8 * dimensions`` bytes per row. See ``sample_labelled_documents`` for eligible rows.
        neighbours: Number of nearest neighbours that vote. Ties at the cutoff are included.
    """
    features = make_text_udf(_term_frequency_arrays, "array<float>")("text")
    sample = sample_labelled_documents(documents, labels, "quality", features, max_rows)
    term_matrix = flatten_lists(sample["features"])[0].reshape(-1, sum(TERM_BUCKETS))
    has_words = term_matrix.any(axis=1)
    term_matrix = term_matrix[has_words]
    is_good = sample["label"].to_numpy()[has_words] > 0

    idf = 1 + np.log(
        (1 + len(term_matrix)) / (1 + np.count_nonzero(term_matrix, axis=0))
    )
    weights = (idf * np.repeat(TERM_WEIGHTS, TERM_BUCKETS)).astype(np.float32)
    tfidf = _l2_normalise(term_matrix * weights)
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    projection = (
        weights[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(term_matrix))]
    )
    return QualityModel(
        projection,
        _l2_normalise(term_matrix @ projection),
        is_good.astype(float),
        neighbours,
    )


def quality_score(
    spark: SparkSession, model: QualityModel, text_column: str = "text"
) -> Column:
    """Return a column of quality scores from 0 to 1; higher means more likely to be good.

    Texts that are null or have no words score 0. A model with no examples scores all others 1.
    The score depends only on the full, untruncated text, so duplicate rows get the same score.
    """
    broadcast_model = broadcast(spark, model)
    return make_text_udf(lambda texts: broadcast_model.value.scores(texts), "double")(
        text_column
    )
