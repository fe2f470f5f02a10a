"""Token counting for a unigram vocabulary, using Viterbi search without materialising tokens.

An Aho-Corasick automaton finds the pieces that end at each character. For every position, dynamic
programming stores only the best score and that path's token count. The search follows the rules of
the ``tokenizers`` library's unigram model:

- Scores are summed in double precision, and ties go to the path with the longest last piece.
- An out-of-vocabulary character can be consumed as unknown, scoring 10 below the minimum score.
- With byte fallback, an unknown character counts as one token per byte. Without it, consecutive
  unknown characters count as a single token.

Texts are first split at byte boundaries that no piece can span, which doesn't affect the best path.
The resulting segments are mostly words, and each distinct segment is searched once per task.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillstar.llm.arrays import lengths_to_offsets
from tillstar.llm.batches import (
    binary_array,
    broadcast,
    portions,
    flatten_bytes,
    text_sizes,
)

UNKNOWN_PENALTY = 10.0
MAX_CACHED_SEGMENTS = 300_000
MAX_CACHED_SEGMENT_LENGTH = 64
BATCH_SIZE_BYTES = 4 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A unigram vocabulary: piece ``scores`` and text preprocessing settings.

    Attributes:
        normaliser: Optional serialised SentencePiece model used to normalise the text first.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False
    normaliser: bytes | None = None


def read_vocabulary(path: Path) -> Vocabulary:
    """Read the pieces, scores and normaliser from a SentencePiece model file.

    Executors don't need access to the file. Control token names are treated as ordinary text. A
    byte-pair encoding (BPE) model is also read as a unigram vocabulary, so counts may differ from
    those produced by its merge rules.
    """
    proto = path.read_bytes()
    model = SentencePieceProcessor(model_proto=proto)
    special_token_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(len(model))
        if not any(is_special(piece_id) for is_special in special_token_checks)
    }
    return Vocabulary(scores, any(map(model.is_byte, range(len(model)))), proto)


class TokenCounter:
    """Counts the tokens of texts within a task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._is_cut = self._cuts(vocabulary).ravel()
        self._remembered = lru_cache(MAX_CACHED_SEGMENTS)(self._search)
        self._normalise: Callable[[str], str] = str
        if vocabulary.normaliser:
            self._normalise = SentencePieceProcessor(
                model_proto=vocabulary.normaliser
            ).normalize

    @staticmethod
    def _cuts(vocabulary: Vocabulary) -> np.ndarray:
        """Build a lookup table of the byte pairs that always have a token boundary between them."""
        is_boundary = np.zeros((256, 256), bool)
        if vocabulary.byte_fallback:
            is_boundary[:, np.arange(256) >> 6 != 0b10] = True
        else:
            known_ascii = [
                byte for byte in range(128) if chr(byte) in vocabulary.scores
            ]
            is_boundary[known_ascii, :] = is_boundary[:, known_ascii] = True
        data, offsets = flatten_bytes(pa.array(list(vocabulary.scores)))
        interior_positions = np.delete(np.arange(len(data)), offsets[:-1])
        is_boundary[data[interior_positions - 1], data[interior_positions]] = False
        return is_boundary

    def _search(self, segment: str) -> int:
        """Return the number of tokens on the Viterbi path through a segment."""
        best_scores = [0.0] + [-math.inf] * len(segment)
        counts = [0] * (len(segment) + 1)
        # Matches are ordered by end position, longest first, so a tie keeps the longer piece.
        matches = self._automaton.iter(segment)
        match, unknown_end = next(matches, None), -1
        for pos, character in enumerate(segment):
            end = pos + 1
            while match and match[0] == pos:
                length, score = match[1]
                if best_scores[end - length] + score > best_scores[end]:
                    best_scores[end], counts[end] = (
                        best_scores[end - length] + score,
                        counts[end - length] + 1,
                    )
                match = next(matches, None)
            if character not in self._vocabulary.scores:
                if best_scores[pos] + self._unknown_score > best_scores[end]:
                    byte_fallback = self._vocabulary.byte_fallback
                    num_tokens = (
                        len(character.encode()) if byte_fallback else unknown_end != pos
                    )
                    best_scores[end], counts[end] = (
                        best_scores[pos] + self._unknown_score,
                        counts[pos] + num_tokens,
                    )
                    unknown_end = end
        return counts[-1]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        data, offsets = flatten_bytes(
            pa.array(map(self._normalise, texts.to_pylist()), pa.string())
        )
        is_start = np.zeros(len(data) + 1, bool)
        is_start[1:-1] = self._is_cut[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        segments = pc.dictionary_encode(binary_array(data, starts).view(pa.string()))
        counts = [
            (
                self._remembered(segment)
                if len(segment) <= MAX_CACHED_SEGMENT_LENGTH
                else self._search(segment)
            )
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        cumulative_counts = lengths_to_offsets(
            np.array(counts, np.int64)[segments.indices.to_numpy()]
        )
        return np.diff(cumulative_counts[np.searchsorted(starts, offsets)])


def token_count(
    spark: SparkSession, vocabulary: Vocabulary, text_column: str = "text"
) -> Column:
    """Return the token count of the full text, excluding BOS and EOS tokens; 0 if null or empty.

    The count depends only on ``text_column``, so duplicate rows get the same count. Ties go to the
    path with the longest last piece.
    """
    broadcast_vocabulary = broadcast(spark, vocabulary)

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(broadcast_vocabulary.value)
        for texts in batches:
            chunk_ranges = portions(text_sizes(texts), BATCH_SIZE_BYTES)
            yield pa.array(
                np.concatenate(
                    [counter.count(texts[start:end]) for start, end in chunk_ranges]
                )
            )

    return count_tokens(F.make_valid_utf8(F.coalesce(text_column, F.lit(""))))
