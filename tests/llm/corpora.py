"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.frames import create_literal_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va wo xi yo zu".split()
COMMON_WORDS = "the of and to in is it that for on".split()

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "0 1 band block budget chunk clique count domain group hub key label n_tokens node record "
    "route row row_key salt score slices spans target ticket version weight"
).split()


def random_words(rng: random.Random, length: int) -> list[str]:
    """Generate words that mimic natural language: a few common words among many rare ones."""
    return [
        (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(length)
    ]


def random_sentences(rng: random.Random, length: int) -> str:
    """Generate ``length`` words of prose with capitalisation, commas and full stops."""
    words, is_sentence_start = [], True
    for word in random_words(rng, length):
        punctuation = rng.choices(["", ",", "."], [16, 1, 2])[0]
        words.append((word.capitalize() if is_sentence_start else word) + punctuation)
        is_sentence_start = punctuation == "."
    return " ".join(words)


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    result = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(result))
        result[index : index + 1] = rng.choice(
            [random_words(rng, 1), [], [result[index], *random_words(rng, 1)]]
        )
    return result


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return create_literal_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each internal column name, plus one whose name needs escaping."""
    return df.withColumns(
        {name: F.lit(f"my {name}") for name in [*INTERNAL_COLUMN_NAMES, "a.b`c"]}
    )


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((components[left], components[right]))
        if low != high:
            components = {
                node: low if label == high else label
                for node, label in components.items()
            }
    return components
