"""Jobs that run each operator on a full table in a corpus folder, with production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.burrows_wheeler import remove_repeated_bytes
from tillstar.llm.decontamination import find_leaks, flag_leaks
from tillstar.llm.embedding_duplicates import embedding_duplicate_groups
from tillstar.llm.lempel_ziv import remove_repeated_words
from tillstar.llm.main_text import main_text
from tillstar.llm.mixing import MixtureConfig, mix_sources
from tillstar.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tillstar.llm.quality import fit_quality_model, quality_score
from tillstar.llm.tables import is_held_out, read_corpus_table, read_training_labels
from tillstar.llm.token_counts import read_vocabulary, token_count
from tillstar.llm.toxicity import fit_toxicity_model, score_toxicity

MIN_QUALITY_SCORE = 0.7
TOKENIZER_FILE = "piece_bpe_32k.model"

# Target 80% of the corpus size, upsampling curated and non-English text.
TRAINING_MIX = MixtureConfig(
    domains={
        "web": [f"src{index}" for index in range(10)],
        "news": [f"src{index}" for index in range(10, 16)],
        "books": [f"src{index}" for index in range(16, 20)],
    },
    domain_weights={"web": 5, "news": 3, "books": 2},
    language_weights={"en": 5, "de": 2, "fr": 2, "es": 2},
    source_weights={"src0": 3},
    corpus_share=0.8,
    most_epochs=2,
)


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def _count_removed_units() -> Column:
    return F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def dedupe_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word windows; return each document's word counts and remaining text hash."""
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    return remove_repeated_words(_read_texts(spark, folder), window=20).select(
        "doc_id",
        "n_words",
        _count_removed_units().alias("n_removed"),
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def grade_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's expected toxicity severity (0 = clean, 1 = mild, 2 = severe)."""
    documents = _read_texts(spark, folder)
    model = fit_toxicity_model(
        documents, read_training_labels(spark, folder), split_top_grade=True
    )
    return score_toxicity(documents, model).drop("text")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents that share at least 80% of their 4-word shingles."""
    return near_duplicate_groups(
        _read_texts(spark, folder), SimilarityConfig(shingle_words=4, percent=80)
    )


def group_close_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings connected by cosine similarity >= 0.9, and count each one's neighbours."""
    return embedding_duplicate_groups(
        read_corpus_table(spark, folder, "embeddings"), threshold=0.9
    )


def flag_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or edited."""
    documents = _read_texts(spark, folder)
    leaks = find_leaks(documents, read_corpus_table(spark, folder, "benchmark"))
    return flag_leaks(documents, leaks).drop("text")


def fit_and_score_quality(spark: SparkSession, folder: str) -> Column:
    """Fit a quality model on the folder's training labels and return a column scoring ``text``."""
    model = fit_quality_model(
        _read_texts(spark, folder), read_training_labels(spark, folder)
    )
    return quality_score(spark, model)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    scored = _read_texts(spark, folder).select(
        "doc_id",
        is_held_out().alias("held_out"),
        fit_and_score_quality(spark, folder).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def draw_training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Sample the ``TRAINING_MIX`` mixture, returning one row per sampled document per epoch."""
    mixture = mix_sources(read_corpus_table(spark, folder, "documents"), TRAINING_MIX)
    return mixture.select(
        "doc_id", "domain", "lang", "source", "n_tokens", "epoch", "draw"
    )


def count_tokens(
    spark: SparkSession, folder: str, model: str | None = None
) -> DataFrame:
    """Count each document's unigram tokens using a SentencePiece model's vocabulary.

    The model defaults to ``TOKENIZER_FILE`` in the local directory given by the ``TOKENIZER_DIR``
    environment variable.
    """
    model_path = (
        Path(model) if model else Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )
    n_tokens = token_count(spark, read_vocabulary(model_path))
    return _read_texts(spark, folder).select("doc_id", n_tokens.alias("n_tokens"))


def extract_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, folder, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def dedupe_byte_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte windows seen in earlier documents; return counts and a hash of the rest."""
    return remove_repeated_bytes(_read_texts(spark, folder), window=50).select(
        "doc_id",
        "n_bytes",
        _count_removed_units().alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2(F.coalesce("kept_bytes", F.lit(b"")), 256).alias("kept_sha256"),
    )
