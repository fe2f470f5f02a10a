"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a Spark session, the previous stage's output, and the corpus directory containing
the labels and benchmark tables. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.burrows_wheeler import trim_repeated_bytes
from tillstar.llm.decontamination import drop_leaks, find_leaks
from tillstar.llm.jobs import MIN_QUALITY_SCORE, TRAINING_MIX, fit_and_score_quality
from tillstar.llm.mixing import mix_sources
from tillstar.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tillstar.llm.tables import read_corpus_table
from tillstar.llm.words import WORD_PATTERN
from tillstar.storage.scratch import materialise


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold, including any with no words."""
    return docs.filter(fit_and_score_quality(spark, sf_dir) >= MIN_QUALITY_SCORE)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group and deduplicate identical rows.

    Rows with a null ID or no words are never grouped and are always kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte windows seen in a lower-ID document, then drop documents with no words."""
    trimmed_df = trim_repeated_bytes(docs, window=50).filter(
        F.col("text").rlike(WORD_PATTERN)
    )
    return trimmed_df.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. An empty benchmark drops nothing."""
    return drop_leaks(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the training mixture, with one row per document occurrence; see ``mix_sources``."""
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materialising each as Parquet in shared cluster storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
