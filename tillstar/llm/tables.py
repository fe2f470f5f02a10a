"""Corpus table readers and the holdout fold that is excluded from training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources.extracts import table_location

FOLDS, HELD_OUT_FOLD = 4, 2


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one of these tables from ``<table_name>.parquet``, including any extra columns.

    - ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``
    - ``labels``: ``doc_id``, ``quality`` (1 is good), ``toxic`` (0 is clean), for some documents
    - ``benchmark``: ``item_id``, ``text``
    - ``embeddings``: ``vec_id``, ``embedding``
    - ``pages``: ``page_id``, ``url``, ``html``
    """
    return spark.read.parquet(table_location(spark, folder, table_name).uri)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the fold held out for evaluation; false for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the held-out fold."""
    return read_corpus_table(spark, folder, "labels").filter(~is_held_out())
