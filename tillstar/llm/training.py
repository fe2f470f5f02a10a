"""Size-limited sampling of labelled documents for classifier training."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    features: Column,
    most_rows: int,
) -> pa.Table:
    """Collect the ``label`` and ``features`` of up to ``most_rows`` documents, sampled by ID hash.

    Null IDs and null labels are excluded, as are IDs with conflicting labels or no matching
    document. If an ID has multiple texts, the first in sort order is used.
    """
    label = F.col(label_column).cast("int")
    sampled_labels = (
        labels.groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(most_rows)
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "label", features.alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
