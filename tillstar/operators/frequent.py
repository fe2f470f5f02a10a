"""Heavy-hitter detection using approximate top-k sketches instead of grouping by value."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.frames import aggregate_columns

# This many counters per frequent value keeps the sketch error below 10% of the threshold.
COUNTERS_PER_VALUE = 40
ERROR_MARGIN = 0.1

# Sketches are merged in two levels, so that no task receives one from every partition.
PARTITIONS_PER_MERGE = 256


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_fraction: float
) -> DataFrame:
    """Find all non-null strings that occur in at least ``min_fraction`` of the rows.

    Values slightly below the threshold may also be included.

    Returns:
        ``column_name``, ``key_value``, its ``approx_rows`` and the exact ``total_rows``.
    """
    top_k = math.ceil(2 / min_fraction)
    num_counters = F.lit(math.ceil(COUNTERS_PER_VALUE / min_fraction))
    sketches_df = (
        df.withColumn(
            "merge_group", F.floor(F.spark_partition_id() / PARTITIONS_PER_MERGE)
        )
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("total_rows"),
            *[
                F.call_function(
                    "approx_top_k_accumulate", F.col(name), num_counters
                ).alias(name)
                for name in columns
            ],
        )
    )

    def estimate_top_k(sketch: Column) -> dict[str, Column]:
        merged_sketch = F.call_function("approx_top_k_combine", sketch, num_counters)
        return {
            "leaders": F.call_function(
                "approx_top_k_estimate", merged_sketch, F.lit(top_k)
            ),
            "total_rows": F.sum("total_rows"),
        }

    threshold = F.col("total_rows") * min_fraction * (1 - ERROR_MARGIN)
    return (
        aggregate_columns(sketches_df, columns, estimate_top_k)
        .select(
            "column_name",
            F.inline("leaders").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(F.isnotnull("key_value") & (F.col("approx_rows") >= threshold))
    )
