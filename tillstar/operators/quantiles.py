"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.ordering import with_running_sum
from tillstar.operators.skew import lookup
from tillstar.storage.scratch import materialise

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _interpolate_quantile(probability: float) -> Column:
    """Interpolate a group's quantile from rows that each span positions ``[start, stop)``."""

    def get_value_at(position: Column) -> Column:
        in_range = (F.col("start") <= position) & (position < F.col("stop"))
        return F.max(F.when(in_range, F.col("value")))

    position = (F.col("n_values") - 1) * probability
    lower = get_value_at(F.floor(position))
    upper = get_value_at(F.ceil(position))
    return lower + (upper - lower) * (position - F.floor(position))


def describe(
    df: DataFrame, group_column: str, quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quantiles of ``value`` per group.

    Spark's built-in ``percentile`` collects a group's distinct values in one task. This instead
    counts each distinct value, then uses a distributed running sum to find the positions it spans.
    Quantiles are linearly interpolated. Nulls are ignored, so all-null groups are omitted.
    """
    value_counts_df = materialise(
        df.dropna(subset=[group_column, "value"])
        .groupBy(group_column, "value")
        .agg(F.count("*").alias("weight"))
    )
    value, weight = F.col("value"), F.col("weight")
    cumulative_df = materialise(
        with_running_sum(value_counts_df, [group_column, "value"], "weight")
    )
    group_stats_df = materialise(
        cumulative_df.groupBy(group_column).agg(
            F.sum(weight).alias("n_values"),
            F.min(F.col("running") - weight).alias("earlier_values"),
            (F.sum(value * weight) / F.sum(weight)).alias("mean_value"),
        )
    )
    stop = F.col("running") - F.col("earlier_values")
    sum_of_squares = F.sum(weight * (value - F.col("mean_value")) ** 2)
    return (
        lookup(cumulative_df, group_stats_df, group_column)
        .withColumns({"start": stop - weight, "stop": stop})
        .groupBy(group_column, "n_values", "mean_value")
        .agg(
            F.sqrt(F.try_divide(sum_of_squares, F.col("n_values") - 1)).alias(
                "std_dev"
            ),
            F.min(value).alias("min_value"),
            *[
                _interpolate_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ],
            F.max(value).alias("max_value"),
        )
    )
