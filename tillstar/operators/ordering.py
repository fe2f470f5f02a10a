"""Window functions over a global ordering, without a single-partition sort.

Rows are partitioned into ranges of roughly equal size. Each range is processed independently, and
a summary with one row per range supplies the values needed from other ranges. There is at most one
range per shuffle partition, so the summary stays small regardless of table size.

The ``order`` columns must uniquely identify each row. Range boundaries use all of them, so a hot
value in the first column is split too. The optional ``guide`` is a cheaper DataFrame to sample
boundaries from, with the same distribution apart from duplicates.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillstar.operators.skew import probe
from tillstar.session import get_shuffle_partitions

SAMPLES_PER_RANGE = 100
MAX_SAMPLE_SIZE = 1_000_000
MIN_ROWS_PER_RANGE = 2_000


def _compute_range_boundaries(
    guide: DataFrame, order: Sequence[str], num_ranges: int, total_rows: int
) -> Column:
    """Return the lower bound of each range after the first, as a sorted array literal."""
    keys_df = guide.select(*order)
    sample_df = probe(
        keys_df, min(SAMPLES_PER_RANGE * num_ranges, MAX_SAMPLE_SIZE), total_rows
    ).distinct()
    sorted_sample_df = sample_df.agg(
        F.sort_array(F.collect_list(F.struct(*order))).alias("keys")
    )
    boundaries = F.transform(
        F.sequence(F.lit(1), F.lit(num_ranges - 1)),
        lambda i: F.get("keys", (F.array_size("keys") / num_ranges * i).cast("int")),
    )
    (boundaries_json,) = sorted_sample_df.select(
        F.to_json(F.array_compact(boundaries))
    ).first()
    return F.sort_array(F.from_json(F.lit(boundaries_json), ArrayType(keys_df.schema)))


def _with_range_id(
    frame: DataFrame, order: Sequence[str], guide: DataFrame | None
) -> tuple[DataFrame, int]:
    """Add a ``range_id`` that is non-decreasing in sort order, and also return the range count.

    The boundaries are literals, so range assignment is stable across re-evaluations and retries.
    """
    guide = frame if guide is None else guide
    total_rows = guide.count()
    num_ranges = max(
        1,
        min(
            get_shuffle_partitions(frame.sparkSession), total_rows // MIN_ROWS_PER_RANGE
        ),
    )
    ranged_df = frame.withColumn("range_id", F.lit(0))
    if num_ranges > 1:
        boundaries = _compute_range_boundaries(guide, order, num_ranges, total_rows)
        range_id = F.col("range_id")
        # Binary search for the number of boundaries at or below the row's sort key.
        for power in reversed(range((num_ranges - 1).bit_length())):
            in_upper_half = F.struct(*order) >= F.get(
                boundaries, range_id + (2**power - 1)
            )
            ranged_df = ranged_df.withColumn(
                "range_id", range_id + F.when(in_upper_half, 2**power).otherwise(0)
            )
    return ranged_df, num_ranges


def with_next_row(
    frame: DataFrame, order: Sequence[str], guide: DataFrame | None = None
) -> DataFrame:
    """Add a ``next`` struct with the following row's ``order`` columns, null for the last row."""
    ranged_df, num_ranges = _with_range_id(frame, order, guide)
    partitioned_df = ranged_df.repartitionById(num_ranges, "range_id")
    sort_key = F.struct(*order)
    next_range_starts_df = (
        partitioned_df.groupBy("range_id")
        .agg(F.min(sort_key).alias("opening"))
        .select(
            "range_id",
            F.lead("opening").over(Window.orderBy("range_id")).alias("handover"),
        )
    )
    return (
        partitioned_df.withColumn(
            "next",
            F.lead(sort_key).over(Window.partitionBy("range_id").orderBy(*order)),
        )
        .join(F.broadcast(next_range_starts_df), "range_id", "left")
        .select(*frame.columns, F.coalesce("next", "handover").alias("next"))
    )


def with_running_max(
    frame: DataFrame, order: Sequence[str], value: str, guide: DataFrame | None = None
) -> DataFrame:
    """Add ``running``, the cumulative maximum of ``value`` including the current row."""
    return _with_running_aggregate(frame, order, value, guide, F.max, F.greatest)


def with_running_sum(
    frame: DataFrame, order: Sequence[str], value: str, guide: DataFrame | None = None
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``value`` including the current row."""
    return _with_running_aggregate(
        frame, order, value, guide, F.sum, lambda a, b: F.coalesce(a + b, a, b)
    )


def _with_running_aggregate(
    frame: DataFrame,
    order: Sequence[str],
    value: str,
    guide: DataFrame | None,
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    ranged_df, num_ranges = _with_range_id(frame, order, guide)
    preceding_window = Window.orderBy("range_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix_aggregates_df = (
        ranged_df.groupBy("range_id")
        .agg(aggregate(value).alias("subtotal"))
        .select(
            "range_id", aggregate("subtotal").over(preceding_window).alias("carried")
        )
    )
    running_window = (
        Window.partitionBy("range_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        ranged_df.repartitionById(num_ranges, "range_id")
        .withColumn("running", aggregate(value).over(running_window))
        .join(F.broadcast(prefix_aggregates_df), "range_id", "left")
        .select(
            *frame.columns, combine(F.col("carried"), F.col("running")).alias("running")
        )
    )
