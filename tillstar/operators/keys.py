"""Primary and foreign key constraints, enforced with aggregations.

Every operator here uses map-side aggregation, so a hot key reaches its reducer as one row per
task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.frames import fits_broadcast, union_with_source_label
from tillstar.operators.measures import sum_or_zero
from tillstar.operators.skew import HotKeyDetector, lookup
from tillstar.schema import Table
from tillstar.session import run_concurrently
from tillstar.storage.scratch import materialise


def flag_conflicting_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per non-null key, with ``is_shared`` set if the key has conflicting rows.

    A key's rows are considered identical if their minimum and maximum null-safe 64-bit hashes
    match. This deduplicates and detects conflicts in a single shuffle of one copy of each row.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    row_hash = F.xxhash64(*value_columns, *map(F.isnull, value_columns))
    return (
        rows.dropna(subset=list(keys))
        .withColumn("row_digest", row_hash)
        .groupBy(*keys)
        .agg(
            *[F.any_value(name).alias(name) for name in value_columns],
            (F.min("row_digest") != F.max("row_digest")).alias("is_shared"),
        )
    )


def drop_duplicates_and_conflicts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Enforce a primary key: deduplicate, and drop all rows with a null or conflicting key."""
    return (
        flag_conflicting_keys(rows, keys)
        .filter(~F.col("is_shared"))
        .select(*rows.columns)
    )


def find_key_violations(rows: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicate ``key_value`` with its row count, ``n_rows``."""
    counts_df = rows.groupBy(F.col(key).alias("key_value")).agg(
        F.count("*").alias("n_rows")
    )
    return counts_df.filter(F.isnull("key_value") | (F.col("n_rows") > 1))


def _filter_unmatched_keys(
    fact_keys_df: DataFrame, dimension_df: DataFrame, key: str
) -> DataFrame:
    """Filter rows aggregated by key to those whose non-null key is missing from the dimension."""
    dimension_keys_df = dimension_df.select(key)
    if fits_broadcast(dimension_keys_df):
        # Spark pushes this join below the aggregation, where only a broadcast join avoids skew.
        dimension_keys_df = F.broadcast(dimension_keys_df)
    return fact_keys_df.dropna(subset=key).join(dimension_keys_df, key, "left_anti")


def find_orphan_keys(
    fact_df: DataFrame, dimensions: Mapping[Table, DataFrame], *measures: Column
) -> DataFrame:
    """Return each non-null ``key_value`` missing from its dimension, with its aggregated facts.

    Each relationship is checked separately and reads only the fact columns it needs.
    """

    def aggregate_orphans(key: str, dimension_df: DataFrame) -> DataFrame:
        fact_keys_df = fact_df.groupBy(key).agg(*measures)
        return _filter_unmatched_keys(
            fact_keys_df, dimension_df, key
        ).withColumnRenamed(key, "key_value")

    return union_with_source_label(
        {t.name: aggregate_orphans(t.key, df) for t, df in dimensions.items()}
    )


def count_distinct_orphans(
    fact_df: DataFrame, dimensions: Mapping[Table, DataFrame], id_column: str
) -> DataFrame:
    """Count the distinct fact IDs for each orphan key, as ``orphan_rows``.

    Like ``find_orphan_keys``, but for facts with duplicates. Orphan keys are first found from the
    distinct keys alone, and only their fact rows are then counted.
    """
    hot_key_detector = HotKeyDetector(fact_df, [table.key for table in dimensions])

    def find_missing_keys(table: Table) -> DataFrame:
        fact_keys_df = fact_df.select(table.key).distinct()
        return materialise(
            _filter_unmatched_keys(fact_keys_df, dimensions[table], table.key)
        )

    def count_orphans(key: str, missing_keys_df: DataFrame) -> DataFrame:
        orphans_df = lookup(
            fact_df.select(key, id_column),
            missing_keys_df,
            key,
            "left_semi",
            guide=hot_key_detector,
        )
        orphan_count = F.count_distinct(id_column).alias("orphan_rows")
        return orphans_df.groupBy(F.col(key).alias("key_value")).agg(orphan_count)

    missing_by_table = run_concurrently(
        fact_df.sparkSession, find_missing_keys, dimensions
    )
    return union_with_source_label(
        {
            table.name: count_orphans(table.key, keys_df)
            for table, keys_df in missing_by_table.items()
        }
    )


def count_distinct_ids(
    rows: DataFrame, id_column: str, *group_columns: str
) -> DataFrame:
    """Return each group's row count (``n_rows``) and exact distinct integer ID count (``n_ids``).

    IDs are aggregated into 64-bit bitmaps. When IDs increase in arrival order, each file fills
    whole bitmaps, so this shuffles far less data than ``count_distinct``.
    """
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(id_column, 64).cast("int")
    )
    return (
        rows.groupBy(*group_columns, F.shiftright(id_column, 6))
        .agg(
            F.count("*").alias("n_rows"), F.bit_count(F.bit_or(bit_mask)).alias("n_ids")
        )
        .groupBy(*group_columns)
        .agg(sum_or_zero("n_rows").alias("n_rows"), sum_or_zero("n_ids").alias("n_ids"))
    )
