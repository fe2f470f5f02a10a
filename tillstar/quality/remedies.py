"""Remediation suggestions for orphan and conflicting keys, with their expected impact."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.text import NOISE_CHARACTERS, remove_characters
from tillstar.operators.frames import aggregate_columns, union_with_source_label
from tillstar.operators.keys import find_orphan_keys
from tillstar.operators.types import filter_and_convert_types
from tillstar.plans.cleaned import cleaned_extract
from tillstar.plans.star import open_star
from tillstar.schema import CARDS, DIMENSIONS, PRODUCTS, STORES, Table
from tillstar.storage.scratch import materialise

# Dimensions with manually entered or scanned keys. UUIDs are already normalised during the load.
MANUAL_KEY_DIMENSIONS = (CARDS, STORES, PRODUCTS)


def _fuzzy_match_key(key: str) -> Column:
    return F.lower(remove_characters(F.col(key), NOISE_CHARACTERS + " ")).alias(
        "loose_key"
    )


def suggest_key_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest corrections for mistyped card, store and product keys in orders.

    An orphan key gets a suggestion if it matches exactly one dimension key, ignoring case, spaces
    and noise characters. ``orphan_rows`` counts the orders that the correction would recover.
    """
    star = open_star(spark, folder)
    dimension_dfs = {table: star.table(table) for table in MANUAL_KEY_DIMENSIONS}
    orders_df = materialise(
        star.orders(*[table.key for table in MANUAL_KEY_DIMENSIONS])
    )
    orphans_df = find_orphan_keys(
        orders_df, dimension_dfs, F.count("*").alias("orphan_rows")
    )
    dimension_keys_df = union_with_source_label(
        {t.name: df.select(t.key).toDF("key") for t, df in dimension_dfs.items()}
    )
    unambiguous_keys_df = (
        dimension_keys_df.groupBy("table_name", _fuzzy_match_key("key"))
        .agg(F.min("key").alias("suggested_key"), F.count("*").alias("n_keys"))
        .filter((F.col("n_keys") == 1) & (F.col("loose_key") != ""))
    )
    return (
        orphans_df.select("*", _fuzzy_match_key("key_value"))
        .join(unambiguous_keys_df, ["table_name", "loose_key"])
        .select("table_name", "key_value", "suggested_key", "orphan_rows")
    )


def _count_column_conflicts(df: DataFrame, table: Table) -> DataFrame:
    non_key_columns = [name for name in table.columns if name != table.key]

    def has_conflict(name: str) -> Column:
        is_partly_null = F.count(name).between(1, F.count("*") - 1)
        return (is_partly_null | ~F.min(name).eqNullSafe(F.max(name))).alias(name)

    def build_metrics(is_conflict: Column) -> dict[str, Column]:
        return {
            "shared_keys": F.count_if(F.col("n_disputed") > 0),
            "disputed_keys": F.count_if(is_conflict),
            "sole_cause_keys": F.count_if(is_conflict & (F.col("n_disputed") == 1)),
        }

    flags_df = (
        df.dropna(subset=table.key)
        .groupBy(table.key)
        .agg(*map(has_conflict, non_key_columns))
    )
    n_conflicts = sum(F.col(name).cast("int") for name in non_key_columns)
    return aggregate_columns(
        flags_df.withColumn("n_disputed", n_conflicts), non_key_columns, build_metrics
    )


def explain_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report which columns conflict among the records that a load rejects for duplicate keys.

    Of a dimension's ``shared_keys``, ``disputed_keys`` conflict in the given column and
    ``sole_cause_keys`` conflict only in that column. A resolution rule for that column alone would
    allow the latter to be published.
    """
    typed_dfs = {
        table: filter_and_convert_types(
            cleaned_extract(spark, folder, table, keep_repeats=True), table
        )
        for table in DIMENSIONS
    }
    return union_with_source_label(
        {
            table.name: _count_column_conflicts(df, table)
            for table, df in typed_dfs.items()
        }
    )
