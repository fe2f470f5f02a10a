"""Database constraint checks on the cleaned extracts: data types, column widths and keys."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.frames import union_with_source_label
from tillstar.operators.keys import find_key_violations, count_distinct_orphans
from tillstar.operators.types import (
    convert_types,
    find_type_violations,
    compute_text_widths,
    type_checks,
)
from tillstar.plans.cleaned import cleaned_extract
from tillstar.schema import DIMENSIONS, ORDERS, STAR_TABLES


def check_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """List cleaned values that violate a declared UUID, 16-bit integer or bounded text type."""
    cleaned_dfs = {
        t: cleaned_extract(spark, folder, t) for t in STAR_TABLES if type_checks(t)
    }
    return union_with_source_label(
        {t.name: find_type_violations(df, t) for t, df in cleaned_dfs.items()}
    )


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List null and duplicate keys that would violate a dimension's primary key constraint."""
    typed_dfs = {
        t: convert_types(cleaned_extract(spark, folder, t), t) for t in DIMENSIONS
    }
    return union_with_source_label(
        {t.name: find_key_violations(df, t.key) for t, df in typed_dfs.items()}
    )


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List orphan foreign keys in orders, checked against each of the five cleaned dimensions."""
    typed_dfs = {
        table: convert_types(
            cleaned_extract(spark, folder, table, keep_repeats=True), table
        )
        for table in STAR_TABLES
    }
    dimension_keys = {
        table: typed_dfs[table].select(table.key).distinct() for table in DIMENSIONS
    }
    return count_distinct_orphans(typed_dfs[ORDERS], dimension_keys, ORDERS.key)


def measure_text_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the maximum cleaned length of each bounded text column, for use in table DDL."""
    cleaned_dfs = {
        t: cleaned_extract(spark, folder, t, keep_repeats=True)
        for t in STAR_TABLES
        if t.sized_texts
    }
    return union_with_source_label(
        {
            t.name: compute_text_widths(df, t.sized_texts)
            for t, df in cleaned_dfs.items()
        }
    )
