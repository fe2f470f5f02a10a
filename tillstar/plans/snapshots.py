"""Raw and lightly cleaned snapshots of the extracts for data exploration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.text import is_null_token
from tillstar.operators.frames import (
    aggregate_columns,
    create_literal_df,
    union_with_source_label,
)
from tillstar.operators.hygiene import tidy
from tillstar.operators.measures import sum_or_zero
from tillstar.schema import STAR_TABLES, Table
from tillstar.session import run_concurrently
from tillstar.sources.extracts import read_table
from tillstar.storage.warehouse import Stored, Warehouse


def _completeness_metrics(column: Column) -> dict[str, Column]:
    length = F.length(column.cast("string"))
    return {
        "n_rows": F.count("*"),
        "n_null": F.count_if(F.isnull(column)),
        "n_empty": F.count_if(length == 0),
        "total_chars": sum_or_zero(length),
    }


def snapshot_raw_extracts(
    spark: SparkSession, folder: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store each extract unchanged as ``<table>_raw``, to explore or reprocess without refetching.

    Returns control totals for every column, computed by reading the snapshots back.
    """
    warehouse = warehouse or Warehouse(spark)

    def stage_snapshot(table: Table) -> Stored:
        return warehouse.stage(table.raw_name, read_table(spark, folder, table.extract))

    staged = run_concurrently(spark, stage_snapshot, STAR_TABLES)
    warehouse.publish({table.raw_name: stored for table, stored in staged.items()})
    snapshots = {
        table.raw_name: warehouse.read(table.raw_name) for table in STAR_TABLES
    }
    totals = {
        name: aggregate_columns(df, df.columns, _completeness_metrics)
        for name, df in snapshots.items()
    }
    return union_with_source_label(totals, "snapshot_name")


def _pre_cleaning_metrics(column: Column) -> dict[str, Column]:
    return {
        "rows": F.count("*"),
        "values": F.count(column),
        "null_words": F.count_if(is_null_token(column.cast("string"))),
    }


def _stage_cleaned_extract(
    name: str, raw_df: DataFrame, warehouse: Warehouse
) -> tuple[Stored, list[tuple]]:
    """Clean and stage one extract, returning the staged table and per-column cleaning metrics."""
    raw_metrics = aggregate_columns(
        raw_df, raw_df.columns, _pre_cleaning_metrics
    ).collect()
    populated_columns = [
        row.column_name for row in raw_metrics if row["values"] > row.null_words
    ]
    stored = warehouse.stage(
        name, tidy(raw_df.select(*populated_columns), keep=populated_columns)
    )
    rows_out, *counts = (
        warehouse.scan(stored)
        .agg(F.count("*"), *map(F.count, populated_columns))
        .first()
    )
    non_null_counts = dict(zip(populated_columns, counts, strict=True))
    return stored, [
        (
            name,
            row.column_name,
            row.rows,
            rows_out,
            row.null_words,
            non_null_counts.get(row.column_name, 0),
        )
        for row in raw_metrics
    ]


def basic_hygiene(
    spark: SparkSession, folder: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Convert null tokens to null and drop duplicates, empty columns and empty rows per extract.

    The cleaned tables are published as ``<extract>_tidied``. Returns cleaning metrics per column.
    """
    warehouse = warehouse or Warehouse(spark)

    def stage_extract(name: str) -> tuple[Stored, list[tuple]]:
        return _stage_cleaned_extract(
            name, read_table(spark, folder, name).drop("row_index"), warehouse
        )

    results = run_concurrently(
        spark, stage_extract, [table.extract for table in STAR_TABLES]
    )
    warehouse.publish(
        {f"{name}_tidied": stored for name, (stored, _) in results.items()}
    )
    metrics_df = create_literal_df(
        spark,
        [row for _, rows in results.values() for row in rows],
        "table_name string, column_name string, rows_in bigint, rows_out bigint, "
        "nulled_values bigint, non_null bigint",
    )
    return metrics_df.withColumn("dropped", F.col("non_null") == 0)
