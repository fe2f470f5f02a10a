"""Data quality gate that blocks publishing the entire star schema on any violation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.frames import union_by_name, union_with_source_label
from tillstar.operators.keys import count_distinct_ids
from tillstar.operators.measures import sum_or_zero
from tillstar.operators.types import normalise_key, misfit
from tillstar.plans.cleaned import cleaned_extract
from tillstar.plans.loads import Staged, publish_load, stage_tables
from tillstar.quality.constraints import check_foreign_keys
from tillstar.schema import DIMENSIONS, ORDERS, STAR_TABLES, Table
from tillstar.sources.catalogue import get_initial_sources
from tillstar.storage.warehouse import Warehouse

VERDICT_TABLE = "publish_verdict"
VIOLATION_COLUMNS = ("misfit_rows", "bad_key_rows", "orphan_rows")


def _count_order_violations(spark: SparkSession, folder: str) -> DataFrame:
    orders_df = cleaned_extract(spark, folder, ORDERS, keep_repeats=True)
    return count_distinct_ids(
        orders_df.withColumn("reason", misfit(ORDERS)), ORDERS.key, "reason"
    ).agg(
        F.sum("n_ids").alias("rows_cleaned"),
        F.sum(F.when(F.isnotnull("reason"), F.col("n_ids"))).alias("misfit_rows"),
    )


def _count_dimension_violations(
    spark: SparkSession, folder: str, table: Table
) -> DataFrame:
    is_invalid_key = F.isnull(table.key) | (F.col("rows_cleaned") > 1)
    return (
        cleaned_extract(spark, folder, table)
        .groupBy(normalise_key(table, table.key))
        .agg(
            F.count("*").alias("rows_cleaned"),
            F.count(misfit(table)).alias("misfit_rows"),
        )
        .withColumn("bad_key_rows", F.when(is_invalid_key, F.col("rows_cleaned")))
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("rows_cleaned", "misfit_rows", "bad_key_rows")
            ]
        )
    )


def _count_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per table with a count for each violation type and a ``passed`` flag."""
    counts_by_table = {
        table.name: _count_dimension_violations(spark, folder, table)
        for table in DIMENSIONS
    }
    counts_by_table[ORDERS.name] = _count_order_violations(spark, folder)
    return (
        union_by_name(
            [
                union_with_source_label(counts_by_table),
                check_foreign_keys(spark, folder),
            ]
        )
        .groupBy("table_name")
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("rows_cleaned", *VIOLATION_COLUMNS)
            ]
        )
        .withColumn("passed", F.greatest(*VIOLATION_COLUMNS) == 0)
    )


def gate_star_publish(
    spark: SparkSession, folder: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish the star schema only if all type, primary key and foreign key checks pass.

    No rows are rejected or merged to pass the checks. The results are always stored and returned.
    """
    warehouse = warehouse or Warehouse(spark)
    violation_counts = _count_violations(spark, folder).toArrow()
    all_passed = all(violation_counts["passed"].to_pylist())

    results_df = spark.createDataFrame(violation_counts).withColumn(
        "published", F.lit(all_passed)
    )
    staged = Staged({VERDICT_TABLE: warehouse.stage(VERDICT_TABLE, results_df)}, {})
    if all_passed:
        staged |= stage_tables(
            STAR_TABLES, get_initial_sources(spark, folder), warehouse
        )
        publish_load(staged, warehouse)
    else:
        warehouse.publish(staged.tables)
    return warehouse.read(VERDICT_TABLE)
