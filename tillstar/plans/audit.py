"""Load audit metrics: rows dropped during cleaning and orders with orphaned foreign keys."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.frames import (
    create_literal_df,
    union_by_name,
    union_with_source_label,
)
from tillstar.operators.keys import find_orphan_keys
from tillstar.plans.star import StoredStar
from tillstar.schema import DIMENSIONS, ORDERS, STAR_TABLES

log = logging.getLogger(__name__)

WARNING_LOSS_PERCENT = 10


def row_loss_columns(rows_before: Column, rows_after: Column) -> list[Column]:
    """Build the ``loss_pct`` and ``loss_level`` columns from a step's input and output counts."""
    rows_lost = rows_before - rows_after
    percent = F.try_divide(rows_lost.cast("decimal(22,0)") * 100, rows_before)
    level = F.when(
        rows_lost * 100 > rows_before * WARNING_LOSS_PERCENT, "warning"
    ).when(rows_lost > 0, "info")
    return [
        F.round(percent, 1).cast("double").alias("loss_pct"),
        level.otherwise("none").alias("loss_level"),
    ]


def audit_star(
    spark: SparkSession, star: StoredStar, row_counts: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Check all foreign keys and return one audit row per table present in the star schema.

    Args:
        row_counts: Raw and cleaned row counts by table name, for the tables that were just loaded.
    """
    table_dfs = {table: star.table(table) for table in STAR_TABLES if table in star}
    dimension_dfs = {
        table: table_dfs[table] for table in DIMENSIONS if table in table_dfs
    }
    load_counts = [(t.name, *row_counts.get(t.name, (None, None))) for t in table_dfs]
    row_count = F.count("*").alias("rows_published")
    metric_dfs = [
        create_literal_df(
            spark, load_counts, "table_name string, rows_in bigint, rows_cleaned bigint"
        ),
        union_with_source_label(
            {
                t.name: df.agg(row_count, F.lit(0).alias("orphan_rows"))
                for t, df in table_dfs.items()
            }
        ),
    ]
    if dimension_dfs and ORDERS in table_dfs:
        metric_dfs.append(
            find_orphan_keys(
                table_dfs[ORDERS], dimension_dfs, F.count("*").alias("orphan_rows")
            )
        )

    count_columns = ("rows_in", "rows_cleaned", "rows_published", "orphan_rows")
    orphan_count = F.when(F.col("table_name") != ORDERS.name, F.col("orphan_rows"))
    return (
        union_by_name(metric_dfs)
        .groupBy("table_name")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .select(
            "table_name",
            "rows_in",
            "rows_cleaned",
            "rows_published",
            *row_loss_columns(F.col("rows_in"), F.col("rows_cleaned")),
            orphan_count.alias("orphan_rows"),
        )
    )


def log_findings(row: Row) -> None:
    """Log one audit row: high row loss and orphans at WARNING, minor row loss at INFO."""
    if row.loss_level != "none":
        level = logging.WARNING if row.loss_level == "warning" else logging.INFO
        message = "%s: cleaning kept %d of %d rows, a loss of %.1f%%."
        log.log(
            level, message, row.table_name, row.rows_cleaned, row.rows_in, row.loss_pct
        )
    if row.orphan_rows:
        log.warning("%s lacks the keys of %d orders.", row.table_name, row.orphan_rows)
