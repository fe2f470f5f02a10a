"""Incremental restatement of stored monthly revenue after sale times or prices change."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import year_and_month
from tillstar.functions.money import negate_amount, to_rounded_double, total
from tillstar.operators.frames import union_by_name
from tillstar.operators.skew import lookup
from tillstar.plans.merges import (
    changes_table_name,
    read_merged_sale_times,
    stage_file_merge,
    stage_sale_time_merge,
)
from tillstar.plans.star import LINE_ITEM_COLUMNS, Star, StoredStar, ensure_published
from tillstar.schema import ORDERS, PRODUCTS, SALE_TIMES, Table
from tillstar.session import run_concurrently
from tillstar.sources.files import PackedFileSource
from tillstar.sources.product_csv import PRODUCT_CSV
from tillstar.sources.sale_time_json import SALE_TIME_JSON
from tillstar.storage.scratch import materialise
from tillstar.storage.warehouse import Stored, Warehouse

MONTHLY_REVENUE_TABLE = "monthly_revenue"
GROUP_COLUMNS = ("year", "month", "currency")

_SOURCE_TABLES = (ORDERS, SALE_TIMES, PRODUCTS)
_TIMESTAMP_COLUMNS = ("previous_timestamp", "date_timestamp")


def _compute_revenue_deltas(
    star: Star, orders_df: DataFrame, timestamp_column: str, sign: int = 1
) -> DataFrame:
    """Return each order's contribution to its month's totals. A negative ``sign`` reverses it."""
    order_value = F.col("order_value")
    return star.priced(orders_df.dropna(subset=timestamp_column)).select(
        *year_and_month(timestamp_column),
        "currency",
        F.lit(sign).alias("n_orders"),
        (order_value if sign > 0 else negate_amount(order_value)).alias("revenue"),
    )


def _sum_revenue_deltas(*delta_dfs: DataFrame) -> DataFrame:
    return (
        union_by_name(delta_dfs)
        .groupBy(*GROUP_COLUMNS)
        .agg(F.sum("n_orders").alias("n_orders"), total("revenue").alias("revenue"))
        .filter(F.col("n_orders") > 0)
    )


def _find_affected_orders(
    star: Star, warehouse: Warehouse, staged: Mapping[str, Stored]
) -> DataFrame:
    """Return orders with a staged time, price or currency change, with old and new timestamps."""
    price_columns = [PRODUCTS.key, "product_price", "currency"]
    incoming_df = warehouse.scan(staged[changes_table_name(PRODUCTS)]).select(
        *price_columns
    )
    repriced_df = incoming_df.subtract(star.table(PRODUCTS).select(*price_columns))
    flags_df = repriced_df.select(PRODUCTS.key, F.lit(True).alias("is_repriced"))
    sale_times_df = read_merged_sale_times(warehouse, staged).select(
        SALE_TIMES.key, *_TIMESTAMP_COLUMNS
    )

    join_orders = partial(lookup, guide=star.order_keys, identity=[ORDERS.key])
    orders_with_times_df = join_orders(
        star.orders(SALE_TIMES.key, *LINE_ITEM_COLUMNS), sale_times_df, SALE_TIMES.key
    )
    return (
        join_orders(orders_with_times_df, flags_df, PRODUCTS.key, "left")
        .filter(F.col("is_repriced") | ~F.equal_null(*_TIMESTAMP_COLUMNS))
        .select(ORDERS.key, *LINE_ITEM_COLUMNS, *_TIMESTAMP_COLUMNS)
    )


def _get_source_versions(tables: Mapping[str, Stored]) -> dict[str, list[str]]:
    """Return the versions of the source tables that monthly revenue is computed from."""
    return {
        MONTHLY_REVENUE_TABLE: [tables[table.name].version for table in _SOURCE_TABLES]
    }


def restate_monthly_revenue(
    spark: SparkSession, folder: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Restate monthly revenue for late sale times and new prices, and return old and new totals.

    Only affected orders are recomputed: their old contributions are reversed and new ones added.
    The stored sums are exact decimals, so the result equals a full recomputation. The totals are
    published atomically with the merged dimensions, and rebuilt if another job changed those.
    """
    warehouse = warehouse or Warehouse(spark)
    ensure_published(warehouse, folder, _SOURCE_TABLES)
    star = StoredStar(warehouse)
    if (
        not _get_source_versions(warehouse.tables()).items()
        <= warehouse.notes().items()
    ):
        deltas_df = _compute_revenue_deltas(
            star, star.timed_orders(*LINE_ITEM_COLUMNS), "date_timestamp"
        )
        baseline = warehouse.stage(
            MONTHLY_REVENUE_TABLE, _sum_revenue_deltas(deltas_df)
        )
        warehouse.publish(
            {MONTHLY_REVENUE_TABLE: baseline}, _get_source_versions(warehouse.tables())
        )
    before_df = warehouse.read(MONTHLY_REVENUE_TABLE)

    def stage_merge(table: Table) -> dict[str, Stored]:
        if table is SALE_TIMES:
            return stage_sale_time_merge(
                PackedFileSource(spark, folder, SALE_TIME_JSON), warehouse
            )
        files_df = PackedFileSource(spark, folder, PRODUCT_CSV).files()
        return stage_file_merge(files_df, PRODUCT_CSV, PRODUCTS, warehouse)

    merges = run_concurrently(spark, stage_merge, [SALE_TIMES, PRODUCTS])
    staged = merges[SALE_TIMES] | merges[PRODUCTS]
    affected_df = materialise(_find_affected_orders(star, warehouse, staged))
    old_star, new_star = (
        StoredStar(warehouse, tables, orders=affected_df) for tables in ({}, staged)
    )
    reversals_df = _compute_revenue_deltas(
        old_star, affected_df, "previous_timestamp", sign=-1
    )
    additions_df = _compute_revenue_deltas(new_star, affected_df, "date_timestamp")
    staged[MONTHLY_REVENUE_TABLE] = warehouse.stage(
        MONTHLY_REVENUE_TABLE,
        _sum_revenue_deltas(before_df, reversals_df, additions_df),
    )
    warehouse.publish(staged, _get_source_versions(warehouse.tables() | staged))

    after_df = warehouse.read(MONTHLY_REVENUE_TABLE)
    sides = ("before", "after")
    return (
        before_df.alias("before")
        .join(after_df.alias("after"), list(GROUP_COLUMNS), "full")
        .select(
            *GROUP_COLUMNS,
            *[F.col(f"{side}.n_orders").alias(f"orders_{side}") for side in sides],
            *[
                to_rounded_double(F.col(f"{side}.revenue")).alias(f"revenue_{side}")
                for side in sides
            ],
        )
        .fillna(0)
    )
