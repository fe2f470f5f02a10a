"""Streaming order jobs: fact table load, totals per store type, and orphan key monitoring.

Each micro-batch reads the dimension versions that are published at the time it runs.
"""

from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager, ExitStack, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.money import as_double
from tillstar.functions.sales import sales_channel
from tillstar.operators.cleaning import clean
from tillstar.operators.frames import fits_broadcast, prefilter_by_keys, union_by_name
from tillstar.operators.keys import find_orphan_keys
from tillstar.operators.measures import grand_total, sum_or_zero
from tillstar.operators.types import filter_and_convert_types, misfit_rows
from tillstar.plans.star import StoredStar, ensure_published
from tillstar.reports.stores import orders_per_store
from tillstar.schema import DIMENSIONS, FOREIGN_KEYS, ORDERS, PRODUCTS, STORES, Table
from tillstar.storage.buckets import bucketed_keys
from tillstar.storage.warehouse import Stored, Warehouse, get_pending_table_name
from tillstar.streaming.arrivals import replay
from tillstar.streaming.repeats import deduplicate_stream
from tillstar.streaming.sink import (
    AVAILABLE_NOW_SETTINGS,
    StreamSettings,
    publish_batches,
    read_with_pending,
    stage_deferred,
    stage_merged,
    get_stream_folder,
)

STORE_TYPE_TOTALS = "store_type_totals"
ORPHAN_WATCH = "orphan_watch"


def clean_and_deduplicate_orders(raw_orders: DataFrame) -> DataFrame:
    """Clean orders and keep the first occurrence of each. State holds one numeric key per order."""
    return deduplicate_stream(clean(raw_orders, ORDERS, keep_repeats=True), ORDERS.key)


def deduplicate_valid_orders(raw_orders: DataFrame, *columns: str) -> DataFrame:
    """Clean, cast and deduplicate valid orders, shuffling only the key and the given columns."""
    typed_df = filter_and_convert_types(
        clean(raw_orders, ORDERS, keep_repeats=True), ORDERS
    )
    return deduplicate_stream(typed_df.select(ORDERS.key, *columns), ORDERS.key)


def _stage_append(name: str, orders_df: DataFrame, warehouse: Warehouse) -> Stored:
    """Stage an append to a table, excluding orders already written by a batch load.

    The state store already deduplicates streamed orders, so their files aren't scanned.
    """
    loaded = warehouse.tables().get(name, Stored((), orders_df.schema)).staged_as(name)
    if loaded.paths:
        keys_df = prefilter_by_keys(
            warehouse.scan(loaded.only(ORDERS.key)), orders_df, ORDERS.key
        )
        orders_df = orders_df.join(keys_df, ORDERS.key, "left_anti")
    return warehouse.extended(name, warehouse.stage(f"{name}_streamed", orders_df))


def start_order_load(
    raw_orders: DataFrame,
    warehouse: Warehouse,
    settings: StreamSettings = AVAILABLE_NOW_SETTINGS,
) -> StreamingQuery:
    """Price incoming orders and append them to orders_table; route invalid rows to its rejects."""

    def stage_batch(batch_df: DataFrame) -> dict[str, Stored]:
        orders_df = filter_and_convert_types(batch_df, ORDERS)
        priced_df = StoredStar(warehouse, orders=orders_df).priced(
            orders_df, how="left"
        )
        order_value = as_double("order_value").alias("order_value")
        new_rows_by_table = {
            ORDERS.name: priced_df.select(*ORDERS.columns, "currency", order_value),
            ORDERS.rejects_name: misfit_rows(batch_df, ORDERS),
        }
        return {
            name: _stage_append(name, df, warehouse)
            for name, df in new_rows_by_table.items()
        }

    return publish_batches(
        ORDERS.name,
        clean_and_deduplicate_orders(raw_orders),
        stage_batch,
        warehouse,
        settings,
    )


def start_store_type_totals(
    raw_orders: DataFrame,
    warehouse: Warehouse,
    settings: StreamSettings = AVAILABLE_NOW_SETTINGS,
) -> StreamingQuery:
    """Incrementally update order totals and shares per country and store type."""
    group_cols = ("country_code", "store_type")

    def aggregate_totals(df: DataFrame) -> DataFrame:
        totals_df = df.groupBy(*group_cols).agg(
            *[sum_or_zero(c).alias(c) for c in ("n_orders", "units")]
        )
        location = sales_channel(F.col("store_type")).alias("location")
        share = (F.col("n_orders") / grand_total(totals_df, "n_orders")).alias(
            "order_share"
        )
        return totals_df.select(*group_cols, location, "n_orders", "units", share)

    def stage_batch(batch_df: DataFrame) -> dict[str, Stored]:
        store_totals_df = orders_per_store(StoredStar(warehouse, orders=batch_df))
        updates_df = store_totals_df.select(*group_cols, "n_orders", "units")
        return stage_merged(STORE_TYPE_TOTALS, updates_df, aggregate_totals, warehouse)

    orders_df = deduplicate_valid_orders(raw_orders, STORES.key, "product_quantity")
    return publish_batches(
        STORE_TYPE_TOTALS, orders_df, stage_batch, warehouse, settings
    )


def _build_orphan_aggregations() -> list[Column]:
    return [
        F.sum("orphan_rows").alias("orphan_rows"),
        F.min("first_level_0").alias("first_level_0"),
        F.max("last_level_0").alias("last_level_0"),
    ]


def _aggregate_orphans(rows: DataFrame) -> DataFrame:
    return rows.groupBy("table_name", "key_value").agg(*_build_orphan_aggregations())


def _open_dimension_keys(
    warehouse: Warehouse, table: Table, stored: Stored
) -> AbstractContextManager[DataFrame]:
    """Open a dimension's keys, bucketed if too large to broadcast, so joins don't shuffle them."""
    keys_df = warehouse.scan(stored).select(table.key)
    if fits_broadcast(keys_df):
        return nullcontext(keys_df)
    return bucketed_keys(
        keys_df, get_stream_folder(warehouse, f"{table.name}_keys") / stored.version
    )


def read_live_orphans(warehouse: Warehouse) -> DataFrame:
    """Return the orphan keys found so far, each with its order count and first and last order."""
    return read_with_pending(ORPHAN_WATCH, _aggregate_orphans, warehouse)


def start_orphan_watch(
    raw_orders: DataFrame,
    warehouse: Warehouse,
    settings: StreamSettings = AVAILABLE_NOW_SETTINGS,
) -> StreamingQuery:
    """Record each batch's orphan foreign keys for ``read_live_orphans`` to aggregate."""
    order_key = F.col(ORDERS.key)
    row_metrics = {
        "orphan_rows": F.lit(1),
        "first_level_0": order_key,
        "last_level_0": order_key,
    }

    def find_batch_orphans(
        batch_df: DataFrame, table: Table, keys_df: DataFrame, pending: Stored | None
    ) -> DataFrame:
        orphans_df = find_orphan_keys(
            batch_df.withColumns(row_metrics),
            {table: keys_df},
            *_build_orphan_aggregations(),
        )
        if not pending:
            return orphans_df
        return orphans_df.join(
            warehouse.scan(pending), F.col("key_value") == F.col(table.key), "left_anti"
        )

    def stage_batch(batch_df: DataFrame) -> dict[str, Stored]:
        tables, orphan_dfs = warehouse.tables(), []
        with ExitStack() as stack:
            for table in DIMENSIONS:
                keys_df = stack.enter_context(
                    _open_dimension_keys(warehouse, table, tables[table.name])
                )
                orphan_dfs.append(
                    find_batch_orphans(
                        batch_df,
                        table,
                        keys_df,
                        tables.get(get_pending_table_name(table.name)),
                    )
                )
            return stage_deferred(
                ORPHAN_WATCH, union_by_name(orphan_dfs), _aggregate_orphans, warehouse
            )

    orders_df = deduplicate_valid_orders(raw_orders, *FOREIGN_KEYS)
    return publish_batches(ORPHAN_WATCH, orders_df, stage_batch, warehouse, settings)


def _replay_orders(
    spark: SparkSession,
    folder: str,
    start_query: Callable[..., StreamingQuery],
    dimensions: Iterable[Table],
) -> Warehouse:
    warehouse = Warehouse(spark)
    ensure_published(warehouse, folder, dimensions)
    replay(folder, [ORDERS.extract], start_query, warehouse)
    return warehouse


def stream_load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the orders into the fact table, loading each exactly once and pricing it on ingest."""
    return _replay_orders(spark, folder, start_order_load, [PRODUCTS]).read(ORDERS.name)


def stream_store_type_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the orders and return order counts, units and shares per country and store type."""
    warehouse = _replay_orders(spark, folder, start_store_type_totals, [STORES])
    return warehouse.read(STORE_TYPE_TOTALS)


def stream_orphan_watch(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the orders against all five dimensions and return the orphan foreign keys."""
    return read_live_orphans(
        _replay_orders(spark, folder, start_orphan_watch, DIMENSIONS)
    )
