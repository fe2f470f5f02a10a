"""Monthly revenue from the order and sale time streams, regardless of which arrives first.

A stream-stream join can't retract a row when its sale time is superseded, and would hold all orders
of a sale in one task. The job therefore uses two queries. The first pre-aggregates each batch of
both streams into per-sale entries. The second keeps each sale's entries in Spark's keyed state; for
every sale updated by a batch, it retracts the previous contribution from the stored totals and adds
the current one. The cost of a batch is therefore independent of the length of the history.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.dates import year_and_month
from tillstar.functions.money import as_double, negate_amount, to_rounded_double, total
from tillstar.operators.cleaning import clean
from tillstar.operators.frames import union_by_name
from tillstar.operators.types import filter_and_convert_types
from tillstar.plans.star import StoredStar, ensure_published
from tillstar.schema import ORDERS, PRODUCTS, SALE_TIMES
from tillstar.storage.location import TemporaryFolder
from tillstar.storage.warehouse import Stored, Warehouse
from tillstar.streaming.arrivals import replay, read_parquet_stream
from tillstar.streaming.orders import deduplicate_valid_orders
from tillstar.streaming.sink import (
    AVAILABLE_NOW_SETTINGS,
    StreamSettings,
    publish_batches,
    stage_merged,
    start_foreach_batch,
    get_stream_folder,
)

SALE_ENTRIES = "sale_entries"
LIVE_REVENUE = "live_monthly_revenue"

# n_valued counts orders with a non-null value, to distinguish zero revenue from unknown revenue.
_COUNT_COLUMNS = ("n_orders", "n_valued")
_SUM_COLUMNS = (*_COUNT_COLUMNS, "revenue")
_GROUP_COLUMNS = ("year", "month", "currency")


def _build_sale_entries(
    batch_df: DataFrame, batch_id: int, warehouse: Warehouse
) -> DataFrame:
    """Aggregate each sale into an ``entry`` per currency and one with its first-seen ``time``."""
    orders_df = batch_df.filter(F.isnull("time"))
    priced_df = StoredStar(warehouse, orders=orders_df).priced(orders_df)
    entry = F.struct(
        F.lit(batch_id).cast("long").alias("batch"),
        "currency",
        F.count(ORDERS.key).alias("n_orders"),
        F.count(as_double("order_value")).alias("n_valued"),
        total("order_value").alias("revenue"),
        F.min("time").alias("time"),
    )
    return (
        union_by_name([priced_df, batch_df.filter(F.isnotnull("time"))])
        .filter(F.isnotnull("date_uuid"))
        .groupBy("date_uuid", "currency")
        .agg(entry.alias("entry"))
        .drop("currency")
    )


def _compute_revenue_deltas(sales_df: DataFrame) -> DataFrame:
    """Compute the monthly additions and retractions caused by each sale's latest ``entries``."""
    previous_entries = F.filter(
        "entries", lambda entry: entry["batch"] < F.col("newest")
    )
    sales_df = sales_df.withColumn("newest", F.array_max("entries.batch"))

    def explode_entries(entries: Column) -> DataFrame:
        sale_time = F.array_min(entries["time"])
        period_cols = [sale_time[name].alias(name) for name in ("year", "month")]
        return sales_df.select(*period_cols, F.inline(entries)).select(
            *_GROUP_COLUMNS, *_SUM_COLUMNS
        )

    negated_cols = {name: -F.col(name) for name in _COUNT_COLUMNS} | {
        "revenue": negate_amount("revenue")
    }
    deltas_df = explode_entries(F.col("entries")).unionByName(
        explode_entries(previous_entries).withColumns(negated_cols)
    )
    return deltas_df.dropna(subset=list(_GROUP_COLUMNS))


def _aggregate_monthly_revenue(rows: DataFrame) -> DataFrame:
    counts = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    totals_df = rows.groupBy(*_GROUP_COLUMNS).agg(
        *counts, total("revenue").alias("revenue")
    )
    return totals_df.filter(F.col("n_orders") > 0)


def start_monthly_revenue(
    raw_orders: DataFrame,
    raw_sale_times: DataFrame,
    warehouse: Warehouse,
    settings: StreamSettings = AVAILABLE_NOW_SETTINGS,
) -> StreamingQuery:
    """Incrementally update monthly totals, buffering orders in state until their sale time arrives.

    If a sale has multiple timestamps, the one with the smallest ``row_index`` is used.
    """
    spark = warehouse.spark
    landing = get_stream_folder(warehouse, f"{SALE_ENTRIES}_inbox")

    def stage_batch(sales_df: DataFrame) -> dict[str, Stored]:
        return stage_merged(
            LIVE_REVENUE,
            _compute_revenue_deltas(sales_df),
            _aggregate_monthly_revenue,
            warehouse,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        entries_df = _build_sale_entries(batch_df, batch_id, warehouse)
        batch_folder = landing / f"batch-{batch_id}"
        if not batch_folder.exists():
            temp_folder = TemporaryFolder(landing, "_unfinished")
            entries_df.write.parquet(temp_folder.uri, mode="append")
            temp_folder.keep_as(batch_folder)
        # Run the second query to completion so its batches map one-to-one to the first query's.
        stream_df = read_parquet_stream(
            spark, (landing / "batch-*").uri, entries_df.schema
        )
        sales_df = stream_df.groupBy("date_uuid").agg(
            F.collect_list("entry").alias("entries")
        )
        available_now = replace(settings, interval=None)
        publish_batches(
            LIVE_REVENUE, sales_df, stage_batch, warehouse, available_now
        ).awaitTermination()

    orders_df = deduplicate_valid_orders(
        raw_orders, "date_uuid", "product_code", "product_quantity"
    )
    cleaned_df = clean(
        raw_sale_times.withColumnRenamed("row_index", "arrival"), SALE_TIMES
    )
    sale_time = F.struct("arrival", *year_and_month("date_timestamp")).alias("time")
    sale_times_df = filter_and_convert_types(cleaned_df, SALE_TIMES).select(
        "date_uuid", sale_time
    )
    return start_foreach_batch(
        SALE_ENTRIES,
        union_by_name([orders_df, sale_times_df]),
        process_batch,
        warehouse,
        settings,
    )


def live_monthly_revenue(warehouse: Warehouse) -> DataFrame:
    """Return the current order count and revenue per year, month and currency."""
    revenue = F.when(F.col("n_valued") > 0, to_rounded_double(F.col("revenue"))).alias(
        "revenue"
    )
    return warehouse.read(LIVE_REVENUE).select(*_GROUP_COLUMNS, "n_orders", revenue)


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Replay orders and sale times together and return monthly revenue per currency."""
    warehouse = Warehouse(spark)
    ensure_published(warehouse, folder, [PRODUCTS])
    replay(
        folder, [ORDERS.extract, SALE_TIMES.extract], start_monthly_revenue, warehouse
    )
    return live_monthly_revenue(warehouse)
