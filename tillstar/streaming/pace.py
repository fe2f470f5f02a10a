"""Daily sales pace metrics from a stream of sale times with late and duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.dates import seconds_between
from tillstar.operators.cleaning import clean
from tillstar.operators.types import filter_and_convert_types
from tillstar.schema import SALE_TIMES
from tillstar.storage.warehouse import Stored, Warehouse
from tillstar.streaming.arrivals import replay
from tillstar.streaming.repeats import deduplicate_stream
from tillstar.streaming.sink import (
    AVAILABLE_NOW_SETTINGS,
    StreamSettings,
    publish_batches,
    stage_merged,
)

DAILY_PACE = "daily_sale_pace"


def _aggregate_daily_pace(days: DataFrame) -> DataFrame:
    span_seconds = seconds_between(F.col("first_sale"), F.col("last_sale"))
    return (
        days.groupBy("sale_date")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
        )
        .withColumn(
            "mean_gap_seconds", F.try_divide(span_seconds, F.col("n_sales") - 1)
        )
    )


def start_daily_sale_pace(
    raw_sale_times: DataFrame,
    warehouse: Warehouse,
    settings: StreamSettings = AVAILABLE_NOW_SETTINGS,
) -> StreamingQuery:
    """Incrementally update daily metrics, counting each distinct (key, timestamp) pair once."""

    def stage_batch(batch_df: DataFrame) -> dict[str, Stored]:
        sale_time = F.col("date_timestamp")
        updates_df = batch_df.select(
            sale_time.cast("date").alias("sale_date"),
            F.lit(1).alias("n_sales"),
            sale_time.alias("first_sale"),
            sale_time.alias("last_sale"),
            F.lit(None).cast("double").alias("mean_gap_seconds"),
        )
        return stage_merged(DAILY_PACE, updates_df, _aggregate_daily_pace, warehouse)

    typed_df = filter_and_convert_types(clean(raw_sale_times, SALE_TIMES), SALE_TIMES)
    key_cols = ("date_uuid", "date_timestamp")
    sales_df = deduplicate_stream(typed_df.select(*key_cols), *key_cols)
    return publish_batches(DAILY_PACE, sales_df, stage_batch, warehouse, settings)


def stream_daily_sale_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the sale times and return each day's sale count and mean time between sales."""
    warehouse = Warehouse(spark)
    replay(folder, [SALE_TIMES.extract], start_daily_sale_pace, warehouse)
    return warehouse.read(DAILY_PACE)
