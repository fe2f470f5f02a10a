"""Streaming sink that publishes micro-batches to a warehouse with exactly-once semantics."""

from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.frames import estimated_bytes, union_by_name
from tillstar.session import get_shuffle_partitions, temporary_settings
from tillstar.storage.location import Location
from tillstar.storage.scratch import temporary_copy
from tillstar.storage.warehouse import Stored, Warehouse, get_pending_table_name

# Duplicates can arrive arbitrarily late, so state never expires and must be kept off-heap.
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Pending rows are compacted into the base table once they reach this fraction of its size in bytes.
COMPACTION_THRESHOLD_RATIO = 0.5

MergeFunction = Callable[[DataFrame], DataFrame]
StageBatch = Callable[[DataFrame], Mapping[str, Stored]]


@dataclass(frozen=True)
class StreamSettings:
    """Trigger and state store settings for a streaming query.

    Attributes:
        interval: The processing-time trigger interval, such as '1 minute'. If unset, the query
            processes all available data and stops.
        state_partitions: The number of state store partitions. Defaults to the shuffle partition
            count and cannot be changed after the query first starts.
    """

    interval: str | None = None
    state_partitions: int | None = None


AVAILABLE_NOW_SETTINGS = StreamSettings()


def get_stream_folder(warehouse: Warehouse, name: str) -> Location:
    """Return the folder for a stream's checkpoint or other working files."""
    return warehouse.root / "streams" / name


def start_foreach_batch(
    name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    settings: StreamSettings,
    has_state: bool = True,
) -> StreamingQuery:
    """Start an update-mode query that calls ``batch_handler`` with each micro-batch and its ID."""
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Every action on a batch reruns its stateful operators. Materialise it so they run exactly
        # once, however often it is read. They must run even for a retried batch, to advance state.
        with (
            temporary_copy(spark, batch_df) if has_state else nullcontext(batch_df)
        ) as df:
            batch_handler(df, batch_id)

    num_partitions = settings.state_partitions or get_shuffle_partitions(spark)
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    with temporary_settings(
        spark,
        {**_ROCKSDB_STATE_STORE_CONFIG, "spark.sql.shuffle.partitions": num_partitions},
    ):
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode("update")
            .option("checkpointLocation", get_stream_folder(warehouse, name).uri)
            .trigger(**trigger)
            .start()
        )


def publish_batches(
    name: str,
    stream_df: DataFrame,
    stage_batch: StageBatch,
    warehouse: Warehouse,
    settings: StreamSettings,
    has_state: bool = True,
) -> StreamingQuery:
    """Start a query that stages each micro-batch with ``stage_batch`` and publishes the tables.

    The batch ID is committed atomically with the tables, which makes the write idempotent: if Spark
    retries an already published batch after a restart, it is skipped.
    """
    last_batch_key = f"last_batch/{name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > warehouse.notes().get(last_batch_key, -1):
            warehouse.publish(stage_batch(batch_df), {last_batch_key: batch_id})

    return start_foreach_batch(
        name, stream_df, publish_batch, warehouse, settings, has_state
    )


def stage_merged(
    name: str, updates_df: DataFrame, merge_fn: MergeFunction, warehouse: Warehouse
) -> dict[str, Stored]:
    """Stage a small running aggregate by applying ``merge_fn`` to its existing and new rows."""
    existing_df = warehouse.read_or_empty(name, like=updates_df)
    return {
        name: warehouse.stage(name, merge_fn(union_by_name([existing_df, updates_df])))
    }


def stage_deferred(
    name: str, updates_df: DataFrame, merge_fn: MergeFunction, warehouse: Warehouse
) -> dict[str, Stored]:
    """Stage updates to a large table as pending rows, compacting once they reach the threshold.

    The threshold is proportional to the table size, so the amortised cost per row is constant.
    """
    pending = warehouse.extended(
        get_pending_table_name(name),
        warehouse.stage(get_pending_table_name(name), updates_df),
    )
    base = warehouse.tables().get(name, Stored((), updates_df.schema))
    pending_bytes, base_bytes = (
        estimated_bytes(warehouse.scan(part)) for part in (pending, base)
    )
    if pending_bytes < COMPACTION_THRESHOLD_RATIO * base_bytes:
        return {get_pending_table_name(name): pending}
    return {name: warehouse.stage(name, merge_fn(warehouse.scan(base + pending)))}


def read_with_pending(
    name: str, merge_fn: MergeFunction, warehouse: Warehouse
) -> DataFrame:
    """Read a table maintained by ``stage_deferred``, merging any pending rows on read."""
    tables = warehouse.tables()
    if get_pending_table_name(name) not in tables:
        return warehouse.read(name)
    return merge_fn(warehouse.scan(tables[name] + tables[get_pending_table_name(name)]))
