"""Streaming upserts of new and renewed cards from PDFs into the card dimension."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.changes import latest_per_key
from tillstar.plans.merges import prepare_files
from tillstar.plans.star import StoredStar, ensure_published
from tillstar.schema import CARDS
from tillstar.sources.card_pdfs import CARD_PDFS
from tillstar.storage.warehouse import Stored, Warehouse
from tillstar.streaming.arrivals import replay
from tillstar.streaming.sink import (
    AVAILABLE_NOW_SETTINGS,
    StreamSettings,
    publish_batches,
    stage_deferred,
)


def start_card_merge(
    files: DataFrame,
    warehouse: Warehouse,
    settings: StreamSettings = AVAILABLE_NOW_SETTINGS,
) -> StreamingQuery:
    """Upsert each batch of PDFs into dim_card_details; an older file never overwrites a newer one.

    Each batch appends its cards as pending rows, which are immediately visible in the star schema
    and are compacted into the table once enough accumulate. Unreadable files and rejected rows are
    appended to their error tables without failing the query.
    """
    deduplicate = partial(latest_per_key, key=CARDS.key)

    def stage_batch(batch_df: DataFrame) -> dict[str, Stored]:
        cards_df, errors = prepare_files(batch_df, CARD_PDFS, CARDS, warehouse)
        merged = stage_deferred(CARDS.name, cards_df, deduplicate, warehouse)
        return merged | {
            name: warehouse.extended(name, stored) for name, stored in errors.items()
        }

    return publish_batches(
        CARDS.name, files, stage_batch, warehouse, settings, has_state=False
    )


def stream_card_files(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the card PDFs into the initial card dimension, giving the latest file precedence."""
    warehouse = Warehouse(spark)
    ensure_published(warehouse, folder, [CARDS])
    replay(folder, [CARD_PDFS.name], start_card_merge, warehouse)
    return StoredStar(warehouse).table(CARDS).select(*CARDS.columns, "source_file_id")
