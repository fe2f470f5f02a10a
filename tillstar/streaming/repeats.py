"""Streaming deduplication that handles arbitrarily late duplicates."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream_df: DataFrame, *identity: str) -> DataFrame:
    """Deduplicate a stream on the ``identity`` columns, keeping only those columns in state.

    Spark's stateful deduplication has no map-side combine, so a heavily duplicated row would skew
    one task. Exact duplicates within each Arrow batch are therefore dropped before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        list(identity)
    )
