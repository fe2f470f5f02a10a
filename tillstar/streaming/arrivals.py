"""Streaming file sources, and replay of stored extracts through a landing folder."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstar.operators.frames import estimated_bytes
from tillstar.schema import input_schema
from tillstar.session import get_shuffle_partitions
from tillstar.sources.extracts import read_table
from tillstar.sources.files import FileFormat, binary_files_to_delivery
from tillstar.storage.scratch import create_scratch_folder
from tillstar.storage.warehouse import Warehouse
from tillstar.streaming.sink import StreamSettings

# Process a backlog in 64 GiB micro-batches. Raise maxFileAge because by default Spark skips files
# more than a week older than the newest file it has seen.
_FILE_SOURCE_OPTIONS = {"maxBytesPerTrigger": 2**36, "maxFileAge": "36500d"}

# Scale state partitions with input size so small replays don't open a store per shuffle partition.
REPLAY_BYTES_PER_STATE_PARTITION = 2**20


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files that land in a folder as a stream."""
    return (
        spark.readStream.schema(schema).options(**_FILE_SOURCE_OPTIONS).parquet(folder)
    )


def read_table_stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet stream using the schema of the named input table."""
    return read_parquet_stream(spark, folder, input_schema(name))


def read_file_stream(
    spark: SparkSession, folder: str, file_format: FileFormat
) -> DataFrame:
    """Read the files of a given format that land in a folder as a stream of binary files."""
    files_df = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .options(pathGlobFilter=file_format.name_pattern, **_FILE_SOURCE_OPTIONS)
        .load(folder)
    )
    return binary_files_to_delivery(files_df, file_format)


def _split_by_arrival(df: DataFrame, num_chunks: int) -> list[DataFrame]:
    """Split all rows into roughly equal chunks by the first column, which holds arrival order."""
    arrival = F.col(df.columns[0])
    quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
    bounds = (
        df.agg(F.percentile_approx(arrival, quantiles, 100)).first()[0]
        or [0] * num_chunks
    )
    chunks, remaining_df = [], df
    for upper_bound in bounds[:-1]:
        chunks.append(remaining_df.filter(arrival <= upper_bound))
        remaining_df = remaining_df.filter(arrival > upper_bound)
    return [*chunks, remaining_df]


def replay(
    folder: str,
    table_names: Sequence[str],
    start_query: Callable[..., StreamingQuery],
    warehouse: Warehouse,
    num_chunks: int = 3,
) -> None:
    """Rebuild a stream's output tables by replaying stored input tables in arrival order.

    The query stops after each chunk and resumes from its checkpoint, as a scheduled job would.

    Args:
        start_query: Called with one stream per input table, the warehouse and ``StreamSettings``.
    """
    spark = warehouse.spark
    landing = create_scratch_folder(spark, "landing")
    tables = {name: read_table(spark, folder, name) for name in table_names}
    total_bytes = sum(map(estimated_bytes, tables.values()))
    num_partitions = total_bytes // REPLAY_BYTES_PER_STATE_PARTITION + 1
    settings = StreamSettings(
        state_partitions=min(num_partitions, get_shuffle_partitions(spark))
    )

    for chunks in zip(
        *[_split_by_arrival(df, num_chunks) for df in tables.values()], strict=True
    ):
        for name, df in zip(table_names, chunks, strict=True):
            df.write.parquet((landing / name).uri, mode="append")
        streams = [
            read_table_stream(spark, (landing / name).uri, name) for name in table_names
        ]
        start_query(*streams, warehouse, settings).awaitTermination()
