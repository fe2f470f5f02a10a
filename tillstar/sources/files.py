"""Format-independent ingestion of whole files.

A delivery is a table with one row per file: ``file_id``, ``file_name``, ``received_at`` and
``file_body``. Files are parsed where they are read, without a shuffle, so throughput scales with
the number of files.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.frames import ensure_min_parallelism
from tillstar.schema import FILE_METADATA_COLUMNS, INPUT_SCHEMAS
from tillstar.sources.extracts import Extract, read_table, table_location
from tillstar.sources.http import HttpClient, whole_body
from tillstar.storage.location import Location
from tillstar.storage.scratch import materialise
from tillstar.storage.warehouse import Stored, Warehouse


@dataclass(frozen=True)
class FileFormat:
    """An input file format and its parser.

    Attributes:
        name: The input table that holds files of this format.
        suffix: The file extension.
        fields: The columns of a record.
        parse: Parses files into rows of file metadata, position and ``fields``. Unreadable input
            produces a row with a ``problem`` and, optionally, the offending ``text``.
        peek: Like ``parse``, but parses only part of each file for a quick check.
    """

    name: str
    suffix: str
    fields: tuple[str, ...]
    parse: Callable[[DataFrame], DataFrame]
    peek: Callable[[DataFrame], DataFrame] | None = None

    @property
    def name_pattern(self) -> str:
        """A case-insensitive glob that matches the file extension."""
        return "*" + "".join(f"[{char.lower()}{char.upper()}]" for char in self.suffix)

    @property
    def problem_table(self) -> str:
        """The name of the quarantine table for unreadable files and records."""
        return f"{self.name}_problems"


def binary_files_to_delivery(
    binary_df: DataFrame, file_format: FileFormat
) -> DataFrame:
    """Convert batch or streaming rows from Spark's ``binaryFile`` source to the delivery schema."""
    modified_micros = F.unix_micros("modificationTime")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return binary_df.select(
        F.xxhash64("path", modified_micros).alias("file_id"),
        F.col("path").alias("file_name"),
        F.timestamp_add("MICROSECOND", modified_micros, epoch).alias("received_at"),
        F.col("content")
        .cast(INPUT_SCHEMAS[file_format.name]["file_body"])
        .alias("file_body"),
    )


def stage_records(
    files: DataFrame, file_format: FileFormat, warehouse: Warehouse
) -> tuple[Stored, Stored]:
    """Parse each file once, and stage valid records and parse errors separately."""
    parsed_df = file_format.parse(ensure_min_parallelism(files, "file_id"))
    records, errors = warehouse.stage_split(
        file_format.name, parsed_df, F.isnull("problem")
    )
    error_columns = [name for name in ("problem", "text") if name in parsed_df.columns]
    record_columns = [name for name in parsed_df.columns if name not in error_columns]
    return records.only(*record_columns), errors.only(
        *FILE_METADATA_COLUMNS, *error_columns
    )


@dataclass(frozen=True)
class PackedFileSource:
    """A source of files stored as rows of a table in an extracts folder."""

    spark: SparkSession
    location: str
    file_format: FileFormat

    def files(self) -> DataFrame:
        """Return one row per file."""
        return read_table(self.spark, self.location, self.file_format.name)

    def found(self) -> bool:
        return table_location(self.spark, self.location, self.file_format.name).exists()

    def has_rows(self) -> bool:
        parse = self.file_format.peek or self.file_format.parse
        return not parse(self.files()).filter(F.isnull("problem")).isEmpty()

    def records(self, warehouse: Warehouse) -> Extract:
        """Extract the records, each with its file metadata and position in the file."""
        records, errors = stage_records(self.files(), self.file_format, warehouse)
        return Extract(
            warehouse.scan(records), {self.file_format.problem_table: errors}
        )

    def extract(self, warehouse: Warehouse) -> Extract:
        records = self.records(warehouse)
        return Extract(records.rows.select(*self.file_format.fields), records.set_aside)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Publish the quarantine table and return the records with ``file_id`` and position."""
        records = self.records(warehouse)
        warehouse.publish(records.set_aside)
        return records.rows.drop("file_name", "received_at")


class FileSystemSource(PackedFileSource):
    """One file, or all files of a format under a folder, on any file system Spark supports."""

    def files(self) -> DataFrame:
        options = {
            "pathGlobFilter": self.file_format.name_pattern,
            "recursiveFileLookup": True,
        }
        binary_df = self.spark.read.load(self.location, "binaryFile", **options)
        return binary_files_to_delivery(binary_df, self.file_format)

    def found(self) -> bool:
        return Location(self.spark, self.location).exists()


@dataclass(frozen=True)
class HttpFileSource(PackedFileSource):
    """A file at a URL, downloaded once by an executor. A failed download fails the load."""

    client: HttpClient = field(default_factory=HttpClient)

    @cached_property
    def _fetched(self) -> DataFrame:
        client = self.client

        @F.arrow_udf("binary")
        def fetch(urls: pa.Array) -> pa.Array:
            return pa.array([client.fetch(url, whole_body) for url in urls.to_pylist()])

        binary_df = self.spark.range(1, numPartitions=1).select(
            F.lit(self.location).alias("path"),
            F.current_timestamp().alias("modificationTime"),
            fetch(F.lit(self.location)).alias("content"),
        )
        return materialise(binary_files_to_delivery(binary_df, self.file_format))

    def files(self) -> DataFrame:
        return self._fetched

    def found(self) -> bool:
        return not self._fetched.isEmpty()
