"""The source interface used by loads, and its implementations for tabular sources."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.schema import INPUT_SCHEMAS, input_schema
from tillstar.storage.database import Database
from tillstar.storage.location import Location
from tillstar.storage.scratch import materialise
from tillstar.storage.warehouse import Stored, Warehouse

# Maps source column names that are awkward in SQL to the names used in this project.
SOURCE_COLUMN_RENAMES = {
    "index": "row_index",
    "1": "col_1",
    "EAN": "ean",
    "uuid": "product_uuid",
    "timestamp": "time_of_day",
    "month": "sale_month",
    "year": "sale_year",
    "day": "sale_day",
}


def table_location(spark: SparkSession, folder: str, name: str) -> Location:
    """Return the location of an input table in an extracts folder."""
    return Location(spark, folder) / f"{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, all_columns: bool = False
) -> DataFrame:
    """Read an input table with its declared schema, or its files' schema if ``all_columns``."""
    reader = spark.read if all_columns else spark.read.schema(input_schema(name))
    return reader.parquet(table_location(spark, folder, name).uri)


@dataclass(frozen=True)
class Extract:
    """The raw ``rows`` of a source, with its staged quarantine tables in ``set_aside``."""

    rows: DataFrame
    set_aside: Mapping[str, Stored] = field(default_factory=dict)


class Source(Protocol):
    """The data source for one table of the star schema."""

    def found(self) -> bool:
        """Return whether the source exists."""

    def has_rows(self) -> bool:
        """Return whether the source has any rows, reading as little as possible."""

    def extract(self, warehouse: Warehouse) -> Extract:
        """Extract all rows in a form that can be scanned repeatedly without refetching."""


@dataclass(frozen=True)
class StoredExtract:
    """A raw table in an extracts folder, read with its declared columns or ``all_columns``."""

    spark: SparkSession
    folder: str
    name: str
    all_columns: bool = False

    def found(self) -> bool:
        return table_location(self.spark, self.folder, self.name).exists()

    def has_rows(self) -> bool:
        return not read_table(self.spark, self.folder, self.name).isEmpty()

    def extract(self, warehouse: Warehouse) -> Extract:
        return Extract(read_table(self.spark, self.folder, self.name, self.all_columns))


@dataclass(frozen=True)
class RawSnapshot:
    """A raw extract that an earlier load saved to a warehouse for reprocessing."""

    warehouse: Warehouse
    name: str

    def found(self) -> bool:
        return self.name in self.warehouse.tables()

    def has_rows(self) -> bool:
        return not self.warehouse.read(self.name).isEmpty()

    def extract(self, warehouse: Warehouse) -> Extract:
        return Extract(self.warehouse.read(self.name))


@dataclass(frozen=True)
class DatabaseTable:
    """A source database table with the columns of the input schema named by ``shape``."""

    database: Database
    name: str
    shape: str
    split_by: str

    def found(self) -> bool:
        return self.name.lower() in self.database.table_names()

    def has_rows(self) -> bool:
        return not self.database.read(self.name).isEmpty()

    def rows(self) -> DataFrame:
        """Read the table with the declared column names and types; extra columns pass through."""
        df = self.database.read(self.name, self.split_by).withColumnsRenamed(
            SOURCE_COLUMN_RENAMES
        )
        schema = INPUT_SCHEMAS[self.shape]
        return df.withColumns(
            {
                name: F.col(name).cast(schema[name])
                for name in df.columns
                if name in schema
            }
        )

    def extract(self, warehouse: Warehouse) -> Extract:
        return Extract(materialise(self.rows()))
