"""Map each star schema table to its data source."""

import os
import tomllib
from collections.abc import Mapping
from string import Template
from typing import Any

from pyspark.sql import SparkSession

from tillstar.schema import (
    CARDS,
    ORDERS,
    PRODUCTS,
    SALE_TIMES,
    STAR_TABLES,
    STORES,
    USERS,
    Table,
)
from tillstar.sources.card_pdfs import CARD_PDFS
from tillstar.sources.extracts import DatabaseTable, RawSnapshot, Source, StoredExtract
from tillstar.sources.files import (
    HttpFileSource,
    PackedFileSource,
    FileFormat,
    FileSystemSource,
)
from tillstar.sources.http import HttpClient
from tillstar.sources.pdf_tables import FREE_LAYOUT_CARD_PDFS
from tillstar.sources.product_csv import (
    PRODUCT_CSV,
    LargeProductCsv,
    product_csv_format,
)
from tillstar.sources.sale_time_json import SALE_TIME_JSON, sale_time_format
from tillstar.sources.store_service import (
    LiveService,
    RecordedService,
    StoreServiceSource,
)
from tillstar.storage.database import Database
from tillstar.storage.warehouse import Warehouse

Sources = Mapping[Table, Source]


def get_initial_sources(
    spark: SparkSession, folder: str, all_columns: bool = False
) -> Sources:
    """Return sources for the six flat raw tables in an extract folder."""
    return {
        table: StoredExtract(spark, folder, table.extract, all_columns)
        for table in STAR_TABLES
    }


def get_latest_sources(spark: SparkSession, folder: str) -> Sources:
    """Return sources for the later extracts in a folder; users and orders have only raw tables."""
    return {
        **get_initial_sources(spark, folder),
        CARDS: PackedFileSource(spark, folder, CARD_PDFS),
        STORES: StoreServiceSource(RecordedService(spark, folder)),
        PRODUCTS: PackedFileSource(spark, folder, PRODUCT_CSV),
        SALE_TIMES: PackedFileSource(spark, folder, SALE_TIME_JSON),
    }


def get_snapshot_sources(warehouse: Warehouse) -> Sources:
    """Return sources for the raw snapshots saved by a previous load."""
    return {table: RawSnapshot(warehouse, table.raw_name) for table in STAR_TABLES}


def read_settings(path: str) -> dict[str, Any]:
    """Read connection settings from a TOML file, expanding ``${NAME}`` environment variables."""

    def expand_env_vars(value: Any) -> Any:
        if isinstance(value, dict):
            return {key: expand_env_vars(item) for key, item in value.items()}
        return (
            Template(value).substitute(os.environ) if isinstance(value, str) else value
        )

    with open(path, "rb") as file:
        return expand_env_vars(tomllib.load(file))


def _build_file_source(
    spark: SparkSession, settings: Mapping[str, Any], file_format: FileFormat
) -> Source:
    if "url" in settings:
        return HttpFileSource(
            spark,
            settings["url"],
            file_format,
            HttpClient(**settings.get("client", {})),
        )
    return FileSystemSource(spark, settings["path"], file_format)


def _build_product_source(spark: SparkSession, settings: Mapping[str, Any]) -> Source:
    extra_columns = settings.get("extra_columns", ())
    if settings.get("large"):
        return LargeProductCsv(
            spark, settings["path"], settings.get("multi_line", True), extra_columns
        )
    return _build_file_source(spark, settings, product_csv_format(extra_columns))


def get_live_sources(spark: SparkSession, settings: Mapping[str, Any]) -> Sources:
    """Return sources for the live systems, configured from the output of ``read_settings``."""
    database = Database(spark, **settings["source_database"])
    service_settings = dict(settings["store_service"])
    client = HttpClient(**service_settings.pop("client", {}))
    card_format = (
        FREE_LAYOUT_CARD_PDFS if settings["cards"].get("free_layout") else CARD_PDFS
    )
    time_format = sale_time_format(settings["sale_times"].get("extra_columns", ()))
    return {
        USERS: DatabaseTable(database, "legacy_users", USERS.extract, split_by="index"),
        CARDS: _build_file_source(spark, settings["cards"], card_format),
        STORES: StoreServiceSource(
            LiveService(spark, client=client, **service_settings)
        ),
        PRODUCTS: _build_product_source(spark, settings["products"]),
        SALE_TIMES: _build_file_source(spark, settings["sale_times"], time_format),
        ORDERS: DatabaseTable(
            database, "orders_table", ORDERS.extract, split_by=ORDERS.key
        ),
    }
