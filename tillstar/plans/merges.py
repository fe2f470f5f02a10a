"""Incremental merges of new extracts into published dimensions.

Merges are staged separately and published atomically, so an interrupted job leaves the previous
version readable. Each job bootstraps from the initial extract if the warehouse is empty.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.changes import (
    diff_tables,
    init_scd2_history,
    latest_per_key,
    filter_newer_than_stored,
    upsert_rows,
    compute_scd2_changes,
)
from tillstar.operators.cleaning import clean
from tillstar.operators.keys import drop_duplicates_and_conflicts
from tillstar.operators.types import filter_and_convert_types
from tillstar.plans.admission import validate_and_stage
from tillstar.plans.star import StoredStar, ensure_published, open_star
from tillstar.schema import PRODUCTS, SALE_TIMES, STORES, Table
from tillstar.sources.catalogue import get_latest_sources
from tillstar.sources.extracts import Source, read_table
from tillstar.sources.files import FileFormat, stage_records
from tillstar.sources.product_csv import PRODUCT_CSV
from tillstar.sources.store_service import RecordedService
from tillstar.storage.scratch import materialise, temporary_copy
from tillstar.storage.warehouse import Stored, Warehouse

STORE_HISTORY_TABLE = "dim_store_history"
TRACKED_STORE_COLUMNS = ("store_type", "staff_numbers", "locality", "country_code")


def changes_table_name(table: Table) -> str:
    """Return the name of the table that holds the rows changed by the latest merge."""
    return f"{table.name}_changes"


def _read_latest_valid_rows(
    spark: SparkSession, folder: str, table: Table
) -> DataFrame:
    """Return the rows that loading a table's latest extract would publish."""
    raw_df = get_latest_sources(spark, folder)[table].extract(Warehouse(spark)).rows
    return drop_duplicates_and_conflicts(
        filter_and_convert_types(clean(raw_df, table, keep_repeats=True), table),
        [table.key],
    )


def diff_product_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the rows that a product reload would add, remove or change."""
    old_df = open_star(spark, folder).table(PRODUCTS).select(*PRODUCTS.columns)
    new_df = _read_latest_valid_rows(spark, folder, PRODUCTS)
    changed_columns = F.when(
        F.col("change_type") == "changed", F.array_join("changed_columns", ",")
    )
    return diff_tables(
        old_df, new_df, PRODUCTS.key, {"product_price": 6, "weight": 6}
    ).select(
        PRODUCTS.key,
        "change_type",
        changed_columns.alias("changed_columns"),
        F.col("old.product_price").alias("old_price"),
        F.col("new.product_price").alias("new_price"),
    )


def prepare_files(
    files_df: DataFrame, file_format: FileFormat, table: Table, warehouse: Warehouse
) -> tuple[DataFrame, dict[str, Stored]]:
    """Return the row from the latest file for each key, and the staged quarantine tables.

    Each file is cleaned and validated independently, and each row records its source file.
    """
    records, errors = stage_records(files_df, file_format, warehouse)
    lineage_columns = {"file_id": "source_file_id", "received_at": "source_received_at"}
    raw_df = (
        warehouse.scan(records)
        .select(*file_format.fields, *lineage_columns)
        .withColumnsRenamed(lineage_columns)
    )
    with temporary_copy(
        warehouse.spark, clean(raw_df, table, keep_repeats=True)
    ) as cleaned_df:
        valid, rejected = validate_and_stage(
            cleaned_df, table, warehouse, scope=["source_file_id"]
        )
    quarantine_tables = {
        table.rejects_name: rejected,
        file_format.problem_table: errors,
    }
    return latest_per_key(warehouse.scan(valid), table.key), quarantine_tables


def stage_file_merge(
    files_df: DataFrame, file_format: FileFormat, table: Table, warehouse: Warehouse
) -> dict[str, Stored]:
    """Stage an upsert of source files into a published dimension, keeping the latest row per key.

    An older file never overwrites a newer one, so the merge is idempotent and order-independent.
    """
    latest_df, quarantine_tables = prepare_files(
        files_df, file_format, table, warehouse
    )
    target_df = StoredStar(warehouse).table(table)
    changes = warehouse.stage(
        changes_table_name(table),
        filter_newer_than_stored(latest_df, target_df, table.key),
    )
    merged = warehouse.stage(
        table.name, upsert_rows(target_df, warehouse.scan(changes), [table.key])
    )
    return {table.name: merged, changes_table_name(table): changes, **quarantine_tables}


def upsert_products(
    spark: SparkSession, folder: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the source product files into dim_products without deleting any rows.

    Returns the merged table. ``source_file_id`` is null for products not sourced from a file.
    """
    warehouse = warehouse or Warehouse(spark)
    ensure_published(warehouse, folder, [PRODUCTS])
    files_df = read_table(spark, folder, PRODUCT_CSV.name)
    warehouse.publish(stage_file_merge(files_df, PRODUCT_CSV, PRODUCTS, warehouse))
    return warehouse.read(PRODUCTS.name).select(*PRODUCTS.columns, "source_file_id")


def stage_sale_time_merge(source: Source, warehouse: Warehouse) -> dict[str, Stored]:
    """Stage dim_date_times with late-arriving and corrected times merged in, plus its changes table.

    One join and one write produce both: the changes table is a subset of the merged table's files.
    """
    table = SALE_TIMES
    extract = source.extract(warehouse)
    valid, rejected = validate_and_stage(clean(extract.rows, table), table, warehouse)

    published = warehouse.tables()[table.name]
    schema = (published + valid).schema
    values = F.struct(*[name for name in schema.names if name != table.key])
    old_df, new_df = (
        warehouse.scan(Stored(side.paths, schema)).select(table.key, values.alias(name))
        for name, side in (("old", published), ("new", valid))
    )
    action = F.when(F.isnull("old"), "inserted").when(
        F.col("new") != F.col("old"), "updated"
    )
    merged_df = (
        old_df.join(new_df, table.key, "full")
        .withColumn("row", F.coalesce("new", "old"))
        .select(
            table.key,
            "row.*",
            action.otherwise("kept").alias("merge_action"),
            F.col("old.date_timestamp").alias("previous_timestamp"),
        )
    )
    unchanged, changes = warehouse.stage_split(
        table.name, merged_df, F.col("merge_action") == "kept"
    )
    return {
        table.name: (unchanged + changes).only(*schema.names),
        changes_table_name(table): changes,
        table.rejects_name: rejected,
        **extract.set_aside,
    }


def read_merged_sale_times(
    warehouse: Warehouse, staged: Mapping[str, Stored]
) -> DataFrame:
    """Read all sales in a staged merge, with their ``merge_action`` and ``previous_timestamp``."""
    paths = staged[SALE_TIMES.name].paths
    schema = staged[changes_table_name(SALE_TIMES)].schema
    return warehouse.scan(Stored(paths, schema))


def backfill_sale_times(
    spark: SparkSession, folder: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge late-arriving and corrected sale times into dim_date_times and count affected orders.

    Returns every merged sale with its merge action, previous timestamp and order count.
    """
    warehouse = warehouse or Warehouse(spark)
    key = SALE_TIMES.key
    ensure_published(warehouse, folder, [SALE_TIMES])
    source = get_latest_sources(spark, folder)[SALE_TIMES]
    staged = stage_sale_time_merge(source, warehouse)
    warehouse.publish(staged)

    order_counts_df = (
        open_star(spark, folder)
        .orders(key)
        .groupBy(key)
        .agg(F.count("*").alias("n_orders"))
    )
    return (
        read_merged_sale_times(warehouse, staged)
        .join(order_counts_df, key, "left")
        .fillna({"n_orders": 0})
    )


def store_history(
    spark: SparkSession, folder: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of stores to preserve changes and closures across reloads.

    Changes are effective as of the store service's latest response. Returns the full history.
    """
    warehouse = warehouse or Warehouse(spark)
    scd2_args = (STORES.key, TRACKED_STORE_COLUMNS, "store_version")
    if STORE_HISTORY_TABLE not in warehouse.tables():
        stores_df = open_star(spark, folder).table(STORES)
        warehouse.replace(STORE_HISTORY_TABLE, init_scd2_history(stores_df, *scd2_args))

    responses_df = RecordedService(spark, folder).log()
    (effective_at,) = responses_df.agg(F.max("received_at").cast("string")).first()
    changes_df = compute_scd2_changes(
        warehouse.read(STORE_HISTORY_TABLE),
        _read_latest_valid_rows(spark, folder, STORES),
        *scd2_args,
        moment=F.lit(effective_at).cast("timestamp_ntz"),
    )
    keys = [STORES.key, "store_version"]
    history_df = upsert_rows(
        warehouse.read(STORE_HISTORY_TABLE), materialise(changes_df), keys
    )
    return warehouse.replace(STORE_HISTORY_TABLE, history_df)
