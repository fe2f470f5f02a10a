"""Load pipeline for star schema tables: extract, clean, validate, audit, then publish."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.cleaning import NO_CORRECTIONS, Corrections, clean
from tillstar.operators.frames import union_by_name
from tillstar.operators.hygiene import drop_empty_columns
from tillstar.operators.types import max_text_width
from tillstar.plans.admission import validate_and_stage
from tillstar.plans.audit import audit_star, log_findings
from tillstar.plans.star import StoredStar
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
from tillstar.session import run_concurrently
from tillstar.sources.catalogue import Sources, get_initial_sources, get_latest_sources
from tillstar.sources.extracts import Source
from tillstar.storage.scratch import materialise
from tillstar.storage.warehouse import Stored, Warehouse

log = logging.getLogger(__name__)

AUDIT_TABLE = "load_audit"


class StrictLoadError(Exception):
    """Raised when a strict load would quarantine data. Nothing is published."""


@dataclass(frozen=True)
class LoadOptions:
    """Whether to ``keep_raw`` extracts as ``<table>_raw``, and which ``corrections`` to apply.

    A ``strict`` load fails instead of warning on an unreadable file or record, a failed store
    request or a rejected row.
    """

    keep_raw: bool = False
    corrections: Corrections = NO_CORRECTIONS
    strict: bool = False


DEFAULT_OPTIONS = LoadOptions()


@dataclass(frozen=True)
class Staged:
    """Load output that is written but not yet published.

    Attributes:
        tables: The new tables, with their rejects and raw snapshots.
        notes: Metadata by loaded table name: ``rows_in``, ``rows_cleaned``, text ``widths``, and
            row counts per quarantine table (``set_aside``). Orders also record their ``hot_keys``.
    """

    tables: Mapping[str, Stored]
    notes: Mapping[str, Any]

    def __or__(self, other: "Staged") -> "Staged":
        return Staged({**self.tables, **other.tables}, {**self.notes, **other.notes})


def _compute_table_stats(table: Table, cleaned_df: DataFrame) -> dict[str, Any]:
    stats_df = cleaned_df.agg(
        F.count("*"), *[max_text_width(F.col(name)) for name in table.sized_texts]
    )
    row_count, *widths = stats_df.first()
    return {
        "rows_cleaned": row_count,
        "widths": dict(zip(table.sized_texts, widths, strict=True)),
    }


def _count_quarantined(
    table: Table,
    quarantine_tables: Mapping[str, Stored],
    warehouse: Warehouse,
    strict: bool,
) -> dict[str, int]:
    counts = {
        name: warehouse.scan(stored).count()
        for name, stored in quarantine_tables.items()
    }
    if any(counts.values()):
        summary = ", ".join(f"{count} in {name}" for name, count in counts.items())
        if strict:
            raise StrictLoadError(
                f"{table.name} would set aside {summary}; nothing was published."
            )
        log.warning("%s set aside %s.", table.name, summary)
    return counts


def stage_table(
    table: Table,
    source: Source,
    warehouse: Warehouse,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> Staged:
    """Extract, clean, validate and stage one table without publishing it."""
    extract = source.extract(warehouse)
    raw_df = extract.rows
    tables = dict(extract.set_aside)
    if options.keep_raw:
        tables[table.raw_name] = warehouse.stage(table.raw_name, raw_df)

    # Materialise cleaned dimensions because they are expensive to compute and read three times.
    # Orders skip this step: every cleaned order ends up in either the valid or rejected output.
    cleaned_df = clean(raw_df, table, options.corrections, keep_repeats=table is ORDERS)
    if table is not ORDERS:
        cleaned_df = materialise(cleaned_df)
    cleaned_df = drop_empty_columns(cleaned_df, keep=table.columns)
    valid, rejected = validate_and_stage(cleaned_df, table, warehouse)
    if table is ORDERS:
        cleaned_df = union_by_name([warehouse.scan(valid), warehouse.scan(rejected)])

    tables.update({table.name: valid, table.rejects_name: rejected})
    quarantine_tables = {**extract.set_aside, table.rejects_name: rejected}
    quarantine_counts = _count_quarantined(
        table, quarantine_tables, warehouse, options.strict
    )
    metadata = {
        "rows_in": raw_df.count(),
        "set_aside": quarantine_counts,
        **_compute_table_stats(table, cleaned_df),
    }
    if table is ORDERS:
        metadata["hot_keys"] = StoredStar(warehouse, tables).hot_keys_note()
    return Staged(tables, {table.name: metadata})


def stage_tables(
    tables: Iterable[Table],
    sources: Sources,
    warehouse: Warehouse,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> Staged:
    """Stage several tables concurrently. The call fails if any table fails."""
    results = run_concurrently(
        warehouse.spark,
        lambda t: stage_table(t, sources[t], warehouse, options),
        tables,
    )
    combined = Staged({}, {})
    for result in results.values():
        combined |= result
    return combined


def publish_load(staged: Staged, warehouse: Warehouse) -> DataFrame:
    """Audit the star schema with the staged tables, then publish tables and audit atomically.

    Orders with orphaned foreign keys are reported, not removed. Returns the audit.
    """
    load_metadata = {
        t.name: staged.notes[t.name] for t in STAR_TABLES if t.name in staged.notes
    }
    row_counts = {
        name: (metadata["rows_in"], metadata["rows_cleaned"])
        for name, metadata in load_metadata.items()
    }
    star = StoredStar(warehouse, staged.tables)
    audit = warehouse.stage(AUDIT_TABLE, audit_star(warehouse.spark, star, row_counts))
    warehouse.publish({**staged.tables, AUDIT_TABLE: audit}, staged.notes)

    audit_df = warehouse.scan(audit)
    for row in audit_df.collect():
        log_findings(row)
    return audit_df


def load_star(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: Warehouse | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load all six raw extracts into a typed star schema with valid keys and return the audit.

    The six tables are replaced atomically. If any fails, the published tables are unchanged.
    """
    warehouse = warehouse or Warehouse(spark)
    staged = stage_tables(
        STAR_TABLES, get_initial_sources(spark, folder), warehouse, options
    )
    return publish_load(staged, warehouse)


def load_table(
    spark: SparkSession,
    folder: str,
    table: Table,
    warehouse: Warehouse | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Overwrite one table with its latest extract and return the published table."""
    warehouse = warehouse or Warehouse(spark)
    source = get_latest_sources(spark, folder)[table]
    publish_load(stage_table(table, source, warehouse, options), warehouse)
    return warehouse.read(table.name)


def load_users(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: Warehouse | None = None,
    keep_raw: bool = False,
) -> DataFrame:
    """Load the customer extract into dim_users."""
    return load_table(spark, folder, USERS, warehouse, LoadOptions(keep_raw))


def load_orders(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: Warehouse | None = None,
    keep_raw: bool = False,
) -> DataFrame:
    """Load the order extract, without personal names, into orders_table."""
    return load_table(spark, folder, ORDERS, warehouse, LoadOptions(keep_raw))


def load_cards(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: Warehouse | None = None,
    keep_raw: bool = False,
) -> DataFrame:
    """Load the tables on all pages of the source PDFs into dim_card_details."""
    return load_table(spark, folder, CARDS, warehouse, LoadOptions(keep_raw))


def load_stores(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: Warehouse | None = None,
    keep_raw: bool = False,
) -> DataFrame:
    """Load the first usable record for each store number into dim_store_details."""
    return load_table(spark, folder, STORES, warehouse, LoadOptions(keep_raw))


def load_products(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: Warehouse | None = None,
    keep_raw: bool = False,
) -> DataFrame:
    """Load the source CSV files into dim_products."""
    return load_table(spark, folder, PRODUCTS, warehouse, LoadOptions(keep_raw))


def load_sale_times(
    spark: SparkSession,
    folder: str,
    *,
    warehouse: Warehouse | None = None,
    keep_raw: bool = False,
) -> DataFrame:
    """Load the source JSON documents into dim_date_times."""
    return load_table(spark, folder, SALE_TIMES, warehouse, LoadOptions(keep_raw))
