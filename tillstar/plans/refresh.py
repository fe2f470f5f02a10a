"""Load entry point, driven by command arguments that select checks to run and tables to reload."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.cleaning import NO_CORRECTIONS, Corrections
from tillstar.plans.loads import LoadOptions, load_star, publish_load, stage_tables
from tillstar.plans.resume import ResumableLoad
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
from tillstar.sources.catalogue import Sources, get_latest_sources
from tillstar.sources.checks import require_sources
from tillstar.storage.warehouse import Warehouse

LOAD_COMMANDS = {
    "process_users": USERS,
    "process_cards": CARDS,
    "process_stores": STORES,
    "process_products": PRODUCTS,
    "process_orders": ORDERS,
    "process_times": SALE_TIMES,
}
OPTION_FLAGS = ("checks", "checks_extensive", "write_raw", "do_nothing")


@dataclass(frozen=True)
class Request:
    """The tables and options parsed from the command arguments."""

    tables: tuple[Table, ...]
    checks: bool
    extensive: bool
    keep_raw: bool

    @classmethod
    def parse(cls, words: Sequence[str]) -> "Request":
        """Parse arguments, defaulting to all six tables. ``write_raw`` implies the basic checks."""
        valid_args = (*LOAD_COMMANDS, *OPTION_FLAGS)
        unknown_args = [arg for arg in words if arg not in valid_args]
        if unknown_args:
            raise ValueError(
                f"Unknown: {', '.join(unknown_args)}. Choose from {', '.join(valid_args)}."
            )
        selected_tables = tuple(
            table for command, table in LOAD_COMMANDS.items() if command in words
        )
        return cls(
            tables=() if "do_nothing" in words else selected_tables or STAR_TABLES,
            checks=not {"checks", "checks_extensive", "write_raw"}.isdisjoint(words),
            extensive="checks_extensive" in words,
            keep_raw="write_raw" in words,
        )


def refresh(
    words: Sequence[str],
    sources: Sources,
    warehouse: Warehouse,
    *,
    corrections: Corrections = NO_CORRECTIONS,
    load_id: str | None = None,
    strict: bool = False,
) -> DataFrame | None:
    """Reload the selected tables and check all five foreign keys, regardless of the selection.

    An unknown argument or a failed source check raises before anything is written. With a
    ``load_id``, an interrupted run can be resumed by rerunning with the same id.

    Returns:
        The audit, or None if there were no tables to load.
    """
    request = Request.parse(words)
    if request.checks:
        require_sources(warehouse.spark, sources, request.extensive)
    if not request.tables:
        return None
    options = LoadOptions(request.keep_raw, corrections, strict)
    if load_id is not None:
        return ResumableLoad(load_id, sources, warehouse, options).finish(
            request.tables
        )
    return publish_load(
        stage_tables(request.tables, sources, warehouse, options), warehouse
    )


def refresh_selected_tables(
    spark: SparkSession,
    folder: str,
    *,
    words: Sequence[str] = ("process_products", "process_stores"),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the initial load, reload the selected tables from their latest extracts, and compare.

    Returns each table's row count and orphaned order count before and after the reload.
    """
    reloaded_names = [table.name for table in Request.parse(words).tables]
    warehouse = warehouse or Warehouse(spark)
    before_df = load_star(spark, folder, warehouse=warehouse)
    audit_df = refresh(words, get_latest_sources(spark, folder), warehouse)
    after_df = before_df if audit_df is None else audit_df
    return (
        before_df.alias("before")
        .join(after_df.alias("after"), "table_name")
        .select(
            "table_name",
            F.col("table_name").isin(reloaded_names).alias("refreshed"),
            F.col("before.rows_published").alias("rows_before"),
            F.col("after.rows_published").alias("rows_after"),
            F.col("before.orphan_rows").alias("orphans_before"),
            F.col("after.orphan_rows").alias("orphans_after"),
        )
    )
