"""Pre-load checks that sources exist and are not empty."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators.frames import create_literal_df
from tillstar.schema import CARDS, PRODUCTS, SALE_TIMES, STORES, USERS, Table
from tillstar.session import run_concurrently
from tillstar.sources.catalogue import Sources, get_latest_sources

log = logging.getLogger(__name__)

CHECK_LEVELS = {
    USERS: "basic",
    CARDS: "basic",
    STORES: "extensive",
    PRODUCTS: "extensive",
    SALE_TIMES: "extensive",
}


class SourceCheck(NamedTuple):
    """Result of checking a single source."""

    source_name: str
    check_level: str
    found: bool
    has_rows: bool


class SourceCheckError(RuntimeError):
    """A source is missing, unreadable or empty."""


def probe_sources(
    spark: SparkSession, sources: Sources, extensive: bool
) -> list[SourceCheck]:
    """Run the basic source checks, or all if ``extensive``. Exceptions count as failed checks."""

    def probe(table: Table) -> SourceCheck:
        name = table.extract.removeprefix("raw_")
        found = has_rows = False
        try:
            found = sources[table].found()
            has_rows = found and sources[table].has_rows()
        except Exception as error:
            log.warning("The source of %s can't be read: %s", name, error)
        return SourceCheck(name, CHECK_LEVELS[table], found, has_rows)

    tables = [
        table for table, level in CHECK_LEVELS.items() if extensive or level == "basic"
    ]
    return list(run_concurrently(spark, probe, tables).values())


def require_sources(spark: SparkSession, sources: Sources, extensive: bool) -> None:
    """Raise ``SourceCheckError`` unless every checked source has rows."""
    checks = probe_sources(spark, sources, extensive)
    failed = [check.source_name for check in checks if not check.has_rows]
    if failed:
        raise SourceCheckError(
            f"These sources are missing or empty: {', '.join(failed)}."
        )


def check_sources(
    spark: SparkSession, folder: str, *, extensive: bool = True
) -> DataFrame:
    """Report whether each source exists and has rows, without raising on failed checks."""
    checks = probe_sources(spark, get_latest_sources(spark, folder), extensive)
    schema = "source_name string, check_level string, found boolean, has_rows boolean"
    return create_literal_df(spark, checks, schema)
