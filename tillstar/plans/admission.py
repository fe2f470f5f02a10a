"""Validation that splits cleaned rows into valid and rejected records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.keys import flag_conflicting_keys
from tillstar.operators.skew import lookup
from tillstar.operators.types import (
    normalise_key,
    filter_and_convert_types,
    misfit,
    misfit_rows,
)
from tillstar.schema import ORDERS, Table
from tillstar.storage.warehouse import Stored, Warehouse


def _find_rejected_rows(
    cleaned_df: DataFrame,
    table: Table,
    scope: Sequence[str],
    conflicting_keys_df: DataFrame,
) -> DataFrame:
    row_violation = F.coalesce(misfit(table), F.when(F.isnull(table.key), "null_key"))
    full_key = F.struct(normalise_key(table, table.key), *scope).alias("full_key")
    invalid_df = cleaned_df.withColumn("reason", row_violation).dropna(subset="reason")
    valid_df = cleaned_df.filter(row_violation.isNull()).select("*", full_key)
    conflicts_df = lookup(
        valid_df, conflicting_keys_df.select(full_key), "full_key", "left_semi"
    ).drop("full_key")
    return invalid_df.unionByName(
        conflicts_df.withColumn("reason", F.lit("shared_key"))
    ).distinct()


def validate_and_stage(
    cleaned_df: DataFrame, table: Table, warehouse: Warehouse, scope: Sequence[str] = ()
) -> tuple[Stored, Stored]:
    """Stage a table's valid rows, and its rejected rows with their ``reason``.

    A row is rejected if it fails a type check, has a null key, or shares its key with a different
    row. All conflicting rows are rejected, since there is no way to tell which is correct. Exact
    duplicates are deduplicated. With ``scope``, keys need only be unique within each group of
    those columns.

    All keys are checked in one shuffle. Rejects are then selected with a filter and a semi-join on
    the conflicting keys, so only the rejects need a separate deduplication.
    """
    typed_df = filter_and_convert_types(cleaned_df, table)
    if table is ORDERS:
        valid = warehouse.stage(table.name, typed_df.distinct())
        rejected_df = misfit_rows(cleaned_df, table).distinct()
    else:
        flagged_df = flag_conflicting_keys(typed_df, [table.key, *scope])
        conflicting, unique = warehouse.stage_split(
            table.name, flagged_df, F.col("is_shared")
        )
        valid = unique.only(*typed_df.columns)
        rejected_df = _find_rejected_rows(
            cleaned_df, table, scope, warehouse.scan(conflicting)
        )
    return valid, warehouse.stage(table.rejects_name, rejected_df)
