"""Validation and casting for the star schema's declared column types."""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import is_uuid
from tillstar.operators.frames import aggregate_columns
from tillstar.schema import Table

SHORT_TEXT_LENGTH = 255
SMALLINT_RANGE = (-32768, 32767)


class TypeCheck(NamedTuple):
    """A type rule for one column, with a predicate that is true for values that violate it."""

    column: str
    rule: str
    broken: Column


@cache
def type_checks(table: Table) -> tuple[TypeCheck, ...]:
    """Return the type checks for a table's cleaned values. Null is valid for every type."""
    return (
        *(TypeCheck(c, "uuid", ~is_uuid(F.col(c))) for c in table.uuids),
        *(
            TypeCheck(c, "smallint", ~F.col(c).between(*SMALLINT_RANGE))
            for c in table.smallints
        ),
        *(
            TypeCheck(c, "length", F.length(c) > SHORT_TEXT_LENGTH)
            for c in table.short_texts
        ),
    )


@cache
def misfit(table: Table) -> Column:
    """A row's first broken type rule, such as 'misfit_uuid:user_uuid'; null if the row fits."""
    reasons = [
        F.when(c.broken, f"misfit_{c.rule}:{c.column}") for c in type_checks(table)
    ]
    return F.coalesce(*reasons, F.lit(None).cast("string"))


def normalise_key(table: Table, column: str) -> Column:
    """Normalise a key for comparison by lowercasing UUIDs. Other keys are unchanged."""
    return (F.lower(column) if column in table.uuids else F.col(column)).alias(column)


@cache
def _build_type_conversions(table: Table) -> dict[str, Column]:
    return {
        **{name: F.lower(name) for name in table.uuids},
        **{name: F.col(name).try_cast("smallint") for name in table.smallints},
    }


def convert_types(cleaned_df: DataFrame, table: Table) -> DataFrame:
    """Cast to the declared types without validation. Out-of-range numbers become null."""
    return cleaned_df.withColumns(_build_type_conversions(table))


def filter_and_convert_types(cleaned_df: DataFrame, table: Table) -> DataFrame:
    """Keep the rows that pass the type checks and cast them to the declared types."""
    return convert_types(cleaned_df.filter(F.isnull(misfit(table))), table)


def misfit_rows(cleaned_df: DataFrame, table: Table) -> DataFrame:
    """Return the rows that fail a type check, with their original values and a ``reason``."""
    return cleaned_df.withColumn("reason", misfit(table)).filter(F.isnotnull("reason"))


def find_type_violations(cleaned_df: DataFrame, table: Table) -> DataFrame:
    """Return each distinct value that violates a type rule, with its row count."""
    violations = [
        F.when(
            check.broken,
            F.struct(
                F.lit(check.column).alias("column_name"),
                F.col(check.column).cast("string").alias("bad_value"),
                F.lit(check.rule).alias("broken_rule"),
            ),
        )
        for check in type_checks(table)
    ]
    return (
        misfit_rows(cleaned_df, table)
        .select(F.inline(F.array_compact(F.array(*violations))))
        .groupBy("column_name", "bad_value", "broken_rule")
        .agg(F.count("*").alias("n_rows"))
    )


def max_text_width(text: Column) -> Column:
    """Return the maximum length in characters, with a minimum of 1 as databases require."""
    return F.greatest(F.max(F.length(text)), F.lit(1))


def compute_text_widths(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``max_width`` for each ``column_name``."""
    return aggregate_columns(
        df, columns, lambda text: {"max_width": max_text_width(text)}
    )
