"""Helpers for totalling and ranking aggregated measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def grand_total(df: DataFrame, measure: str) -> Column:
    """Return the sum of a measure across all groups as a scalar subquery."""
    return df.agg(F.sum(measure)).scalar()


def order_by_measure_desc(df: DataFrame, measure: str, *tiebreakers: str) -> DataFrame:
    """Sort by ``measure`` descending with nulls first, then by ``tiebreakers`` ascending.

    When followed by ``limit``, this runs as a top-k without a full sort.
    """
    return df.orderBy(F.desc_nulls_first(measure), *map(F.asc_nulls_last, tiebreakers))


def order_by_measure_asc(df: DataFrame, measure: str, *tiebreakers: str) -> DataFrame:
    """Sort by ``measure`` and then ``tiebreakers``, all ascending with nulls last."""
    return df.orderBy(*map(F.asc_nulls_last, (measure, *tiebreakers)))
