"""Schema-agnostic cleaning utilities that apply to any extract."""

from collections.abc import Collection
from functools import cache, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.text import without_null_words
from tillstar.operators.frames import (
    column_named,
    aggregate_columns,
    get_string_columns,
)


@cache
def _nullify_column_sentinels(name: str) -> Column:
    return without_null_words(column_named(name))


def nullify_sentinels(df: DataFrame) -> DataFrame:
    """Convert the sentinels 'null', 'none' and 'nan' to nulls in every string column."""
    return df.withColumns(
        {name: _nullify_column_sentinels(name) for name in get_string_columns(df)}
    )


def has_any_value(columns: Collection[str]) -> Column:
    """Return a predicate that is true when at least one of the columns is non-null."""
    return reduce(
        or_, (F.isnotnull(column_named(name)) for name in columns), F.lit(False)
    )


def has_all_values(columns: Collection[str]) -> Column:
    """Return a predicate that is true when all of the columns are non-null."""
    return reduce(
        and_, (F.isnotnull(column_named(name)) for name in columns), F.lit(True)
    )


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Remove rows that are null in every column."""
    return df.filter(has_any_value(df.columns))


def drop_empty_columns(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Remove columns that are null in every row, except those in ``keep``.

    The output schema depends on the data, so this eagerly scans any candidate columns.
    """
    candidates = [name for name in df.columns if name not in keep]
    if not candidates:
        return df
    counts_df = aggregate_columns(
        df, candidates, lambda column: {"non_null": F.count(column)}
    )
    return df.drop(
        *[row.column_name for row in counts_df.collect() if row.non_null == 0]
    )


def tidy(df: DataFrame, keep: Collection[str] = ()) -> DataFrame:
    """Nullify sentinels, drop empty columns and rows, and deduplicate. This is idempotent."""
    # Detect empty columns before the shuffle, since duplicates don't affect the result.
    return drop_empty_rows(drop_empty_columns(nullify_sentinels(df), keep)).distinct()
