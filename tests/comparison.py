"""Helpers for comparing results with expected rows or reference SQL."""

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.frames import create_literal_df
from tillstar.schema import INPUT_SCHEMAS

SPARK_TYPES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "SMALLINT": "smallint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def run_duckdb_query(
    input_dir: str, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the input tables with DuckDB and return the schema (as Spark types) and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(input_dir) / name}.parquet'"
            )
        result = connection.sql(sql)
        dtypes = [SPARK_TYPES[str(dtype)] for dtype in result.types]
        return list(zip(result.columns, dtypes, strict=True)), result.fetchall()


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable, ordered: bool = False
) -> None:
    """Assert that rows match as multisets, or as lists if ``ordered``, with a float tolerance."""
    actual_rows, expected_rows = (
        list(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
        for rows in (actual, expected)
    )
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def as_dict(df: DataFrame, key: str, value: str) -> dict:
    """Collect the ``key`` and ``value`` columns into a dict, asserting that keys are unique."""
    pairs = df.select(key, value).collect()
    assert len(dict(pairs)) == len(pairs)
    return dict(pairs)


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    values: Sequence,
    dtype="string",
) -> list:
    """Apply a column function to each value and collect the results."""
    df = create_literal_df(spark, [(value,) for value in values], f"value {dtype}")
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]
