"""Utilities for reshaping DataFrames and estimating their size."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType


def column_named(name: str) -> Column:
    """Return a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def get_string_columns(frame: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [
        field.name for field in frame.schema if isinstance(field.dataType, StringType)
    ]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame that has size statistics and needs no task to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def prevent_filter_pushdown(frame: DataFrame, name: str) -> DataFrame:
    """Block predicate pushdown on a column that is expensive to compute.

    The optimiser would otherwise inline the expression into the filter and evaluate it twice. It
    doesn't push a filter below the generator that produces the column.
    """
    return frame.withColumn(name, F.explode(F.array(name)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_source_label(
    dfs_by_source: Mapping[str, DataFrame], label_column: str = "table_name"
) -> DataFrame:
    """Union DataFrames, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_column), "*")
        for name, df in dfs_by_source.items()
    )


def cells(
    frame: DataFrame,
    columns: Sequence[str],
    *,
    keep: Sequence[str] = (),
    value: str = "raw_value",
    data_type: str = "string",
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, retaining the ``keep`` columns."""
    cast_df = frame.select(
        *keep, *[column_named(c).cast(data_type).alias(c) for c in columns]
    )
    return cast_df.unpivot(list(keep), None, "column_name", value)


def aggregate_columns(
    frame: DataFrame,
    columns: Sequence[str],
    build_aggregates: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Compute the same aggregates for several columns in a single scan.

    Returns one row per ``column_name``, even if the input is empty.
    """

    def build_stats_struct(name: str) -> Column:
        fields = {"column_name": F.lit(name), **build_aggregates(column_named(name))}
        return F.named_struct(
            *[arg for k, v in fields.items() for arg in (F.lit(k), v)]
        )

    return frame.agg(
        F.array(*map(build_stats_struct, columns)).alias("figures")
    ).select(F.inline("figures"))


def estimated_bytes(frame: DataFrame) -> int:
    """Return the optimiser's size estimate in bytes, which is derived from input file sizes."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_sql_conf(frame: DataFrame):
    return frame.sparkSession._jsparkSession.sessionState().conf()


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether a frame is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimated_bytes(frame) <= _get_sql_conf(frame).autoBroadcastJoinThreshold()


def prefilter_by_keys(table_df: DataFrame, filter_df: DataFrame, key: str) -> DataFrame:
    """Semi-join a large table to the keys of ``filter_df``, if those keys can be broadcast.

    This avoids shuffling the whole table in a later outer or anti join from ``filter_df``.
    """
    keys_df = filter_df.select(key)
    should_prefilter = fits_broadcast(keys_df) and not fits_broadcast(table_df)
    return table_df.join(keys_df, key, "left_semi") if should_prefilter else table_df


def ensure_min_parallelism(frame: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the scan has fewer input splits than there are cores.

    Intended for rows that are expensive to process. Large scans are returned without a shuffle.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    estimated_splits = (
        estimated_bytes(frame) / _get_sql_conf(frame).filesMaxPartitionBytes()
    )
    return frame.repartition(num_cores, key) if estimated_splits < num_cores else frame
