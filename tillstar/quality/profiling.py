"""Data profiling for extracts: column types, summary statistics and value distributions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import mixed_date
from tillstar.functions.sketches import distinct_sketch
from tillstar.functions.text import is_decimal, is_integer, is_null_token, is_uuid
from tillstar.operators.frames import (
    cells,
    column_named,
    aggregate_columns,
    create_literal_df,
    union_by_name,
    union_with_source_label,
    get_string_columns,
)
from tillstar.operators.frequent import find_frequent_values
from tillstar.operators.measures import sum_or_zero
from tillstar.operators.quantiles import describe
from tillstar.plans.cleaned import cleaned_extract
from tillstar.plans.star import open_star
from tillstar.quality.conversions import ColumnsByTable
from tillstar.schema import FOREIGN_KEYS, ORDERS, PRODUCTS, STAR_TABLES, STORES
from tillstar.sources.extracts import read_table

NUMERIC_COLUMNS = {
    ORDERS: ("product_quantity",),
    STORES: ("staff_numbers", "longitude", "latitude"),
    PRODUCTS: ("product_price", "weight"),
}

# Candidate types for a string value, in order of precedence.
TYPE_PREDICATES: dict[str, Callable[[Column], Column]] = {
    "integer": is_integer,
    "decimal": is_decimal,
    "uuid": is_uuid,
    "date": lambda text: mixed_date(text).isNotNull(),
    "text": F.isnotnull,
}

Tables = dict[str, DataFrame]


def read_raw_extracts(spark: SparkSession, folder: str) -> Tables:
    """Read the six raw tables in a folder, keyed by extract name."""
    return {
        table.extract: read_table(spark, folder, table.extract) for table in STAR_TABLES
    }


def preview(tables: Tables, n_rows: int = 5) -> Tables:
    """Return the first ``n_rows`` rows of each table."""
    return {name: df.limit(n_rows) for name, df in tables.items()}


def _unpivot_with_column_ids(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return column metadata and all values unpivoted as strings, both keyed by ``column_id``.

    An integer ID is much cheaper to group and shuffle by than the table and column names.
    """
    metadata, unpivoted_dfs = [], []
    for name, df in tables.items():
        offset = len(metadata)
        metadata += [
            (column_id, name, *column)
            for column_id, column in enumerate(df.dtypes, offset)
        ]
        string_values = F.array(
            *[column_named(column).cast("string") for column in df.columns]
        )
        exploded_df = df.select(F.posexplode(string_values).alias("place", "raw_value"))
        unpivoted_dfs.append(
            exploded_df.select(
                (F.col("place") + offset).alias("column_id"), "raw_value"
            )
        )
    schema = "column_id int, table_name string, column_name string, data_type string"
    return create_literal_df(
        unpivoted_dfs[0].sparkSession, metadata, schema
    ), union_by_name(unpivoted_dfs)


def compute_column_profiles(tables: Tables) -> DataFrame:
    """Compute the data type, completeness, exact distinct count and mode of every column."""
    columns_df, values_df = _unpivot_with_column_ids(tables)
    value, count = F.col("raw_value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("rarity"), value))
    )
    stats_df = (
        values_df.groupBy("column_id", value)
        .count()
        .groupBy("column_id")
        .agg(
            F.sum(count).alias("n_rows"),
            sum_or_zero(F.when(value.isNotNull(), count)).alias("non_null"),
            F.count(value).alias("n_distinct"),
            most_frequent["raw_value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )
    return columns_df.join(stats_df, "column_id", "left").drop("column_id").fillna(0)


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of the raw extracts: data type, completeness, distinct count and mode.

    Use ``preview`` to inspect full rows.
    """
    return compute_column_profiles(read_raw_extracts(spark, folder))


def approx_column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the cardinality of every raw column in one scan that shuffles only HLL sketches."""

    def build_metrics(column: Column) -> dict[str, Column]:
        estimate = F.hll_sketch_estimate(distinct_sketch(column))
        return {"non_null": F.count(column), "approx_distinct": estimate}

    tables = read_raw_extracts(spark, folder)
    return union_with_source_label(
        {
            name: aggregate_columns(df, df.columns, build_metrics)
            for name, df in tables.items()
        }
    )


def infer_text_column_types(tables: Tables) -> DataFrame:
    """Count each string column's values by inferred type and suggest the most frequent type."""
    string_dfs = {
        name: df.select(*map(column_named, get_string_columns(df)))
        for name, df in tables.items()
    }
    columns_df, values_df = _unpivot_with_column_ids(string_dfs)
    value = F.col("raw_value")
    type_names = ("missing", *TYPE_PREDICATES)
    type_index = F.when(value.isNull() | is_null_token(value), 0)
    for name, predicate in TYPE_PREDICATES.items():
        type_index = type_index.when(predicate(value), type_names.index(name))
    counts_df = (
        values_df.withColumn("kind", type_index)
        .groupBy("column_id")
        .agg(
            *[
                F.count_if(F.col("kind") == i).alias(f"n_{name}")
                for i, name in enumerate(type_names)
            ]
        )
    )

    max_count = F.greatest(*[f"n_{name}" for name in TYPE_PREDICATES])
    suggested_type = F.when(max_count == 0, "empty")
    for name in TYPE_PREDICATES:
        suggested_type = suggested_type.when(F.col(f"n_{name}") == max_count, name)
    profile_df = columns_df.join(counts_df, "column_id", "left").drop(
        "column_id", "data_type"
    )
    return profile_df.fillna(0).withColumn("suggested_type", suggested_type)


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer a type for every raw string column from its values."""
    return infer_text_column_types(read_raw_extracts(spark, folder))


def compute_numeric_profiles(*dfs: DataFrame) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles for all-numeric DataFrames."""
    values_df = union_by_name(
        cells(df, df.columns, value="value", data_type="double") for df in dfs
    )
    column_names = [(name,) for df in dfs for name in df.columns]
    return (
        create_literal_df(values_df.sparkSession, column_names, "column_name string")
        .join(describe(values_df, "column_name"), "column_name", "left")
        .fillna({"n_values": 0})
    )


def profile_numbers(
    spark: SparkSession, folder: str, *, columns: ColumnsByTable | None = None
) -> DataFrame:
    """Profile the cleaned numeric columns: mean, stddev, min, max and exact quartiles.

    If ``columns`` is given, profile those columns instead, as stored and without cleaning.
    """
    if columns:
        stored_dfs = {
            name: read_table(spark, folder, name, all_columns=True) for name in columns
        }
        return compute_numeric_profiles(
            *[
                stored_dfs[name].select(*column_names)
                for name, column_names in columns.items()
            ]
        )
    cleaned_dfs = {
        table: cleaned_extract(spark, folder, table) for table in (STORES, PRODUCTS)
    }
    orders_df = cleaned_extract(spark, folder, ORDERS, keep_repeats=True)
    cleaned_dfs[ORDERS] = orders_df.select(
        ORDERS.key, *NUMERIC_COLUMNS[ORDERS]
    ).distinct()
    return compute_numeric_profiles(
        *[
            cleaned_dfs[t].select(*column_names)
            for t, column_names in NUMERIC_COLUMNS.items()
        ]
    )


def approx_hot_keys(
    spark: SparkSession, folder: str, *, share: float = 0.01
) -> DataFrame:
    """Find foreign key values that occur in at least ``share`` of orders, such as the web store."""
    orders_df = open_star(spark, folder).orders(*FOREIGN_KEYS)
    return find_frequent_values(orders_df, FOREIGN_KEYS, share)
