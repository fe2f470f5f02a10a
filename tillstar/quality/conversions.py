"""Comparisons of raw and cleaned values, for reviewing cleaning rules before relying on them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import iso_date, mixed_date
from tillstar.functions.numbers import extract_number, leading_sign
from tillstar.functions.phones import is_uk_phone, normalise_phone
from tillstar.functions.text import is_integer
from tillstar.functions.weights import weight_class, weight_to_kg
from tillstar.operators.frames import cells, union_by_name, union_with_source_label
from tillstar.schema import (
    CARDS,
    ORDERS,
    PRODUCTS,
    SALE_TIMES,
    STAR_TABLES,
    STORES,
    USERS,
)
from tillstar.sources.extracts import read_table

# Maps table names to column names. Any table in the folder is allowed.
ColumnsByTable = Mapping[str, Sequence[str]]

DATE_COLUMNS = {
    USERS.extract: ("date_of_birth", "join_date"),
    CARDS.extract: ("date_payment_confirmed",),
    STORES.extract: ("opening_date",),
    PRODUCTS.extract: ("date_added",),
}
NOISY_NUMBER_COLUMNS = {
    STORES: ("longitude", "latitude", "staff_numbers"),
    PRODUCTS: ("product_price",),
}
INTEGER_COLUMNS = {
    CARDS.extract: ("card_number",),
    ORDERS.extract: ("card_number",),
    STORES.extract: ("staff_numbers",),
    PRODUCTS.extract: ("ean",),
    SALE_TIMES.extract: ("sale_year", "sale_month", "sale_day"),
}


def _extract_date_values(
    spark: SparkSession, folder: str, columns: ColumnsByTable
) -> DataFrame:
    """Return non-null date strings with their table name and, for star extracts, ``record_key``."""
    key_columns = {table.extract: F.col(table.key) for table in STAR_TABLES}
    unpivoted_dfs = {}
    for name, column_names in columns.items():
        key = key_columns.get(name, F.lit(None)).cast("string")
        raw_df = read_table(spark, folder, name, all_columns=True).withColumn(
            "record_key", key
        )
        unpivoted_dfs[name] = cells(raw_df, column_names, keep=["record_key"])
    return union_with_source_label(unpivoted_dfs).dropna(subset="raw_value")


def parse_mixed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each distinct date string in the extracts with the lenient and ISO-only parsers."""
    raw_value = F.col("raw_value")
    return (
        _extract_date_values(spark, folder, DATE_COLUMNS)
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("n_rows"))
        .withColumns(
            {"mixed_date": mixed_date(raw_value), "iso_date": iso_date(raw_value)}
        )
    )


def find_bad_dates(
    spark: SparkSession, folder: str, *, columns: ColumnsByTable = DATE_COLUMNS
) -> DataFrame:
    """List raw records whose dates can't be parsed in any supported format."""
    invalid_df = _extract_date_values(spark, folder, columns).filter(
        mixed_date(F.col("raw_value")).isNull()
    )
    return invalid_df.select("table_name", "column_name", "record_key", "raw_value")


def find_non_integers(
    spark: SparkSession, folder: str, *, columns: ColumnsByTable = INTEGER_COLUMNS
) -> DataFrame:
    """List non-integer raw values in integer columns, with their occurrence counts."""
    unpivoted_dfs = {
        name: cells(read_table(spark, folder, name, all_columns=True), column_names)
        for name, column_names in columns.items()
    }
    return (
        union_with_source_label(unpivoted_dfs)
        .filter(~is_integer(F.col("raw_value")))
        .groupBy("table_name", "column_name", "raw_value")
        .agg(F.count("*").alias("n_rows"))
    )


def normalise_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and normalise every phone number, with and without the trunk-prefix correction."""
    phone = F.col("phone_number")
    return read_table(spark, folder, USERS.extract).select(
        "row_index",
        phone.alias("raw_phone"),
        is_uk_phone(phone).alias("is_valid"),
        normalise_phone(phone).alias("phone_number"),
        normalise_phone(phone, fix_trunk_prefix=True).alias("corrected_phone"),
    )


def convert_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Convert every weight to kilograms and assign a weight class.

    Returns results with and without the multipack and unknown-weight corrections.
    """
    raw_weight = F.col("weight")
    return (
        read_table(spark, folder, PRODUCTS.extract)
        .withColumn("weight_kg", weight_to_kg(raw_weight))
        .withColumn("corrected_kg", weight_to_kg(raw_weight, multiply_packs=True))
        .select(
            "row_index",
            "weight_kg",
            weight_class(F.col("weight_kg")).alias("weight_class"),
            "corrected_kg",
            weight_class(F.col("corrected_kg"), keep_unknown=True).alias(
                "corrected_class"
            ),
        )
    )


def extract_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the unsigned and signed number from every noisy numeric field."""
    raw_value = F.col("raw_value")
    values_df = union_by_name(
        cells(read_table(spark, folder, table.extract), columns, keep=["row_index"])
        for table, columns in NOISY_NUMBER_COLUMNS.items()
    )
    return (
        values_df.select("column_name", "row_index", "raw_value")
        .withColumn("plain_number", extract_number(raw_value))
        .withColumn("signed_number", F.col("plain_number") * leading_sign(raw_value))
    )
