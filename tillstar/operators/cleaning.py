"""Cleaning rules for the six extracts.

Every extract goes through the same steps, and their order affects the result:

1. Standardise: drop unused columns and convert null sentinels to nulls.
2. Deduplicate rows.
3. Filter out invalid records.
4. Repair values. Duplicates created by this step are kept; publishing merges them.

Undeclared columns are passed through, after the declared ones.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import assemble_timestamp, iso_date, mixed_date
from tillstar.functions.numbers import extract_integer, extract_number, price_currency
from tillstar.functions.phones import normalise_phone
from tillstar.functions.text import remap, strip_noise
from tillstar.functions.weights import weight_class, weight_to_kg
from tillstar.operators.frames import prevent_filter_pushdown
from tillstar.operators.hygiene import has_all_values, has_any_value, nullify_sentinels
from tillstar.schema import (
    CARDS,
    CURRENCIES,
    INPUT_SCHEMAS,
    ORDERS,
    PRODUCTS,
    SALE_TIMES,
    STORE_TYPES,
    STORES,
    USERS,
    Table,
)

# Misspelled continents that the store service is known to send.
CONTINENT_REPLACEMENTS = {"eeEurope": "Europe", "eeAmerica": "America"}


@dataclass(frozen=True)
class Corrections:
    """Opt-in fixes for known issues in the cleaning rules. Each one changes published values.

    Attributes:
        multiply_packs: Parse '12 x 100g' as 1.2 kg rather than 0.1 kg.
        keep_unknown_weight: Give unknown weights a null weight class rather than the heaviest.
        keep_sign: Preserve the sign of negative longitudes and latitudes.
        fix_trunk_prefix: Normalise '+44(0)20' to '020' rather than '0020'.
        lenient_dates: Accept payment and listing dates in any supported format, not only ISO.
    """

    multiply_packs: bool = False
    keep_unknown_weight: bool = False
    keep_sign: bool = False
    fix_trunk_prefix: bool = False
    lenient_dates: bool = False


NO_CORRECTIONS = Corrections()


@dataclass(frozen=True, eq=False)
class CleaningRules:
    """Cleaning configuration for one extract.

    Attributes:
        leftovers: Unused columns, dropped first because they would mask duplicates.
        parsed_first: Columns parsed before deduplication.
        tidied: Whether to convert null sentinels to nulls and deduplicate rows.
        keep: Predicate that valid records satisfy.
        repairs: Column expressions evaluated on the standardised values.
        derived: Additional columns computed from the repaired values.
        spent: Input columns that are dropped after use.
    """

    keep: Column
    leftovers: tuple[str, ...] = ("row_index",)
    parsed_first: Mapping[str, Column] = field(default_factory=dict)
    tidied: bool = True
    repairs: Mapping[str, Column] = field(default_factory=dict)
    derived: Mapping[str, Column] = field(default_factory=dict)
    spent: tuple[str, ...] = ()


def _user_rules(fix: Corrections) -> CleaningRules:
    in_uk = F.col("country") == "United Kingdom"
    return CleaningRules(
        parsed_first={
            name: mixed_date(F.col(name)) for name in ("date_of_birth", "join_date")
        },
        keep=F.col("email_address").contains("@"),
        repairs={
            "phone_number": normalise_phone(
                F.col("phone_number"), fix.fix_trunk_prefix
            ),
            "country_code": F.when(in_uk, "GB").otherwise(F.col("country_code")),
        },
    )


def _card_rules(fix: Corrections) -> CleaningRules:
    parse_date = mixed_date if fix.lenient_dates else iso_date
    return CleaningRules(
        keep=F.col("expiry_date").contains("/"),
        repairs={
            "card_number": strip_noise(F.col("card_number")),
            "date_payment_confirmed": parse_date(
                strip_noise(F.col("date_payment_confirmed"))
            ),
        },
    )


def _store_rules(fix: Corrections) -> CleaningRules:
    return CleaningRules(
        leftovers=("row_index", "lat"),
        keep=F.col("store_type").isin(*STORE_TYPES),
        repairs={
            "continent": remap(F.col("continent"), CONTINENT_REPLACEMENTS),
            "longitude": extract_number(F.col("longitude"), fix.keep_sign),
            "latitude": extract_number(F.col("latitude"), fix.keep_sign),
            "staff_numbers": extract_integer(F.col("staff_numbers")),
            "opening_date": mixed_date(F.col("opening_date")),
        },
    )


def _product_rules(fix: Corrections) -> CleaningRules:
    parse_date = mixed_date if fix.lenient_dates else iso_date
    currency = price_currency(F.col("product_price"))
    data_columns = [
        name for name in INPUT_SCHEMAS[PRODUCTS.extract] if name != "row_index"
    ]
    return CleaningRules(
        keep=currency.isin(*CURRENCIES) & has_any_value(data_columns),
        repairs={
            "currency": currency,
            "product_price": extract_number(F.col("product_price")),
            "weight": weight_to_kg(F.col("weight"), fix.multiply_packs),
            "date_added": parse_date(F.col("date_added")),
            "still_available": ~F.lower("removed").eqNullSafe("removed"),
        },
        derived={
            "weight_class": weight_class(F.col("weight"), fix.keep_unknown_weight)
        },
        spent=("removed",),
    )


def _sale_time_rules(_: Corrections) -> CleaningRules:
    timestamp_parts = ("sale_year", "sale_month", "sale_day", "time_of_day")
    return CleaningRules(
        parsed_first={
            "date_timestamp": assemble_timestamp(*map(F.col, timestamp_parts))
        },
        tidied=False,
        keep=has_all_values(SALE_TIMES.columns),
        spent=timestamp_parts,
    )


def _order_rules(_: Corrections) -> CleaningRules:
    return CleaningRules(
        leftovers=("row_index", "first_name", "last_name", "col_1"), keep=F.lit(True)
    )


_RULE_BUILDERS = {
    USERS: _user_rules,
    CARDS: _card_rules,
    STORES: _store_rules,
    PRODUCTS: _product_rules,
    SALE_TIMES: _sale_time_rules,
    ORDERS: _order_rules,
}


@cache
def cleaning_rules(
    table: Table, corrections: Corrections = NO_CORRECTIONS
) -> CleaningRules:
    """Return the cleaning rules for a table's extract."""
    return _RULE_BUILDERS[table](corrections)


def _standardise(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    df = raw_df.drop(*rules.leftovers).withColumns(rules.parsed_first)
    return nullify_sentinels(df) if rules.tidied else df


def _repair(df: DataFrame, table: Table, rules: CleaningRules) -> DataFrame:
    repaired_df = df.withColumns(rules.repairs).withColumns(rules.derived)
    extra_columns = [
        name for name in repaired_df.columns if name not in table.columns + rules.spent
    ]
    return repaired_df.select(*table.columns, *extra_columns)


def clean(
    raw_df: DataFrame,
    table: Table,
    corrections: Corrections = NO_CORRECTIONS,
    *,
    keep_repeats: bool = False,
) -> DataFrame:
    """Clean a table's raw extract.

    ``keep_repeats`` skips deduplication, the only shuffle, for callers that tolerate duplicates.
    """
    rules = cleaning_rules(table, corrections)
    df = _standardise(raw_df, rules)
    if table is SALE_TIMES:
        df = prevent_filter_pushdown(df, "date_timestamp")
    df = df.filter(rules.keep)
    if rules.tidied and not keep_repeats:
        df = df.distinct()
    return _repair(df, table, rules)


def repair_values(raw_df: DataFrame, table: Table) -> DataFrame:
    """Clean an extract's values without dropping invalid or duplicate rows."""
    rules = cleaning_rules(table, NO_CORRECTIONS)
    return _repair(_standardise(raw_df, rules), table, rules)


def trace_cleaning(raw_df: DataFrame, table: Table) -> DataFrame:
    """Clean an extract while accounting for every input row, for auditing.

    Each row represents ``copies`` raw rows, and ``kept`` flags whether ``clean`` would return it.
    """
    rules = cleaning_rules(table, NO_CORRECTIONS)
    df = _standardise(raw_df, rules)
    if rules.tidied:
        df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    else:
        df = df.withColumn("copies", F.lit(1))
    return _repair(df.withColumn("kept", rules.keep.eqNullSafe(True)), table, rules)
