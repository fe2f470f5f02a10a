"""Tests for the cleaning rules, especially the order in which their steps are applied."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.builders import card, order, product, raw_frame, sale, store, uid, user
from tests.comparison import assert_same_rows
from tillstar.operators.cleaning import Corrections, clean
from tillstar.operators.frames import union_by_name
from tillstar.operators.hygiene import tidy
from tillstar.schema import CARDS, ORDERS, PRODUCTS, SALE_TIMES, STORES, USERS

MID_JUNE = date(2019, 6, 15)


@pytest.fixture
def cleaned(spark):
    def clean_rows(table, *rows, **corrections):
        return clean(
            raw_frame(spark, table.extract, rows), table, Corrections(**corrections)
        )

    return clean_rows


def test_users_differing_only_in_date_format_are_deduplicated(cleaned):
    users_df = cleaned(USERS, user(1), user(1, join_date="June 2019 15"))
    assert_same_rows(users_df.select("join_date"), [(MID_JUNE,)])


def test_users_require_valid_email_and_gb_country_code_is_normalised(cleaned):
    invalid_rows = [user(2, email_address="nobody"), user(3, email_address=None)]
    users_df = cleaned(
        USERS, user(1, country_code="GGB", phone_number=None), *invalid_rows
    )
    assert_same_rows(users_df.select("user_uuid", "country_code"), [(uid(1), "GB")])


def test_card_numbers_are_normalised_after_deduplication(cleaned):
    card_rows = [card(1, card_number=number) for number in ("?04000", "04000", "04000")]
    header = {name: name for name in CARDS.columns}
    assert_same_rows(
        cleaned(CARDS, *card_rows, header).select("card_number"), [("04000",)] * 2
    )


def test_drops_unknown_store_types_and_normalises_only_known_continents(cleaned):
    rows = [
        store(1, continent="eeEurope"),
        store(2, continent="eeAsia"),
        store(3, store_type="x"),
    ]
    assert_same_rows(
        cleaned(STORES, *rows).select("continent"), [("Europe",), ("eeAsia",)]
    )


def test_products_require_currency_unless_price_is_null(cleaned):
    products_df = cleaned(
        PRODUCTS,
        product(1, product_price="$1,299.00", removed="REMOVED"),
        product(2, product_price="NULL", removed=None),
        product(3, product_price="9.99"),
        {"product_code": "none"},
    )
    result_df = products_df.select("currency", "product_price", "still_available")
    assert_same_rows(result_df, [("$", 1299.0, False), ("£", None, True)])


def test_orders_drop_name_columns_and_duplicates_but_keep_repeat_purchases(cleaned):
    orders_df = cleaned(
        ORDERS, order(1), order(1), order(2, first_name="Robin"), {"level_0": 3}
    )
    assert orders_df.columns == list(ORDERS.columns)
    assert_same_rows(orders_df.select("level_0"), [(1,), (2,), (3,)])


def test_sale_times_keep_duplicates_and_null_placeholders(cleaned):
    rows = [sale(1), sale(1), sale(2, time_period="NULL"), sale(3, time_period=None)]
    periods_df = cleaned(SALE_TIMES, *rows).select("time_period")
    assert_same_rows(periods_df, [("Afternoon",), ("Afternoon",), ("NULL",)])


@pytest.mark.parametrize(
    ("correction", "table", "row", "column", "usual", "corrected"),
    [
        (
            "multiply_packs",
            PRODUCTS,
            product(1, weight="12 x 100g"),
            "weight",
            0.1,
            1.2,
        ),
        (
            "keep_unknown_weight",
            PRODUCTS,
            {"weight": "?"},
            "weight_class",
            "Truck_Required",
            None,
        ),
        ("keep_sign", STORES, store(1), "longitude", 0.12, -0.12),
        (
            "lenient_dates",
            PRODUCTS,
            {"date_added": "6/15/2019"},
            "date_added",
            None,
            MID_JUNE,
        ),
    ],
)
def test_corrections_are_opt_in(
    cleaned, correction, table, row, column, usual, corrected
):
    assert cleaned(table, row).first()[column] == usual
    assert cleaned(table, row, **{correction: True}).first()[column] == corrected


def test_unknown_columns_pass_through(spark):
    raw_df = raw_frame(spark, USERS.extract, [user(1)]).withColumn(
        "company", F.lit("Example Ltd")
    )
    assert clean(raw_df, USERS).columns == [*USERS.columns, "company"]


def test_tidy_is_idempotent(spark):
    rows = [("a", "NULL", 1), ("a", None, 1), ("nan", "None", None), ("", None, None)]
    result_df = tidy(spark.createDataFrame(rows, "`x.y` string, empty string, n int"))
    assert result_df.columns == ["x.y", "n"]
    assert_same_rows(result_df, [("a", 1), ("", None)])
    assert_same_rows(tidy(result_df), result_df)


def test_union_by_name_fills_missing_columns_with_null(spark):
    left_df = spark.createDataFrame([(1, "a")], "n int, x string")
    right_df = spark.createDataFrame([("b", 1)], "y string, n int")
    assert_same_rows(
        union_by_name([left_df, right_df, left_df]),
        [(1, "a", None)] * 2 + [(1, None, "b")],
    )
