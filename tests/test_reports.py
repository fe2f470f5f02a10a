"""Tests for reports against hand-computed results, and for estimates against exact values."""

from collections import defaultdict

import pytest

from tests import builders as make
from tests.builders import valid_tables, uid
from tests.comparison import as_dict, assert_same_rows, run_duckdb_query
from tillstar.plans.loads import load_star
from tillstar.quality.profiling import approx_column_cardinality, approx_hot_keys
from tillstar.quality.remedies import suggest_key_repairs
from tillstar.reports import customers, estimates, pace, revenue, stores
from tillstar.sql import statement

parametrize_extracts = pytest.mark.parametrize(
    "name", ["sample_extracts", "awkward_extracts"]
)


def test_web_store_is_included_in_staff_count_but_not_store_count(spark, extracts):
    web_store = make.store(2, store_type="Web Portal", staff_numbers="300")
    folder = extracts(raw_stores=[make.store(1), web_store])
    assert_same_rows(stores.stores_by_country(spark, folder), [("GB", 1)])
    assert_same_rows(stores.staff_by_country(spark, folder), [(310, "GB")])


def test_store_type_share_uses_order_count_not_revenue(spark, extracts):
    orders = [
        make.order(1),
        make.order(2),
        make.order(3, store_code="ST-2", product_quantity=99),
    ]
    store_rows = [make.store(1), make.store(2, store_type="Outlet")]
    shares_df = stores.store_type_share(
        spark, extracts(raw_orders=orders, raw_stores=store_rows)
    )
    assert_same_rows(
        shares_df, [("Local", 2, 66.67), ("Outlet", 1, 33.33)], ordered=True
    )


def test_gap_across_year_boundary_is_assigned_to_earlier_year(spark, extracts):
    times = ["2020-12-31 22:00:00", "2020-12-31 23:00:00", "2021-01-01 02:00:00"]
    folder = extracts(
        raw_sale_times=[make.sale(number, ts) for number, ts in enumerate(times)]
    )
    expected = [(2021, None), (2020, 7200.0)]
    assert_same_rows(pace.sale_gap_by_year(spark, folder), expected, ordered=True)


def test_gaps_use_wall_clock_time_across_dst_transition(spark, extracts):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Europe/London")
    times = ["2021-03-28 00:30:00", "2021-03-28 01:30:00", "2021-03-28 02:30:00"]
    folder = extracts(
        raw_sale_times=[make.sale(number, ts) for number, ts in enumerate(times)]
    )
    gaps = as_dict(pace.gap_to_next_sale(session, folder), "date_uuid", "gap_seconds")
    assert gaps == {uid(0): 3600, uid(1): 3600, uid(2): None}


def test_country_sales_exclude_orders_without_sale_time(spark, extracts):
    orders = [make.order(1, product_quantity=3), make.order(2, date_uuid=uid(9))]
    folder = extracts(**valid_tables() | {"raw_orders": orders})
    totals_df = revenue.country_sales_by_store_type(spark, folder, country_code="GB")
    assert_same_rows(totals_df, [("£", 7.5, "Local", "GB")])


def test_key_repair_is_suggested_only_for_unambiguous_match(spark, extracts):
    folder = extracts(
        raw_stores=[make.store(1)],
        raw_products=[make.product(1), make.product(2, product_code="p-1")],
        raw_orders=[
            make.order(n, store_code=" st-1?", product_code="P-1 ") for n in (1, 2, 2)
        ],
    )
    expected = [("dim_store_details", " st-1?", "ST-1", 2)]
    assert_same_rows(suggest_key_repairs(spark, folder), expected)


def test_warehouse_reports_match_reports_on_extracts(
    spark, awkward_extracts, warehouse
):
    load_star(spark, awkward_extracts, warehouse=warehouse)
    for report in (
        revenue.top_sales_months,
        stores.sales_by_channel,
        customers.cohort_retention,
    ):
        _, expected = run_duckdb_query(awkward_extracts, statement(report.__name__))
        assert_same_rows(report(spark, warehouse.root.uri), expected)


def assert_counts_are_close(approx_df, exact: list[tuple]) -> None:
    """Assert that rows of (label, label, count, distinct count) match.

    Only the distinct count may differ, by up to 5% or 2, whichever is larger.
    """
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2)) for row in sorted(exact)
    ]
    assert sorted(map(tuple, approx_df.collect())) == expected


@parametrize_extracts
def test_approx_cardinalities_are_within_tolerance(spark, request, name):
    folder = request.getfixturevalue(name)
    _, profiles = run_duckdb_query(folder, statement("profile_columns"))
    exact = [
        (table, column, n, distinct)
        for table, column, _, _, n, distinct, *_ in profiles
    ]
    assert_counts_are_close(approx_column_cardinality(spark, folder), exact)


@parametrize_extracts
def test_approx_active_customers_are_within_tolerance_in_every_period(
    spark, request, name
):
    folder = request.getfixturevalue(name)
    _, exact = run_duckdb_query(folder, statement("exact_active_customers"))
    assert_counts_are_close(estimates.approx_active_customers(spark, folder), exact)


@parametrize_extracts
def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, name
):
    folder = request.getfixturevalue(name)
    groups = defaultdict(list)
    for store_type, currency, value in run_duckdb_query(
        folder, statement("order_values")
    )[1]:
        groups[store_type, currency].append(value)

    for row in estimates.approx_order_value_quantiles(spark, folder).collect():
        values = groups.pop((row.store_type, row.currency))
        assert row.n_orders == len(values)
        for column, quantile in estimates.ORDER_VALUE_QUANTILES.items():
            assert row[column] in values
            assert sum(value < row[column] for value in values) <= (
                quantile + 0.005
            ) * len(values)
            assert sum(value <= row[column] for value in values) >= (
                quantile - 0.005
            ) * len(values)
    assert not groups


@parametrize_extracts
def test_approx_hot_keys_include_all_frequent_keys_and_no_rare_keys(
    spark, request, name
):
    folder = request.getfixturevalue(name)
    hot_keys = {tuple(row[:2]): row for row in approx_hot_keys(spark, folder).collect()}
    for column, value, count, total in run_duckdb_query(
        folder, statement("key_frequencies")
    )[1]:
        row = hot_keys.pop((column, value), None)
        if row is None:
            assert count < 0.01 * total
        else:
            assert count >= 0.005 * total and row.total_rows == total
            assert row.approx_rows == pytest.approx(count, abs=0.002 * total)
    assert not hot_keys


def test_revenue_includes_prices_that_overflow_decimal(spark, extracts):
    products = [make.product(1, product_price="£3" + "0" * 24), make.product(2)]
    folder = extracts(**valid_tables() | {"raw_products": products})
    assert_same_rows(revenue.top_sales_months(spark, folder), [("£", 6e24, 3)])
    assert revenue.monthly_revenue_trend(spark, folder).first().year_to_date == 6e24
