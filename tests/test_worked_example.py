"""Check each job against hand-computed results on a small star schema with ties, nulls and half cents."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests import builders as make
from tests.builders import uid
from tests.comparison import assert_same_rows
from tillstar.jobs import all_jobs

JANUARY = datetime(2020, 1, 31, 23, 59, 50)
MARCH = datetime(2020, 3, 7)
NEW_YEAR = datetime(2021, 1, 1)
JANUARY_TO_MARCH_SECONDS = 35 * 86_400 + 10
CARD_1, CARD_2, CARD_3 = (make.card(number)["card_number"] for number in (1, 2, 3))

# Each order's sale, customer, card, store, product and quantity.
ORDERS = {
    1: (uid(1), uid(1), CARD_1, "ST-1", "P-1", 1),
    2: (uid(1), uid(1), CARD_1, "ST-1", "P-2", 2),
    3: (uid(2), uid(2), CARD_2, "ST-1", "P-1", 2),
    4: (uid(3), uid(2), CARD_2, "ST-1", "P-1", -1),
    5: (uid(3), uid(3), None, "ST-3", "P-2", 1),
    6: (uid(4), uid(1), CARD_1, "ST-2", "P-1", 6),
    7: (uid(4), uid(1), CARD_1, "ST-2", "P-3", 3),
    8: (uid(9), None, CARD_1, "ST-9", "P-1", None),
    9: (uid(1), uid(1), CARD_1, "ST-1", "P-1", 40_000),
    10: (uid(4), uid(9), CARD_1, "ST-9", "P-9", 4),
}


def tables() -> dict[str, list[dict]]:
    columns = "date_uuid user_uuid card_number store_code product_code product_quantity".split()
    kettle = make.product(1, product_price="£2.505")
    mower = make.product(2, product_price="€10", weight="50kg", category="garden")
    catalogue = make.product_file(
        kettle, mower | {"product_price": "€12", "weight": "1kg"}, make.product(4)
    )
    return {
        "raw_orders": [
            make.order(n, **dict(zip(columns, ORDERS[n]))) for n in [*ORDERS, 1]
        ],
        "raw_sale_times": [
            make.sale(number, str(timestamp))
            for number, timestamp in [
                (1, JANUARY),
                (3, MARCH),
                (2, JANUARY),
                (4, NEW_YEAR),
            ]
        ],
        "raw_users": [
            make.user(1, join_date="2020-01-15"),
            make.user(2, join_date="2020-01-31", country="Germany", country_code="DE"),
            make.user(3, join_date="2020-03-10", country=None, country_code=None),
            make.user(4, join_date="2020-01-01"),
            make.user(5, user_uuid="five"),
        ],
        "raw_cards": [
            *[make.card(1)] * 2,
            make.card(1, card_number=f"?{CARD_1}"),
            make.card(2, expiry_date="02/20", card_provider="Other"),
            *[make.card(3, card_provider=provider) for provider in ("One", "Two")],
            make.card(4, card_number=None),
            make.card(5, card_number="card_number", expiry_date="expiry_date"),
        ],
        "raw_stores": [
            make.store(1),
            make.store(2, store_type="Web Portal", staff_numbers="0"),
            make.store(3, store_type="Outlet", country_code=None, staff_numbers=None)
            | {"opening_date": "2020-03-08"},
        ],
        "raw_products": [
            kettle,
            mower,
            make.product(3, product_price=None, weight=None, date_added="2021-02-01"),
        ],
        "product_csv_files": [make.delivered(catalogue, day) for day in (2, 1)],
        "sale_time_files": [make.delivered("[")],
        "store_responses": [
            *[make.store_response(0, None, status) for status in (None, 429, 429)],
            make.store_response(0, make.store(1)),
            make.store_response(1, "{"),
        ],
    }


MATCHED = "matched"
EXPECTED = {
    "join_star": [
        (1, JANUARY, "Local", "GB", "kitchen", 2.505, "GB", "Testpay"),
        (2, JANUARY, "Local", "GB", "garden", 20.0, "GB", "Testpay"),
        (3, JANUARY, "Local", "GB", "kitchen", 5.01, "DE", "Other"),
        (4, MARCH, "Local", "GB", "kitchen", -2.505, "DE", "Other"),
        (5, MARCH, "Outlet", None, "garden", 10.0, None, None),
        (6, NEW_YEAR, "Web Portal", "GB", "kitchen", 15.03, "GB", "Testpay"),
        (7, NEW_YEAR, "Web Portal", "GB", "kitchen", None, "GB", "Testpay"),
    ],
    "sales_by_channel": [(5, 5, "Offline"), (2, 9, "Web")],
    "top_store_country": [("GB", 1)],
    "top_sales_year_months": [
        ("€", 20.0, 2020, 1),
        ("£", 15.03, 2021, 1),
        ("€", 10.0, 2020, 3),
        ("£", 7.52, 2020, 1),
        ("£", -2.51, 2020, 3),
    ],
    "revenue_summary": [
        ("€", 7, 2020, None, None, None, 2, 3, 30.0),
        ("£", 7, 2020, None, None, None, 3, 2, 5.01),
        ("£", 7, 2021, None, None, None, 2, 9, 15.03),
        ("€", 13, None, None, "GB", None, 1, 2, 20.0),
        ("€", 13, None, None, None, None, 1, 1, 10.0),
        ("£", 13, None, None, "GB", None, 5, 11, 20.04),
        ("€", 15, None, None, None, None, 2, 3, 30.0),
        ("£", 15, None, None, None, None, 5, 11, 20.04),
    ],
    "monthly_revenue_trend": [
        ("€", 2020, 1, 20.0, 20.0, None, None, True),
        ("€", 2020, 2, 0.0, 20.0, None, None, False),
        ("€", 2020, 3, 10.0, 30.0, None, None, False),
        ("£", 2020, 1, 7.52, 7.52, None, None, True),
        ("£", 2020, 2, 0.0, 7.52, None, None, False),
        ("£", 2020, 3, -2.51, 5.01, None, None, False),
        *[("£", 2020, month, 0.0, 5.01, None, None, False) for month in range(4, 13)],
        ("£", 2021, 1, 15.03, 15.03, 7.52, 15.03 / 7.52, True),
    ],
    "top_products_by_country": [
        ("GB", "£", 1, "P-1", 8, 20.04),
        ("GB", "€", 1, "P-2", 2, 20.0),
        (None, "€", 1, "P-2", 1, 10.0),
    ],
    "store_productivity": [
        ("ST-1", "£", "GB", "Local", 10, 5.01, 0.501, 0.25),
        ("ST-1", "€", "GB", "Local", 10, 20.0, 2.0, 1.0),
        ("ST-2", "£", "GB", "Web Portal", 0, 15.03, None, 0.75),
        ("ST-3", "€", None, "Outlet", None, 10.0, None, 1.0),
    ],
    "delivery_load_by_weight_class": [
        (2020, "Offline", "Light", 2, 3, 4.8, 0),
        (2020, "Offline", "Heavy", 2, 3, 150.0, 0),
        (2021, "Web", "Light", 1, 6, 9.6, 0),
        (2021, "Web", "Truck_Required", 1, 3, 0.0, 1),
    ],
    "cross_border_sales": [
        ("GB", "GB", "Offline", "£", 1, 1, 2.51),
        ("GB", "GB", "Offline", "€", 1, 1, 20.0),
        ("GB", "GB", "Web", "£", 2, 1, 15.03),
        ("DE", "GB", "Offline", "£", 2, 1, 2.51),
        (None, None, "Offline", "€", 1, 1, 10.0),
    ],
    "customer_value": [
        (uid(1), 2, 12, JANUARY, NEW_YEAR, 0, 17.54, 20.0, 0.0),
        (uid(2), 2, 1, JANUARY, MARCH, 300, 2.51, 0.0, 0.0),
        (uid(3), 1, 1, MARCH, MARCH, 300, 0.0, 10.0, 0.0),
        (uid(4), 0, 0, None, None, None, 0.0, 0.0, 0.0),
    ],
    "cohort_retention": [
        (date(2020, 1, 1), 0, 3, 2, 2 / 3),
        (date(2020, 1, 1), 2, 3, 1, 1 / 3),
        (date(2020, 1, 1), 12, 3, 1, 1 / 3),
        (date(2020, 3, 1), 0, 1, 1, 1.0),
    ],
    "sale_gap_by_store": [
        (
            "ST-1",
            3,
            JANUARY_TO_MARCH_SECONDS / 2,
            JANUARY_TO_MARCH_SECONDS / 2,
            JANUARY_TO_MARCH_SECONDS,
        ),
        ("ST-2", 1, None, None, None),
        ("ST-3", 1, None, None, None),
    ],
    "check_primary_keys": [
        ("dim_card_details", CARD_1, 2),
        ("dim_card_details", CARD_3, 2),
        ("dim_card_details", None, 1),
    ],
    "check_column_types": [
        ("dim_users", "user_uuid", "five", "uuid", 1),
        ("orders_table", "product_quantity", "40000", "smallint", 1),
    ],
    "profile_columns": [
        ("raw_cards", "card_number", "string", 8, 7, 5, CARD_1, 2),
        ("raw_orders", "card_number", "string", 11, 10, 2, CARD_1, 8),
        ("raw_orders", "col_1", "string", 11, 0, 0, None, 0),
    ],
    "infer_column_types": [
        ("raw_cards", "card_number", 1, 5, 0, 0, 0, 2, "integer"),
        ("raw_orders", "card_number", 1, 10, 0, 0, 0, 0, "integer"),
        ("raw_orders", "col_1", 11, 0, 0, 0, 0, 0, "empty"),
    ],
    "explain_row_loss": [
        ("dim_card_details", 8, 1, 1, 0, 1, 1, 2, 2),
        ("dim_date_times", 4, 0, 0, 0, 0, 0, 0, 4),
        ("dim_products", 3, 0, 0, 0, 0, 0, 0, 3),
        ("dim_store_details", 3, 0, 0, 0, 0, 0, 0, 3),
        ("dim_users", 5, 0, 0, 1, 0, 0, 0, 4),
        ("orders_table", 11, 1, 0, 1, 0, 0, 0, 9),
    ],
    "reconcile_orders": [
        (MATCHED, MATCHED, MATCHED, MATCHED, MATCHED, 6, 13),
        (MATCHED, MATCHED, "absent", MATCHED, MATCHED, 1, 1),
        ("orphan", "absent", MATCHED, "orphan", MATCHED, 1, 0),
        (MATCHED, "orphan", MATCHED, "orphan", "orphan", 1, 4),
    ],
    "check_sale_chronology": [
        (4, "card_expired", date(2020, 3, 7), date(2020, 2, 29)),
        (5, "before_join", date(2020, 3, 7), date(2020, 3, 10)),
        (5, "before_opening", date(2020, 3, 7), date(2020, 3, 8)),
        (7, "before_listing", date(2021, 1, 1), date(2021, 2, 1)),
    ],
    "sale_arrival_lateness": [
        (2020, 1, 2, 1, 1, 1, JANUARY_TO_MARCH_SECONDS),
        (2020, 3, 1, 0, 0, 0, 0),
        (2021, 1, 1, 0, 0, 0, 0),
    ],
    "diff_product_extracts": [
        ("P-2", "changed", "product_price,weight,weight_class", 10.0, 12.0),
        ("P-3", "removed", None, None, None),
        ("P-4", "added", None, None, 2.5),
    ],
    "audit_delivered_files": [
        ("product_csv_files", 0, 3, 1),
        ("product_csv_files", 1, 3, None),
        ("sale_time_files", 0, 0, None),
    ],
    "store_service_reliability": [
        ("bad_body", 1, 1),
        ("no_answer", 1, 1),
        ("status_429", 2, 1),
        ("usable", 1, 1),
    ],
    "explain_key_conflicts": [("dim_card_details", "card_provider", 1, 1, 1)],
    "stream_orphan_watch": [
        ("dim_date_times", uid(9), 1, 8, 8),
        ("dim_products", "P-9", 1, 10, 10),
        ("dim_store_details", "ST-9", 2, 8, 10),
        ("dim_users", uid(9), 1, 10, 10),
    ],
    "stream_store_type_totals": [
        ("GB", "Local", "Offline", 4, 4, 4 / 7),
        ("GB", "Web Portal", "Web", 2, 9, 2 / 7),
        (None, "Outlet", "Offline", 1, 1, 1 / 7),
    ],
    "predict_repeat_purchase": [
        (uid(1), 2, 1095, False),
        (uid(2), 2, 1395, False),
        (uid(3), 1, 1395, False),
    ],
}

# For long or wide results, only these rows and columns are compared.
ROW_FILTERS = {
    "revenue_summary": "total_level IN (7, 13, 15)",
    "profile_columns": "column_name IN ('card_number', 'col_1')",
    "infer_column_types": "column_name IN ('card_number', 'col_1')",
    "explain_key_conflicts": "disputed_keys > 0",
}
SELECTED_COLUMNS = {
    "join_star": "level_0 date_timestamp store_type store_country category order_value "
    "user_country card_provider",
    "audit_delivered_files": "table_name file_id n_records copy_of",
    "predict_repeat_purchase": "user_uuid prior_sales days_since_last bought_again",
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    folder = make.write_extracts(tmp_path_factory.mktemp("worked"), **tables())

    def run_job(name: str) -> list:
        result_df = all_jobs()[name](spark.newSession(), folder).filter(
            ROW_FILTERS.get(name, "true")
        )
        return result_df.select(SELECTED_COLUMNS.get(name, "*").split()).collect()

    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    is_ordered = name == "top_sales_year_months"
    assert_same_rows(results[name].result(), EXPECTED[name], ordered=is_ordered)
