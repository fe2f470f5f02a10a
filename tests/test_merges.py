"""Tests for incremental merges: out-of-order batches, idempotency and interrupted runs."""

import random
import uuid
from datetime import datetime

import pytest

from tests import builders as make
from tests.builders import valid_tables, uid
from tests.comparison import as_dict, assert_same_rows
from tillstar.plans.merges import (
    backfill_sale_times,
    stage_sale_time_merge,
    store_history,
    upsert_products,
)
from tillstar.plans.restatement import restate_monthly_revenue
from tillstar.plans.star import ensure_published
from tillstar.schema import SALE_TIMES
from tillstar.sources.catalogue import get_latest_sources


def make_price_update(price: str, day: int) -> dict:
    return make.delivered(
        make.product_file(make.product(1, product_price=price)), day, file_id=day
    )


@pytest.fixture
def late_delivery(extracts):
    """Build a late batch that moves sale 2 to 2021, adds sale 3 and raises product 1's price."""
    sales_json = make.sale_document(
        make.sale(1), make.sale(2, "2021-01-01 00:00:00"), make.sale(3)
    )
    files = {
        "sale_time_files": [make.delivered(sales_json)],
        "product_csv_files": [make_price_update("£4", 1)],
    }
    return extracts(**valid_tables(), **files)


def test_upsert_does_not_overwrite_newer_data_with_older_file(
    spark, extracts, warehouse
):
    for file in (make_price_update("£9", day=5), make_price_update("£7", day=2)):
        input_dir = extracts(**valid_tables(), product_csv_files=[file])
        merged_df = upsert_products(spark, input_dir, warehouse=warehouse)
        prices_df = merged_df.select("product_code", "product_price", "source_file_id")
        assert_same_rows(prices_df, [("P-1", 9.0, 5), ("P-2", 2.5, None)])


def test_backfill_is_idempotent(spark, late_delivery, warehouse):
    first_run_df = backfill_sale_times(spark, late_delivery, warehouse=warehouse)
    expected_actions = {uid(1): "kept", uid(2): "updated", uid(3): "inserted"}
    assert as_dict(first_run_df, "date_uuid", "merge_action") == expected_actions
    second_run_df = backfill_sale_times(spark, late_delivery, warehouse=warehouse)
    assert as_dict(second_run_df, "date_uuid", "merge_action") == dict.fromkeys(
        expected_actions, "kept"
    )
    assert_same_rows(
        second_run_df.select(*SALE_TIMES.columns),
        first_run_df.select(*SALE_TIMES.columns),
    )


def test_unpublished_merge_leaves_table_unchanged(spark, late_delivery, warehouse):
    ensure_published(warehouse, late_delivery, [SALE_TIMES])
    rows_before = warehouse.read(SALE_TIMES.name).collect()
    stage_sale_time_merge(
        get_latest_sources(spark, late_delivery)[SALE_TIMES], warehouse
    )
    assert_same_rows(warehouse.read(SALE_TIMES.name), rows_before)


def test_revenue_restatement_is_idempotent(spark, late_delivery, warehouse):
    first_run_df = restate_monthly_revenue(spark, late_delivery, warehouse=warehouse)
    assert_same_rows(
        first_run_df, [(2020, 3, "£", 3, 2, 7.5, 6.5), (2021, 1, "£", 0, 1, 0.0, 4.0)]
    )
    second_run_df = restate_monthly_revenue(spark, late_delivery, warehouse=warehouse)
    assert_same_rows(
        second_run_df, [(2020, 3, "£", 2, 2, 6.5, 6.5), (2021, 1, "£", 1, 1, 4.0, 4.0)]
    )


def test_scd2_history_tracks_store_closure_and_reopening(spark, extracts, warehouse):
    def merge_snapshot(day: int, *stores: dict):
        responses = [
            make.store_response(number, record, day=day)
            for number, record in enumerate(stores)
        ]
        input_dir = extracts(**valid_tables(), store_responses=responses)
        history_df = store_history(spark, input_dir, warehouse=warehouse)
        return history_df.select(
            "store_code", "store_version", "valid_from", "valid_to"
        )

    jan_3 = datetime(2025, 1, 3)
    jan_9 = datetime(2025, 1, 9)
    relocated_store = make.store(1, locality="Newtown")
    versions = [
        ("ST-1", 1, None, jan_3),
        ("ST-1", 2, jan_3, None),
        ("ST-2", 1, None, jan_3),
    ]
    assert_same_rows(merge_snapshot(3, relocated_store), versions)
    assert_same_rows(merge_snapshot(3, relocated_store), versions)
    reopened_df = merge_snapshot(
        9, relocated_store | {"address": "Elsewhere"}, make.store(2)
    )
    assert_same_rows(reopened_df, [*versions, ("ST-2", 2, jan_9, None)])


def test_backfill_with_random_keys_writes_table_once(spark, extracts, warehouse):
    rng = random.Random(0)
    keys = [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(500)]
    late_sales = [
        make.sale(0, "2021-01-01 00:00:00", date_uuid=key) for key in keys[::50]
    ]
    input_dir = extracts(
        raw_sale_times=[make.sale(0, date_uuid=key) for key in keys[1:]],
        sale_time_files=[make.delivered(make.sale_document(*late_sales))],
    )
    by_action = backfill_sale_times(spark, input_dir, warehouse=warehouse).groupBy(
        "merge_action"
    )
    assert_same_rows(
        by_action.count(), [("inserted", 1), ("updated", 9), ("kept", 490)]
    )
    table_paths, change_paths = (
        warehouse.tables()[SALE_TIMES.name + suffix].paths
        for suffix in ("", "_changes")
    )
    assert len(table_paths) == 2 and set(change_paths) < set(table_paths)
