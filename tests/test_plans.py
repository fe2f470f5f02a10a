"""Tests for the query plan properties that jobs need in order to scale."""

import contextlib
import io
import re

import pytest

from tillstar.jobs import all_jobs
from tillstar.operators import skew
from tillstar.plans.loads import load_orders
from tillstar.plans.star import StoredStar
from tillstar.schema import ORDERS
from tillstar.session import temporary_settings
from tillstar.storage.buckets import bucketed_keys

MAIN_REPORTS = ["top_sales_months", "country_sales_by_store_type", "gap_to_next_sale"]
CLEANING_JOBS = [name for name in all_jobs() if name.startswith("clean_")]


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture
def plan_of(shuffling_spark, sample_extracts):
    return lambda name: get_query_plan(
        all_jobs()[name](shuffling_spark, sample_extracts)
    )


def shuffled_columns(plan: str) -> list[str]:
    return re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)


@pytest.mark.parametrize("name", CLEANING_JOBS + MAIN_REPORTS)
def test_plan_has_no_python_udfs_or_non_equi_joins(plan_of, name):
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan_of(name))


def test_reports_prune_unused_columns(plan_of):
    assert not re.search(
        "card_number|first_name|store_code", plan_of("top_sales_months")
    )


def test_order_deduplication_shares_shuffle_with_sale_time_join(plan_of):
    shuffles = shuffled_columns(plan_of("top_sales_months"))
    assert len([columns for columns in shuffles if "date_uuid" in columns]) == 2


@pytest.mark.parametrize("name", MAIN_REPORTS)
def test_large_tables_are_not_broadcast(plan_of, name):
    broadcast_columns = re.findall(
        r"\) BroadcastExchange\nInput \[\d+\]: \[(\w+)", plan_of(name)
    )
    assert set(broadcast_columns) <= {"hot_key", "range_id"}


def test_top_n_report_avoids_global_sort(plan_of):
    plan = plan_of("top_store_localities")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_dimension_joins_share_one_skew_probe_of_orders(plan_of, monkeypatch):
    calls, original_probe = [], skew.probe
    monkeypatch.setattr(
        skew, "probe", lambda *args: calls.append(args) or original_probe(*args)
    )
    plan_of("reconcile_orders")
    assert len(calls) == 1


def test_stored_hot_keys_are_recomputed_only_when_orders_or_settings_change(
    spark, awkward_extracts, warehouse, monkeypatch
):
    load_orders(spark, awkward_extracts, warehouse=warehouse)
    calls, original_probe = [], skew.probe
    monkeypatch.setattr(
        skew, "probe", lambda *args: calls.append(args) or original_probe(*args)
    )

    def get_hot_store_codes(**kwargs):
        hot_keys = (
            StoredStar(warehouse, **kwargs)
            .order_keys.hot_keys("store_code")
            .to_pylist()
        )
        return {row["hot_key"] for row in hot_keys if row["slices"] > 1}

    assert get_hot_store_codes() == {"ST-1"} and not calls
    assert get_hot_store_codes(orders=warehouse.read(ORDERS.name)) == {"ST-1"}
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        get_hot_store_codes()
    warehouse.compact(ORDERS.name)
    get_hot_store_codes()
    assert len(calls) == 3


def test_foreign_key_check_deduplicates_only_orphan_orders(spark, sample_extracts):
    tree = get_query_plan(
        all_jobs()["check_foreign_keys"](spark, sample_extracts)
    ).split("\n\n")[0]
    operators = "".join(re.findall(r"LeftSemi|(?<= )Exchange|Scan", tree))
    assert operators == "ExchangeExchangeLeftSemiScanScan" * 5


def test_backfill_scans_merged_table_once(plan_of):
    assert (
        len(re.findall(r"Location: .*/dim_date_times-", plan_of("backfill_sale_times")))
        == 1
    )


def test_bucketed_keys_are_written_once_and_never_shuffled(shuffling_spark, warehouse):
    for keys_df in (shuffling_spark.range(100), shuffling_spark.range(0)):
        with bucketed_keys(keys_df, warehouse.root / "keys") as bucketed_df:
            unmatched_df = shuffling_spark.range(98, 102).join(
                bucketed_df, "id", "left_anti"
            )
            assert len(shuffled_columns(get_query_plan(unmatched_df))) == 1
            assert sorted(row.id for row in unmatched_df.collect()) == [100, 101]
