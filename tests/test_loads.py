"""Tests for table loads: published output, rejected rows and warehouse state after a failure."""

import logging
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import builders as make
from tests.builders import valid_tables, uid
from tests.comparison import as_dict, assert_same_rows
from tillstar.operators.cleaning import Corrections
from tillstar.plans.audit import row_loss_columns
from tillstar.plans.gate import VERDICT_TABLE, gate_star_publish
from tillstar.plans.loads import (
    LoadOptions,
    StrictLoadError,
    load_orders,
    load_table,
    load_users,
)
from tillstar.plans.refresh import Request, refresh
from tillstar.quality.conversions import find_bad_dates, find_non_integers
from tillstar.quality.profiling import profile_numbers
from tillstar.schema import CARDS, ORDERS, PRODUCTS, STAR_TABLES, STORES, USERS
from tillstar.sources.catalogue import get_initial_sources, get_snapshot_sources
from tillstar.sources.checks import SourceCheckError
from tillstar.sources.extracts import read_table


class UnreachableSource:
    def extract(self, warehouse):
        raise ConnectionError("The source is down.")


@pytest.fixture
def sources(spark, extracts):
    """Return a factory for valid star schema sources, with optional raw table overrides."""
    return lambda **overrides: get_initial_sources(
        spark, extracts(**valid_tables() | overrides)
    )


def test_rejected_rows_are_stored_with_reason(spark, extracts, warehouse):
    rows = [
        *(make.user(1, user_uuid=key) for key in (uid(1), uid(1).upper())),
        *(make.user(number, user_uuid=uid(2)) for number in (2, 3, 4)),
        make.user(5, user_uuid=None),
        make.user(6, user_uuid="6"),
        make.user(7, user_uuid=uid(1), first_name="x" * 256),
    ]
    loaded_df = load_users(spark, extracts(raw_users=rows), warehouse=warehouse)
    assert_same_rows(loaded_df.select("user_uuid"), [(uid(1),)])
    assert as_dict(warehouse.read(USERS.rejects_name), "last_name", "reason") == {
        **dict.fromkeys(["Example2", "Example3", "Example4"], "shared_key"),
        "Example5": "null_key",
        "Example6": "misfit_uuid:user_uuid",
        "Example7": "misfit_length:first_name",
    }


def test_load_records_metrics_and_warns_on_high_row_loss(
    spark, extracts, warehouse, caplog
):
    rows = [make.order(1)] * 2 + [
        make.order(2, product_quantity=2**20, store_code="ST-100")
    ]
    load_orders(spark, extracts(raw_orders=rows), warehouse=warehouse)
    widths = {"store_code": 6, "card_number": 16, "product_code": 3}
    metadata = warehouse.notes()[ORDERS.name]
    assert metadata.pop("set_aside") == {ORDERS.rejects_name: 1}
    version = warehouse.tables()[ORDERS.name].version
    assert metadata.pop("hot_keys") == {"version": version, "tasks": 8, "hot": []}
    assert metadata == {"rows_in": 3, "rows_cleaned": 2, "widths": widths}
    assert warehouse.read(ORDERS.rejects_name).first().product_quantity == 2**20
    warnings = [
        message
        for _, level, message in caplog.record_tuples
        if level == logging.WARNING
    ]
    assert warnings == [
        "orders_table set aside 1 in orders_table_rejected.",
        "orders_table: cleaning kept 2 of 3 rows, a loss of 33.3%.",
    ]


def test_row_loss_severity_uses_unrounded_percentage(spark):
    row_counts = [(100, 100), (100, 90), (100_000, 89_999), (2000, 1999), (0, 0)]
    df = spark.createDataFrame(row_counts, "before bigint, after bigint")
    expected = [
        (0.0, "none"),
        (10.0, "info"),
        (10.0, "warning"),
        (0.1, "info"),
        (None, "none"),
    ]
    assert_same_rows(
        df.select(*row_loss_columns(F.col("before"), F.col("after"))), expected
    )


def test_refresh_is_atomic_when_one_table_fails(sources, warehouse):
    commands = ["process_stores", "process_cards"]
    refresh(commands, sources(), warehouse)
    tables_before = warehouse.tables()
    with pytest.raises(ConnectionError):
        refresh(
            commands, {**sources(raw_stores=[]), CARDS: UnreachableSource()}, warehouse
        )
    assert warehouse.tables() == tables_before
    assert warehouse.read(STORES.name).count() == 2


def test_refresh_replaces_only_requested_tables_and_reports_new_orphans(
    sources, warehouse
):
    refresh(["process_orders", "process_stores", "process_cards"], sources(), warehouse)
    orders_before = warehouse.tables()[ORDERS.name]
    audit_df = refresh(
        ["process_stores"], sources(raw_stores=[make.store(2)]), warehouse
    )
    assert warehouse.tables()[ORDERS.name] == orders_before
    orphan_counts = as_dict(audit_df, "table_name", "orphan_rows")
    assert orphan_counts == {STORES.name: 3, CARDS.name: 0, ORDERS.name: None}


def test_request_defaults_to_all_tables():
    assert Request.parse([]) == Request(
        STAR_TABLES, checks=False, extensive=False, keep_raw=False
    )
    raw_request = Request.parse(["write_raw"])
    assert raw_request == Request(
        STAR_TABLES, checks=True, extensive=False, keep_raw=True
    )


def test_rejected_and_noop_runs_write_nothing(sources, warehouse):
    with pytest.raises(ValueError, match="process_everything"):
        refresh(["process_users", "process_everything"], sources(), warehouse)
    with pytest.raises(SourceCheckError, match="products"):
        refresh(["checks_extensive"], sources(raw_products=[]), warehouse)
    assert (
        refresh(["checks", "do_nothing"], sources(raw_products=[]), warehouse) is None
    )
    assert not Path(warehouse.root.uri).exists()


def test_raw_snapshot_can_be_reprocessed_with_corrections(spark, extracts, warehouse):
    input_dir = extracts(**valid_tables())
    refresh(
        ["write_raw", "process_stores"],
        get_initial_sources(spark, input_dir),
        warehouse,
    )
    assert_same_rows(
        warehouse.read(STORES.raw_name), read_table(spark, input_dir, STORES.extract)
    )
    corrections = Corrections(keep_sign=True)
    refresh(
        ["process_stores"],
        get_snapshot_sources(warehouse),
        warehouse,
        corrections=corrections,
    )
    assert warehouse.read(STORES.name).first().longitude == -0.12


def test_resumed_load_skips_completed_sources(sources, warehouse):
    commands = ["process_stores", "process_products"]
    valid_sources = sources()
    with pytest.raises(ConnectionError):
        refresh(
            commands,
            {**valid_sources, PRODUCTS: UnreachableSource()},
            warehouse,
            load_id="monday",
        )
    assert warehouse.tables() == {}

    audit_df = refresh(
        commands,
        {**valid_sources, STORES: UnreachableSource()},
        warehouse,
        load_id="monday",
    )
    assert as_dict(audit_df, "table_name", "rows_published") == {
        STORES.name: 2,
        PRODUCTS.name: 2,
    }
    refresh(
        commands,
        dict.fromkeys(STAR_TABLES, UnreachableSource()),
        warehouse,
        load_id="monday",
    )
    assert warehouse.release_number() == 1


def test_quality_gate_publishes_only_when_all_checks_pass(spark, extracts, warehouse):
    checks_df = gate_star_publish(
        spark, extracts(**valid_tables()), warehouse=warehouse
    )
    assert checks_df.filter("passed AND published").count() == 6
    assert warehouse.read(ORDERS.name).count() == 3
    tables_before = warehouse.tables()

    invalid_tables = valid_tables() | {"raw_orders": [make.order(1, store_code="ST-9")]}
    gate_star_publish(spark, extracts(**invalid_tables), warehouse=warehouse)
    failed_df = warehouse.read(VERDICT_TABLE).filter("published OR NOT passed")
    assert as_dict(failed_df, "table_name", "orphan_rows") == {STORES.name: 1}
    assert all(
        warehouse.tables()[table.name] == tables_before[table.name]
        for table in STAR_TABLES
    )


@pytest.mark.parametrize(
    ("table", "delivery", "counted"),
    [
        (
            CARDS,
            {"card_pdf_files": [make.delivered(b"")] * 2},
            "2 in card_pdf_files_problems",
        ),
        (
            STORES,
            {"store_responses": [make.store_response(0, None, 404)]},
            "1 in [a-z_]*unanswered",
        ),
        (
            ORDERS,
            {"raw_orders": [make.order(1, product_quantity=40_000)]},
            "1 in orders_table_rej",
        ),
    ],
    ids=["unreadable", "unanswered", "misfit"],
)
def test_quarantined_records_fail_strict_load_and_warn_otherwise(
    spark, extracts, warehouse, caplog, table, delivery, counted
):
    input_dir = extracts(**delivery)
    previous_df = warehouse.replace(table.name, spark.range(1))
    with pytest.raises(StrictLoadError, match=counted):
        load_table(spark, input_dir, table, warehouse, LoadOptions(strict=True))
    assert_same_rows(warehouse.read(table.name), previous_df)
    assert load_table(spark, input_dir, table, warehouse).isEmpty()
    assert re.search(f"WARNING.*{counted}", caplog.text)


def test_undeclared_columns_are_loaded_and_checked_on_request(
    spark, tmp_path, warehouse
):
    extra_columns = {
        "renewed": F.lit("2020-02-30"),
        "pin_tries": F.lit("3.5"),
        "fee": F.lit(2.0),
    }
    cards_df = make.raw_frame(spark, CARDS.extract, [make.card(1)]).withColumns(
        extra_columns
    )
    cards_df.write.parquet(str(tmp_path / "raw_cards.parquet"))
    refresh(
        ["process_cards"],
        get_initial_sources(spark, str(tmp_path), all_columns=True),
        warehouse,
    )
    assert warehouse.read(CARDS.name).columns == [*CARDS.columns, *extra_columns]

    def get_first_result(check, column: str):
        return check(spark, str(tmp_path), columns={"raw_cards": [column]}).first()

    assert get_first_result(find_bad_dates, "renewed").raw_value == "2020-02-30"
    assert get_first_result(find_non_integers, "pin_tries").raw_value == "3.5"
    assert get_first_result(profile_numbers, "fee")[:3] == ("fee", 1, 2.0)
