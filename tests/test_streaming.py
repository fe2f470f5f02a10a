"""Tests for streaming jobs with restarts, replayed batches and out-of-order data."""

import os
import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests import builders as make
from tests.builders import valid_tables, uid
from tests.comparison import as_dict, assert_same_rows
from tillstar.plans.star import StoredStar, ensure_published
from tillstar.schema import CARDS, ORDERS, PRODUCTS
from tillstar.sources.card_pdfs import CARD_PDFS
from tillstar.storage import scratch
from tillstar.storage.warehouse import Warehouse, get_pending_table_name
from tillstar.streaming.arrivals import read_table_stream
from tillstar.streaming.cards import start_card_merge
from tillstar.streaming.orders import start_order_load
from tillstar.streaming.pace import DAILY_PACE, start_daily_sale_pace
from tillstar.streaming.revenue import live_monthly_revenue, start_monthly_revenue
from tillstar.streaming.sink import StreamSettings


class FailsBeforePublish(Warehouse):
    def publish(self, tables, notes=None):
        raise InterruptedError("The job is stopped.")


class FailsAfterPublish(Warehouse):
    def publish(self, tables, notes=None):
        super().publish(tables, notes)
        raise InterruptedError("The job is stopped.")


@pytest.fixture
def feed(spark, tmp_path):
    """Return a function that writes input rows by table name and runs a stream to completion.

    Each file is backdated to a month before the previous one to simulate late arrival.
    """

    def run_stream(start_query, warehouse, **tables):
        for name, rows in tables.items():
            index = len(list(tmp_path.glob(f"{name}/*")))
            path = tmp_path / name / f"{index}.parquet"
            mtime = time.time() - index * 30 * 86_400
            make.write_table(path, name, rows)
            os.utime(path, (mtime, mtime))
        streams = [
            read_table_stream(spark, str(tmp_path / name), name) for name in tables
        ]
        start_query(
            *streams, warehouse, StreamSettings(state_partitions=2)
        ).awaitTermination()

    return run_stream


@pytest.mark.parametrize("stopping", [FailsBeforePublish, FailsAfterPublish])
def test_orders_are_written_exactly_once_after_restart(
    spark, extracts, warehouse, feed, stopping
):
    ensure_published(warehouse, extracts(**valid_tables()), [PRODUCTS])
    first_batch = [make.order(1), make.order(1), make.order(2, user_uuid="2")]
    with pytest.raises(StreamingQueryException, match="stopped"):
        feed(
            start_order_load,
            stopping(spark, warehouse.root.uri),
            raw_orders=first_batch,
        )
    feed(
        start_order_load,
        warehouse,
        raw_orders=[*first_batch, make.order(3, product_code="P-9")],
    )
    assert as_dict(warehouse.read(ORDERS.name), "level_0", "order_value") == {
        1: 2.5,
        3: None,
    }
    rejected = as_dict(warehouse.read(ORDERS.rejects_name), "level_0", "reason")
    assert rejected == {2: "misfit_uuid:user_uuid"}


def test_stream_does_not_duplicate_previously_loaded_orders(extracts, warehouse, feed):
    ensure_published(warehouse, extracts(**valid_tables()), [PRODUCTS, ORDERS])
    feed(start_order_load, warehouse, raw_orders=[make.order(3), make.order(4)])
    feed(
        start_order_load,
        warehouse,
        raw_orders=[make.order(1), make.order(4), make.order(5)],
    )
    assert_same_rows(
        warehouse.read(ORDERS.name).select("level_0"), [(n,) for n in range(1, 6)]
    )


def test_revenue_waits_for_sale_time_and_is_restated_for_lower_row_index(
    extracts, warehouse, feed
):
    ensure_published(warehouse, extracts(**valid_tables()), [PRODUCTS])

    def run_batch(orders: list, sale_times: list):
        feed(
            start_monthly_revenue,
            warehouse,
            raw_orders=orders,
            raw_sale_times=sale_times,
        )
        return live_monthly_revenue(warehouse)

    assert run_batch([make.order(1)], []).isEmpty()
    assert_same_rows(
        run_batch([], [make.sale(1, row_index=8)]), [(2020, 3, "£", 1, 2.5)]
    )
    conflicting_times = [
        make.sale(1, f"{2015 + n}-01-01 00:00:00", row_index=n) for n in (7, 9)
    ]
    assert_same_rows(
        run_batch([make.order(1), make.order(2)], conflicting_times),
        [(2022, 1, "£", 2, 5.0)],
    )


def test_late_sales_update_stored_daily_pace(warehouse, feed):
    on_time = [make.sale(1), make.sale(2, "2024-01-01 00:00:00")]
    late = [make.sale(1, date_uuid=uid(1).upper()), make.sale(3, "2020-03-07 11:59:00")]
    feed(start_daily_sale_pace, warehouse, raw_sale_times=on_time)
    feed(start_daily_sale_pace, warehouse, raw_sale_times=late)
    gaps = as_dict(warehouse.read(DAILY_PACE), "sale_date", "mean_gap_seconds")
    assert gaps == {date(2020, 3, 7): 60, date(2024, 1, 1): None}


def test_out_of_order_card_file_only_inserts_new_cards(extracts, warehouse, feed):
    def make_card_file(day: int, *card_numbers: int) -> dict:
        page = make.card_page([make.card(number) for number in card_numbers])
        return make.delivered(make.pdf(page), day, file_id=day)

    ensure_published(warehouse, extracts(**valid_tables()), [CARDS])
    feed(
        start_card_merge,
        warehouse,
        card_pdf_files=[make_card_file(9, 1), make.delivered(b"")],
    )
    feed(start_card_merge, warehouse, card_pdf_files=[make_card_file(4, 1, 3)])
    sources = as_dict(
        StoredStar(warehouse).table(CARDS), "card_number", "source_file_id"
    )
    assert {int(number): source for number, source in sources.items()} == {
        1: 9,
        2: None,
        3: 4,
    }
    problems_df = warehouse.read(CARD_PDFS.problem_table)
    assert as_dict(problems_df, "file_id", "problem") == {1: "not_a_pdf"}


@pytest.mark.parametrize("stopping", [FailsBeforePublish, FailsAfterPublish])
def test_revenue_is_counted_exactly_once_after_restart(
    spark, extracts, warehouse, feed, stopping
):
    ensure_published(warehouse, extracts(**valid_tables()), [PRODUCTS])
    first_batch = {"raw_orders": [make.order(1)], "raw_sale_times": [make.sale(1)]}
    with pytest.raises(StreamingQueryException, match="stopped"):
        feed(start_monthly_revenue, stopping(spark, warehouse.root.uri), **first_batch)
    feed(
        start_monthly_revenue, warehouse, raw_orders=[make.order(2)], raw_sale_times=[]
    )
    assert_same_rows(live_monthly_revenue(warehouse), [(2020, 3, "£", 2, 5.0)])


def test_small_card_upsert_is_visible_immediately_without_table_rewrite(
    extracts, warehouse, feed, monkeypatch, tmp_path
):
    cards = [make.card(number**3) for number in range(9000)]
    ensure_published(warehouse, extracts(raw_cards=cards), [CARDS])
    base_table = warehouse.tables()[CARDS.name]
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path / "shared"))
    page = make.card_page([make.card(1, card_provider="Renewed"), make.card(2)])
    feed(start_card_merge, warehouse, card_pdf_files=[make.delivered(make.pdf(page))])
    assert warehouse.tables()[CARDS.name] == base_table
    assert not list((tmp_path / "shared").iterdir())
    provider_counts_df = (
        StoredStar(warehouse).table(CARDS).groupBy("card_provider").count()
    )
    assert_same_rows(provider_counts_df, [("Renewed", 1), ("Testpay", 9000)])

    warehouse.publish({CARDS.name: base_table})
    assert get_pending_table_name(CARDS.name) not in warehouse.tables()
