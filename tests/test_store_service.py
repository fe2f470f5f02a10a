"""Tests for fetching store records: retries, ranges and resuming. Local files stub the service."""

import json

import pytest

from tests.builders import store_response, store
from tests.comparison import as_dict, assert_same_rows
from tillstar.sources.http import HttpClient
from tillstar.sources.store_service import (
    FAILED_FETCHES_TABLE,
    LiveService,
    fetch_missing,
    fetch_store_records,
    flatten_records,
)


def codes(records_df) -> dict:
    return as_dict(records_df, "store_number", "store_code")


def test_fetch_uses_first_valid_response(spark, extracts, warehouse):
    failures = [
        store_response(0, None, None),
        store_response(0, store(9), 500),
        store_response(0, '{"store_code": "S'),
    ]
    successes = [
        store_response(0, store(1, staff_numbers=12)),
        store_response(0, store(2)),
    ]
    folder = extracts(
        store_responses=[*failures, *successes, store_response(1, "Gone", 404)]
    )
    records_df = fetch_store_records(spark, folder, warehouse=warehouse)
    assert_same_rows(
        records_df.select("attempts", "store_code", "staff_numbers"),
        [(4, "ST-1", "12")],
    )
    assert_same_rows(warehouse.read(FAILED_FETCHES_TABLE), [(1, 1)])


def test_resumed_fetch_requests_only_missing_stores(spark, extracts, warehouse):
    first_folder = extracts(
        store_responses=[store_response(number, store(number)) for number in range(3)]
    )
    second_folder = extracts(
        store_responses=[
            store_response(number, store(number + 10)) for number in range(3)
        ]
    )
    partial_df = fetch_store_records(
        spark, first_folder, numbers=range(1, 2), warehouse=warehouse
    )
    assert codes(partial_df) == {1: "ST-1"}
    full_df = fetch_store_records(spark, second_folder, warehouse=warehouse)
    assert codes(full_df) == {0: "ST-10", 1: "ST-1", 2: "ST-12"}


def test_client_retries_until_response_is_valid_json_object():
    responses = iter([(None, None), (429, None), (200, b'{"cut'), (200, b'{"a": 1}')])
    client = HttpClient(first_pause=0, send=lambda *_: next(responses))
    assert client.fetch("https://stores.example.com") == {"a": 1}


def test_client_raises_after_max_attempts():
    with pytest.raises(ConnectionError, match="503"):
        HttpClient(first_pause=0, send=lambda *_: (503, None)).fetch(
            "https://stores.example.com"
        )


def test_live_fetch_retries_previously_failed_stores(spark, tmp_path, warehouse):
    def stub_response(name, body):
        (tmp_path / str(name)).write_text(json.dumps(body))

    stub_response("count", {"number_stores": 3})
    stub_response(0, store(0))
    stub_response(2, store(2))
    base_url = tmp_path.as_uri()
    client = HttpClient(max_attempts=2, first_pause=0)
    urls = f"{base_url}/count", base_url + "/{store_number}"
    service = LiveService(spark, *urls, client, connections=2, portion_size=2)
    assert codes(flatten_records(fetch_missing(service, warehouse))) == {
        0: "ST-0",
        2: "ST-2",
    }
    assert_same_rows(warehouse.read(FAILED_FETCHES_TABLE), [(1, 2)])

    stub_response(0, store(7))
    stub_response(1, store(1))
    assert codes(flatten_records(fetch_missing(service, warehouse))) == {
        number: f"ST-{number}" for number in range(3)
    }
    assert warehouse.read(FAILED_FETCHES_TABLE).isEmpty()
