"""Fuzz tests for the readers on random and corrupt files, with Python's parsers as reference."""

import csv
import io
import json
import random

import pytest

from tests import builders as make
from tests.comparison import assert_same_rows
from tillstar.sources.card_pdfs import read_card_pdfs
from tillstar.sources.pdf_tables import extract_free_layout_pdfs
from tillstar.sources.product_csv import HEADER, MISSING_VALUE_TOKENS, read_product_csv
from tillstar.sources.sale_time_json import DOCUMENT_FIELDS, read_sale_time_json
from tillstar.sources.store_service import (
    FIELDS,
    fetch_store_records,
    store_field_drift,
)

NUM_FILES = 1500
TEXT_FRAGMENTS = [
    "a",
    "7",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r\n",
    "\r",
    "é",
    "😀",
    "}",
    "]",
    "NULL",
    "#",
    "\0",
]


def random_text(rng: random.Random) -> str:
    return "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(4)))


def random_object(rng: random.Random, field_names) -> dict:
    def random_value():
        return rng.choice([random_text(rng), random_text(rng), None, -3, 10**25])

    return {name: random_value() for name in rng.sample(field_names, rng.randrange(4))}


def maybe_malform(rng: random.Random, obj: dict):
    return (
        obj if rng.random() < 0.9 else rng.choice([7, "", "x", [], [obj], None, True])
    )


def to_fuzzed_json(rng: random.Random, document) -> str:
    """Serialise the document to JSON, sometimes truncating it or appending trailing data."""
    text = json.dumps(
        document, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    corrupted = [
        text[: rng.randrange(len(text))],
        text + rng.choice([*TEXT_FRAGMENTS, ",{}", text]),
    ]
    return rng.choice([text] * 5 + corrupted)


def parsed(body: str):
    try:
        return json.loads(body)
    except ValueError:
        return None


def stringify_fields(record: dict, field_names) -> list:
    return [
        None if record.get(name) is None else str(record[name]) for name in field_names
    ]


def labelled_records(document) -> dict:
    if isinstance(document, list) and all(isinstance(item, dict) for item in document):
        return {str(index): record for index, record in enumerate(document)}
    if isinstance(document, dict) and all(
        isinstance(item, dict) for item in document.values()
    ):
        labels = {label for column in document.values() for label in column}
        return {
            label: {name: document[name].get(label) for name in document}
            for label in labels
        }
    return {}


def test_sale_time_reader_matches_stdlib_json(spark, extracts):
    rng = random.Random(5)
    field_names = [*DOCUMENT_FIELDS, "Year", "other"]

    def random_document():
        if rng.random() < 0.5:
            return [
                maybe_malform(rng, random_object(rng, field_names)) for _ in range(3)
            ]
        return {
            name: maybe_malform(rng, random_object(rng, ["0", "1", "", "a.b"]))
            for name in rng.sample(field_names, 3)
        }

    bodies = [to_fuzzed_json(rng, random_document()) for _ in range(NUM_FILES)]
    expected = [
        (file_id, label, *stringify_fields(record, DOCUMENT_FIELDS))
        for file_id, body in enumerate(bodies)
        for label, record in labelled_records(parsed(body)).items()
    ]
    folder = extracts(sale_time_files=list(map(make.delivered, bodies)))
    assert_same_rows(read_sale_time_json(spark, folder), expected)


def test_store_response_parsing_matches_stdlib_json(spark, extracts):
    rng = random.Random(6)
    extra_fields = {"hours": {"locality": ["x", 1.5]}, "Locality": "y"}
    bodies = [
        to_fuzzed_json(
            rng, maybe_malform(rng, random_object(rng, FIELDS) | extra_fields)
        )
        for _ in range(NUM_FILES)
    ]
    expected = [
        (store_number, 1, *stringify_fields(record, FIELDS))
        for store_number, record in enumerate(map(parsed, bodies))
        if isinstance(record, dict)
    ]
    folder = extracts(
        store_responses=[make.store_response(*pair) for pair in enumerate(bodies)]
    )
    assert_same_rows(fetch_store_records(spark, folder), expected)


def test_product_reader_parses_stdlib_csv_output(spark, extracts):
    rng, bodies, expected = random.Random(7), [], []
    for file_id in range(NUM_FILES):
        widths = rng.choices([0, 1, 3, 10, 10, 11], k=4)
        records = [[random_text(rng) for _ in range(width)] for width in widths]
        buffer = io.StringIO()
        line_end = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator=line_end, quoting=quoting).writerows(records)
        body = HEADER + line_end + buffer.getvalue()
        bodies.append(rng.choice([body, body.removesuffix(line_end)]))
        for record in records:
            if 0 < len(record) <= 10:
                values = [
                    None if value in MISSING_VALUE_TOKENS else value for value in record
                ]
                expected.append((file_id, *values, *[None] * (10 - len(record))))
    folder = extracts(product_csv_files=list(map(make.delivered, bodies)))
    assert_same_rows(read_product_csv(spark, folder), expected)


def corrupt_body(rng: random.Random, body: str) -> str:
    """Return the body with three random substrings deleted, duplicated or overwritten."""
    for _ in range(3):
        start = rng.randrange(len(body))
        stop = start + rng.randrange(30)
        replacement = rng.choice(
            ["", body[start:stop] * 2, random_text(rng), "9" * 400, "("]
        )
        body = body[:start] + replacement + body[stop:]
    return body


@pytest.mark.parametrize(
    "reader",
    [
        read_card_pdfs,
        extract_free_layout_pdfs,
        read_product_csv,
        read_sale_time_json,
        store_field_drift,
    ],
)
def test_reader_tolerates_corrupt_files(spark, extracts, reader):
    rng = random.Random(8)
    page = make.card_page([make.card(1), make.card(2)])

    def fuzz(*bodies: str) -> list[str]:
        return [corrupt_body(rng, rng.choice(bodies)) for _ in range(NUM_FILES)]

    documents = [
        make.sale_document(make.sale(1), make.sale(2), by_column=c)
        for c in (False, True)
    ]
    pdfs = [body.encode() for body in fuzz(make.pdf(page, page).decode())]
    records = fuzz(json.dumps(make.store(1)))
    folder = extracts(
        card_pdf_files=list(map(make.delivered, pdfs)),
        product_csv_files=list(
            map(make.delivered, fuzz(make.product_file(make.product(1))))
        ),
        sale_time_files=list(map(make.delivered, fuzz(*documents))),
        store_responses=[make.store_response(*pair) for pair in enumerate(records)],
    )
    assert reader(spark, folder).collect()
