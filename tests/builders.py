"""Builders for valid raw records and source files, so tests can inject one defect at a time.

All people, cards and stores are fictional.
"""

import csv
import io
import json
import re
import zlib
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillstar.schema import CARDS, INPUT_SCHEMAS
from tillstar.sources import product_csv, sale_time_json

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
_SEQUENCE_COLUMNS = ("row_index", "file_id", "response_id")


def uid(number: int) -> str:
    return f"abcdef00-0000-4000-8000-{number:012x}"


def user(number: int, **changes) -> dict:
    return {
        "user_uuid": uid(number),
        "first_name": "Robin",
        "last_name": f"Example{number}",
        "date_of_birth": "1980-02-29",
        "email_address": f"user{number}@example.com",
        "address": "1 Test Street\nTestham",
        "country": "United Kingdom",
        "country_code": "GB",
        "phone_number": "020 7946 0958",
        "join_date": "2019-06-15",
    } | changes


def card(number: int, **changes) -> dict:
    return {
        "card_number": f"{number:016d}",
        "expiry_date": "06/30",
        "card_provider": "Testpay",
        "date_payment_confirmed": "2019-07-01",
    } | changes


def store(number: int, **changes) -> dict:
    return {
        "store_code": f"ST-{number}",
        "store_type": "Local",
        "staff_numbers": "10",
        "opening_date": "2010-01-05",
        "address": "2 Test Road",
        "locality": "Testham",
        "continent": "Europe",
        "country_code": "GB",
        "longitude": "-0.12",
        "latitude": "51.5",
    } | changes


def product(number: int, **changes) -> dict:
    return {
        "product_code": f"P-{number}",
        "product_name": "Test kettle",
        "product_price": "£2.50",
        "weight": "1.6kg",
        "category": "kitchen",
        "ean": f"{number:013d}",
        "date_added": "2015-03-17",
        "product_uuid": uid(number),
        "removed": "On_sale",
    } | changes


def sale(number: int, sold_at: str = "2020-03-07 12:00:00", **changes) -> dict:
    year, month, day, time = re.split("[- ]", sold_at)
    return {
        "date_uuid": uid(number),
        "sale_year": year,
        "sale_month": month,
        "sale_day": day,
        "time_of_day": time,
        "time_period": "Afternoon",
    } | changes


def order(number: int, **changes) -> dict:
    """Build a single-unit order that references record 1 of every dimension."""
    return {
        "level_0": number,
        "row_index": 0,
        "date_uuid": uid(1),
        "user_uuid": uid(1),
        "card_number": card(1)["card_number"],
        "store_code": "ST-1",
        "product_code": "P-1",
        "product_quantity": 1,
    } | changes


def valid_tables() -> dict[str, list[dict]]:
    """Return valid rows for the six raw tables of the star schema."""
    return {
        "raw_users": [user(1), user(2)],
        "raw_cards": [card(1), card(2)],
        "raw_stores": [store(1), store(2)],
        "raw_products": [product(1), product(2)],
        "raw_sale_times": [sale(1), sale(2)],
        "raw_orders": [
            order(1),
            order(2, product_code="P-2"),
            order(3, date_uuid=uid(2)),
        ],
    }


def delivered(body: str | bytes | None, day: int = 1, **changes) -> dict:
    """Build the record for a source file received on the given day of January 2025."""
    return {
        "file_name": "file",
        "received_at": datetime(2025, 1, day),
        "file_body": body,
    } | changes


def store_response(
    number: int, body: dict | str | None, status: int | None = 200, day: int = 1
) -> dict:
    """Build a recorded store API response for the given store number."""
    return {
        "store_number": number,
        "received_at": datetime(2025, 1, day),
        "status_code": status,
        "response_body": json.dumps(body) if isinstance(body, dict) else body,
    }


def pdf_text_object(x: float, y: float, text: str) -> str:
    escaped = re.sub(r"([()\\])", r"\\\1", text)
    return f"BT /F1 9 Tf {x} {y} Td ({escaped}) Tj ET"


def card_page(cards: Sequence[dict], columns: Sequence[str] = CARDS.columns) -> str:
    """Build a PDF page content stream with a header and one line per card."""
    rows = [columns, *([record.get(name) for name in columns] for record in cards)]
    return "\n".join(
        pdf_text_object(40 + 130 * column_index, 800 - 24 * row_index, text)
        for row_index, cells in enumerate(rows)
        for column_index, text in enumerate(cells)
        if text
    )


def pdf(*pages: str, compressed: bool = False) -> bytes:
    """Build a PDF with one page per content stream."""
    page_refs = " ".join(f"{3 + 2 * index} 0 R" for index in range(len(pages)))
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        f"<< /Type /Pages /Kids [{page_refs}] /Count {len(pages)} >>".encode(),
    ]
    for page in pages:
        data = zlib.compress(page.encode()) if compressed else page.encode()
        stream_filter = b" /Filter /FlateDecode" if compressed else b""
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (len(objects) + 2)
        )
        objects.append(
            b"<< /Length %d%b >>\nstream\n%b\nendstream"
            % (len(data), stream_filter, data)
        )
    body = b"".join(b"%d 0 obj\n%b\nendobj\n" % pair for pair in enumerate(objects, 1))
    return b"%PDF-1.4\n" + body + b"trailer\n<< /Root 1 0 R >>\n%%EOF\n"


def product_file(*products: dict, line_end: str = "\n") -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    for index, record in enumerate(products):
        writer.writerow(
            [index, *(record.get(name) for name in product_csv.COLUMNS[1:])]
        )
    return product_csv.HEADER + line_end + buffer.getvalue()


def sale_document(*sales: dict, by_column: bool = False) -> str:
    field_to_column = dict(
        zip(sale_time_json.DOCUMENT_FIELDS, sale_time_json.COLUMNS, strict=True)
    )
    records = [
        {field: record.get(column) for field, column in field_to_column.items()}
        for record in sales
    ]
    if by_column:
        return json.dumps(
            {
                field: dict(enumerate(r[field] for r in records))
                for field in field_to_column
            }
        )
    return json.dumps(records, indent=1)


def _arrow_table(table_name: str, rows: Sequence[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in INPUT_SCHEMAS[table_name].items()
        }
    )
    indexed_rows = [
        dict.fromkeys(_SEQUENCE_COLUMNS, index) | row for index, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(indexed_rows, schema)


def raw_frame(spark: SparkSession, table_name: str, rows: Sequence[dict]) -> DataFrame:
    """Create an input table DataFrame. Any sequence column defaults to the 0-based row index."""
    return spark.createDataFrame(_arrow_table(table_name, rows))


def write_table(path: Path, table_name: str, rows: Sequence[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(table_name, rows), path)


def write_extracts(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)
