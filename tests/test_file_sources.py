"""Tests for the PDF, CSV and JSON file sources. All malformed files are synthetic."""

import pytest

from tests import builders as make
from tests.comparison import as_dict, assert_same_rows
from tillstar.plans.loads import publish_load, stage_table
from tillstar.schema import CARDS, PRODUCTS
from tillstar.sources.card_pdfs import CARD_PDFS, read_card_pdfs
from tillstar.sources.checks import check_sources
from tillstar.sources.files import HttpFileSource, FileSystemSource
from tillstar.sources.pdf_tables import extract_free_layout_pdfs
from tillstar.sources.product_csv import (
    PRODUCT_CSV,
    LargeProductCsv,
    product_csv_format,
    read_product_csv,
)
from tillstar.sources.sale_time_json import (
    SALE_TIME_JSON,
    read_sale_time_json,
    sale_time_format,
)


def values(record: dict, columns) -> tuple:
    return tuple(record.get(name) for name in columns)


def read_file_errors(warehouse, file_format) -> dict:
    return as_dict(warehouse.read(file_format.problem_table), "file_id", "problem")


def test_pdf_reader_maps_columns_by_header_and_filters_pages(spark, extracts):
    first_card = make.card(1, card_provider="A (b) \\ c) Tj ET", expiry_date=None)
    reordered_columns = ["expiry_date", "note", "card_number"]
    pages = [
        make.card_page([{}, first_card]),
        "",
        make.card_page([make.card(2, note="x")], reordered_columns),
    ]
    input_dir = extracts(card_pdf_files=[make.delivered(make.pdf(*pages))])
    last_row = (0, 3, 1, make.card(2)["card_number"], "06/30", None, None)
    all_rows = [(0, 1, 1, *values(first_card, CARDS.columns)), last_row]
    assert_same_rows(read_card_pdfs(spark, input_dir), all_rows)
    assert_same_rows(read_card_pdfs(spark, input_dir, pages=[2, 3]), [last_row])


@pytest.mark.parametrize("reader", [read_card_pdfs, extract_free_layout_pdfs])
def test_pdf_keywords_in_cells_are_read_as_literal_text(spark, extracts, reader):
    texts = ["endobj", "endstream", "endstream endobj", "9 0 obj"]
    texts += ["/Type /Page", "/Filter", "%%EOF"]
    cards = [make.card(number, card_provider=text) for number, text in enumerate(texts)]
    input_dir = extracts(
        card_pdf_files=[make.delivered(make.pdf(make.card_page(cards)))]
    )
    assert_same_rows(
        reader(spark, input_dir).select("card_provider"), zip(texts, strict=True)
    )


def test_unreadable_pdfs_are_recorded_as_file_errors(spark, extracts, warehouse):
    page = make.card_page([make.card(1)])
    bodies = [None, b"text", make.pdf(page)[:-4], make.pdf(page, compressed=True)]
    input_dir = extracts(card_pdf_files=list(map(make.delivered, bodies)))
    assert read_card_pdfs(spark, input_dir, warehouse=warehouse).isEmpty()
    expected = dict(enumerate(["no_body", "not_a_pdf", "cut_short", "compressed"]))
    assert read_file_errors(warehouse, CARD_PDFS) == expected


def test_table_detection_matches_fixed_layout_reader(spark, sample_extracts):
    result_df = extract_free_layout_pdfs(spark, sample_extracts)
    assert_same_rows(result_df, read_card_pdfs(spark, sample_extracts))


@pytest.mark.parametrize("ruled", [False, True])
def test_detects_tables_on_compressed_pages_with_wrapped_cells(spark, extracts, ruled):
    row_height = 11 if ruled else 24
    page = [
        "q 1 0 0 1 20 -30 cm",
        make.pdf_text_object(200, 790, "Monthly statement"),
        "BT /F1 9 Tf 1 0 0 1 40 700 Tm [(Card)-300(Number)] TJ 200 0 Td (Card provider) Tj ET",
        make.pdf_text_object(45, 700 - row_height, "0001"),
        make.pdf_text_object(236, 701 - row_height, "Testpay"),
        make.pdf_text_object(38, 700 - 2 * row_height, "0002"),
        f"BT /F1 9 Tf 11 TL 240 {700 - 2 * row_height} Td <54657374> Tj (Gold) ' ET",
        make.pdf_text_object(40, 689 - 3 * row_height, "0003"),
        make.pdf_text_object(240, 689 - 3 * row_height, "Other"),
        make.pdf_text_object(280, 60, "Page 1"),
    ]
    ruling_lines = [f"30 {y} m 400 {y} l S" for y in (697, 686, 664)] if ruled else []
    body = make.pdf("\n".join([*page, *ruling_lines, "Q"]), compressed=True)
    result_df = extract_free_layout_pdfs(
        spark, extracts(card_pdf_files=[make.delivered(body)])
    )
    expected = [(1, "0001", "Testpay"), (2, "0002", "Test Gold"), (3, "0003", "Other")]
    assert_same_rows(
        result_df.select("line_number", "card_number", "card_provider"), expected
    )


EDGE_CASE_PRODUCTS = [
    make.product(1, product_name='Kettle, "large"\nwith lid', ean="007"),
    make.product(2, product_name=" padded ", category="back\\slash"),
]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_product_csv_round_trip_preserves_values(spark, extracts, line_end):
    body = make.product_file(*EDGE_CASE_PRODUCTS, line_end=line_end) + line_end
    result_df = read_product_csv(
        spark, extracts(product_csv_files=[make.delivered(body)])
    )
    expected = [values(record, PRODUCT_CSV.fields) for record in EDGE_CASE_PRODUCTS]
    assert_same_rows(result_df.select(*PRODUCT_CSV.fields), expected)


def test_csv_reader_pads_short_records_and_quarantines_long_records(
    spark, extracts, warehouse
):
    long_record = "1" + ",x" * 10
    bodies = [
        make.product_file() + f'0,Lamp,"N/A"\n{long_record}',
        "name,price\nLamp,1\n",
    ]
    input_dir = extracts(product_csv_files=list(map(make.delivered, bodies)))
    result_df = read_product_csv(spark, input_dir, warehouse=warehouse)
    assert_same_rows(result_df, [(0, "0", "Lamp", *[None] * 8)])
    quarantined_df = warehouse.read(PRODUCT_CSV.problem_table).select("problem", "text")
    assert_same_rows(
        quarantined_df, [("too_many_fields", long_record), ("wrong_header", None)]
    )


@pytest.mark.parametrize("by_column", [False, True])
def test_row_and_column_oriented_json_return_same_rows(spark, extracts, by_column):
    sales = [make.sale(1, time_period='é "late"\n'), make.sale(2, sale_day=None)]
    body = make.sale_document(*sales, by_column=by_column)
    result_df = read_sale_time_json(
        spark, extracts(sale_time_files=[make.delivered(body)])
    )
    expected = [
        (0, str(n), *values(sale, SALE_TIME_JSON.fields))
        for n, sale in enumerate(sales)
    ]
    assert_same_rows(result_df, expected)


def test_non_tabular_json_returns_no_rows(spark, extracts, warehouse):
    bodies = [
        '[{"year": "1"}, 7]',
        '{"year": "2020"}',
        '[{"year": "1"}] x',
        '"text"',
        "null",
    ]
    input_dir = extracts(sale_time_files=list(map(make.delivered, [*bodies, "[]"])))
    assert read_sale_time_json(spark, input_dir, warehouse=warehouse).isEmpty()
    assert read_file_errors(warehouse, SALE_TIME_JSON) == dict.fromkeys(
        range(5), "not_a_json_table"
    )


@pytest.mark.parametrize(
    "source",
    [
        lambda spark, file: FileSystemSource(spark, str(file.parent), PRODUCT_CSV),
        lambda spark, file: HttpFileSource(spark, file.as_uri(), PRODUCT_CSV),
        lambda spark, file: LargeProductCsv(spark, str(file)),
    ],
    ids=["folder", "url", "large"],
)
def test_all_file_sources_return_same_rows(spark, tmp_path, warehouse, source):
    file = tmp_path / "delivery" / "products.csv"
    file.parent.mkdir()
    file.write_bytes(
        (make.product_file(*EDGE_CASE_PRODUCTS) + "2" + ",x" * 10).encode()
    )
    file_source = source(spark, file)
    assert file_source.found() and file_source.has_rows()
    extract = file_source.extract(warehouse)
    assert_same_rows(
        extract.rows, [values(row, PRODUCT_CSV.fields) for row in EDGE_CASE_PRODUCTS]
    )
    assert warehouse.scan(extract.set_aside[PRODUCT_CSV.problem_table]).count() == 1


def test_valid_sources_pass_checks(spark, awkward_extracts):
    assert (
        check_sources(spark, awkward_extracts).filter("found AND has_rows").count() == 5
    )
    basic_checks_df = check_sources(spark, awkward_extracts, extensive=False)
    assert as_dict(basic_checks_df, "source_name", "check_level") == {
        "users": "basic",
        "cards": "basic",
    }


def test_source_checks_report_failures_without_raising(spark, tmp_path):
    blank_first_page_pdf = make.pdf("", make.card_page([make.card(1)]))
    tables = {
        "card_pdf_files": [make.delivered(blank_first_page_pdf)],
        "store_responses": [
            make.store_response(3, None, 500),
            make.store_response(4, make.store(4)),
        ],
        "product_csv_files": [],
    }
    for name, rows in tables.items():
        make.write_table(tmp_path / f"{name}.parquet", name, rows)
    (tmp_path / "raw_users.parquet").write_text("not Parquet")
    expected_found = {
        "users": True,
        "cards": True,
        "stores": True,
        "products": True,
        "sale_times": False,
    }
    checks_df = check_sources(spark, str(tmp_path))
    assert as_dict(checks_df, "source_name", "found") == expected_found
    assert as_dict(checks_df, "source_name", "has_rows") == dict.fromkeys(
        expected_found, False
    )


def test_free_layout_reader_quarantines_unparsed_text(spark, extracts, warehouse):
    cards = [
        make.card(1),
        {"card_number": "2"},
        make.card(3),
        {"card_provider": "Last"},
    ]
    first_page = "\n".join(
        [make.card_page(cards), make.pdf_text_object(280, 60, "Page 1")]
    )
    headerless_page = "\n".join(
        [make.pdf_text_object(40, 800, "0005"), make.pdf_text_object(170, 800, "06/30")]
    )
    unknown_header_page = make.card_page(
        [{"Nummer": "6", "Ablauf": "07/31"}], ["Nummer", "Ablauf"]
    )
    input_dir = extracts(
        card_pdf_files=[
            make.delivered(make.pdf(first_page, headerless_page, unknown_header_page))
        ]
    )
    result_df = extract_free_layout_pdfs(spark, input_dir, warehouse=warehouse)
    expected = [
        (0, 1, line, *values(card, CARDS.columns)) for line, card in enumerate(cards, 1)
    ]
    assert_same_rows(result_df, expected)
    assert as_dict(warehouse.read(CARD_PDFS.problem_table), "text", "problem") == {
        "Page 1": "outside_table",
        **dict.fromkeys(["0005 06/30", "Nummer Ablauf", "6 07/31"], "no_known_header"),
    }


parametrize_csv_readers = pytest.mark.parametrize(
    "reader",
    [
        lambda spark, path, extra_columns: FileSystemSource(
            spark, path, product_csv_format(extra_columns)
        ),
        lambda spark, path, extra_columns: LargeProductCsv(
            spark, path, extra_columns=extra_columns
        ),
    ],
    ids=["whole", "large"],
)


@parametrize_csv_readers
def test_rejects_invalid_header_and_reads_uppercase_extension(
    spark, tmp_path, warehouse, reader
):
    swapped_csv = make.product_file(make.product(2)).replace(
        "weight,category", "category,weight"
    )
    (tmp_path / "GOOD.CSV").write_text(make.product_file(make.product(1)))
    (tmp_path / "swapped.csv").write_text(swapped_csv)
    extract = reader(spark, str(tmp_path), ()).extract(warehouse)
    assert_same_rows(extract.rows, [values(make.product(1), PRODUCT_CSV.fields)])
    (error_row,) = warehouse.scan(
        extract.set_aside[PRODUCT_CSV.problem_table]
    ).collect()
    assert error_row.problem == "wrong_header" and error_row.file_name.endswith(
        "swapped.csv"
    )


@parametrize_csv_readers
def test_requested_extra_csv_column_is_loaded_into_dimension(
    spark, tmp_path, warehouse, reader
):
    header, record = make.product_file(make.product(1)).splitlines()
    (tmp_path / "products.csv").write_text(f"{header},supplier\n{record},Testco\n")
    source = reader(spark, str(tmp_path), ["supplier"])
    publish_load(stage_table(PRODUCTS, source, warehouse), warehouse)
    assert as_dict(warehouse.read(PRODUCTS.name), "product_code", "supplier") == {
        "P-1": "Testco"
    }


def test_requested_extra_json_field_is_read(spark, tmp_path, warehouse):
    (tmp_path / "a.json").write_text('[{"year": "2020", "till": "7"}]')
    (tmp_path / "b.json").write_text('{"year": {"0": "2021"}, "till": {"0": "8"}}')
    result_df = (
        FileSystemSource(spark, str(tmp_path), sale_time_format(["till"]))
        .extract(warehouse)
        .rows
    )
    assert as_dict(result_df, "sale_year", "till") == {"2020": "7", "2021": "8"}
