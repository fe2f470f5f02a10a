"""Parse card tables from the payment provider's PDFs.

Each page has one uncompressed content stream, and each line of the stream draws one cell. Cells in
a column share an x coordinate, cells in a row share a y coordinate, and each page starts with a
header row. This parser is exact and runs entirely in the JVM. For other layouts, see
``pdf_tables``.
"""

from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.schema import CARDS, FILE_METADATA_COLUMNS
from tillstar.sources.files import PackedFileSource, FileFormat
from tillstar.storage.warehouse import Warehouse

_PAGE_OBJECT_PATTERN = r"/Type\s*/Page\b"
_OBJECT_HEADER_PATTERN = r"(?dms)^(\d+) \d+ obj\b(.*?)(?:^stream\r?$|\z)"
_CELL_PATTERN = r"(?dm)^BT /\w+ [\d.]+ Tf (\S+) (\S+) Td \((.*)\) Tj ET\r?$"


def pdf_validation_error(text: Column) -> Column:
    """Return an error code if the content is missing, not a PDF or truncated; otherwise null."""
    tail = F.substring_index(text, "%%EOF", -1)
    return (
        F.when(text.isNull(), "no_body")
        .when(~text.startswith("%PDF-"), "not_a_pdf")
        .when(tail.rlike(r"\S"), "cut_short")
    )


def _extract_pages(files: DataFrame) -> DataFrame:
    """Return one row per content stream with its ``page_number``, and one per unreadable file."""

    def extract_header(obj: Column, group: int) -> Column:
        return F.regexp_extract(obj, _OBJECT_HEADER_PATTERN, group)

    dictionaries = F.transform("objects", lambda obj: extract_header(obj, 2))
    content_ids = F.transform(
        F.filter(dictionaries, lambda entries: entries.rlike(_PAGE_OBJECT_PATTERN)),
        lambda entries: F.regexp_extract(entries, r"/Contents\s+(\d+)", 1),
    )
    text = F.col("text")
    is_compressed = text.contains("/Filter") & text.rlike(r"(?dm)^(?!BT ).*/Filter")
    objects = F.when(F.isnull("problem"), F.split("text", r"(?dm)^endobj\r?$"))
    streams = F.filter("objects", lambda obj: obj.contains("endstream"))
    return (
        files.select(
            *FILE_METADATA_COLUMNS, F.decode("file_body", "ISO-8859-1").alias("text")
        )
        .withColumn(
            "problem", pdf_validation_error(text).when(is_compressed, "compressed")
        )
        .withColumn("objects", objects)
        .withColumn("content_ids", content_ids)
        .withColumn("content", F.explode_outer(streams))
        .withColumn(
            "page_number",
            F.array_position("content_ids", extract_header(F.col("content"), 1)),
        )
        .select(
            *FILE_METADATA_COLUMNS,
            "problem",
            F.col("page_number").cast("int"),
            "content",
        )
    )


def _extract_sorted_cells(content: Column) -> Column:
    """Extract a page's cells as ``(depth, x, text)`` structs, sorted top to bottom."""
    field_arrays = [
        F.regexp_extract_all(content, F.lit(_CELL_PATTERN), group).alias(name)
        for group, name in enumerate(("x", "y", "text"), 1)
    ]

    def parse_cell(cell: Column) -> Column:
        return F.struct(
            (-cell["y"].try_cast("double")).alias("depth"),
            cell["x"].try_cast("double").alias("x"),
            F.regexp_replace(cell["text"], r"\\([()\\])", "$1").alias("text"),
        )

    return F.sort_array(F.transform(F.arrays_zip(*field_arrays), parse_cell))


def _extract_lines(pages: DataFrame) -> DataFrame:
    """Return one row per data ``line`` with its page's ``header``; both are arrays of cells."""
    cells, breaks = F.col("cells"), F.col("breaks")

    def is_line_start(index: Column) -> Column:
        return ~F.get(cells, index)["depth"].eqNullSafe(
            F.get(cells, index - 1)["depth"]
        )

    def slice_line(start: Column, line_index: Column) -> Column:
        return F.slice(cells, start + 1, F.get(breaks, line_index + 1) - start)

    return (
        pages.withColumn("cells", _extract_sorted_cells(F.col("content")))
        .withColumn(
            "breaks", F.filter(F.sequence(F.lit(0), F.array_size(cells)), is_line_start)
        )
        .withColumn("lines", F.array_compact(F.transform(breaks, slice_line)))
        .withColumn("header", F.get("lines", 0))
        .select("*", F.posexplode_outer("lines").alias("line_number", "line"))
        .filter(F.isnotnull("problem") | (F.col("line_number") > 0))
    )


def _get_cell_by_header(heading: str) -> Column:
    header, line = F.col("header"), F.col("line")
    x = F.get(header["x"], F.array_position(header["text"], heading).cast("int") - 1)
    return F.get(line["text"], F.array_position(line["x"], x).cast("int") - 1).alias(
        heading
    )


def parse_card_pdfs(
    files: DataFrame, pages: Collection[int] | None = None
) -> DataFrame:
    """Parse table rows from ``pages`` (default: all), mapping cells to columns by header."""
    page_number = F.col("page_number")
    page_filter = page_number > 0 if pages is None else page_number.isin(*pages)
    selected_pages = _extract_pages(files).filter(F.isnotnull("problem") | page_filter)
    values = map(_get_cell_by_header, CARDS.columns)
    return _extract_lines(selected_pages).select(
        *FILE_METADATA_COLUMNS, "page_number", "line_number", *values, "problem"
    )


CARD_PDFS = FileFormat(
    "card_pdf_files",
    ".pdf",
    CARDS.columns,
    parse_card_pdfs,
    partial(parse_card_pdfs, pages=[1]),
)


def read_card_pdfs(
    spark: SparkSession,
    folder: str,
    *,
    pages: Collection[int] | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Read card records from all input PDFs as strings, with their file, page and line.

    Unreadable files produce no rows and are recorded in ``card_pdf_files_problems``.
    """
    file_format = replace(CARD_PDFS, parse=partial(parse_card_pdfs, pages=pages))
    return PackedFileSource(spark, folder, file_format).read(
        warehouse or Warehouse(spark)
    )
