"""Extract tables from PDFs whose layout isn't known in advance.

Each page is parsed into positioned elements, and the table is reconstructed from their geometry:
text runs at about the same height form a line, a line that names the requested columns is a header,
text is assigned to the heading above it, and a line that only continues wrapped cells is merged
into the previous row. All steps are partitioned by page, so there is one shuffle and groups stay
small.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillstar.schema import CARDS, FILE_METADATA_COLUMNS
from tillstar.sources.card_pdfs import CARD_PDFS, pdf_validation_error
from tillstar.sources.files import PackedFileSource, FileFormat
from tillstar.sources.pdf_marks import parse_pdf_elements
from tillstar.storage.warehouse import Warehouse

# In multiples of the font size: the average glyph width, the maximum baseline difference within a
# line, and the maximum line spacing within a wrapped cell.
GLYPH_WIDTH = 0.5
BASELINE_TOLERANCE = 0.4
WRAP_DISTANCE = 2.0
# Maximum horizontal offset, in points, at which a cell still counts as aligned with its heading.
ALIGNMENT_TOLERANCE_POINTS = 6

_PAGE_COLUMNS = (*FILE_METADATA_COLUMNS, "problem", "page_number")
_ELEMENTS_SCHEMA = (
    "array<struct<page_number: int, x: double, y: double, size: double, text: string>>"
)


def _extract_elements(files: DataFrame) -> DataFrame:
    """Return one row per page element, and one row with a ``problem`` per unreadable file."""
    spark_type = DataType.fromDDL(_ELEMENTS_SCHEMA)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def parse_elements(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [body and parse_pdf_elements(body) for body in bodies.to_pylist()],
            arrow_type,
        )

    return (
        files.withColumn(
            "problem", pdf_validation_error(F.decode("file_body", "ISO-8859-1"))
        )
        .withColumn(
            "marks", parse_elements(F.when(F.isnull("problem"), F.col("file_body")))
        )
        .withColumn(
            "problem", F.coalesce("problem", F.when(F.isnull("marks"), "unsupported"))
        )
        .select(*FILE_METADATA_COLUMNS, "problem", F.inline_outer("marks"))
    )


def _group_into_lines(elements_df: DataFrame) -> DataFrame:
    """Return one row per text ``line``, with its ``runs`` and the number of ``rules`` above it."""
    top_down_window = Window.partitionBy(*_PAGE_COLUMNS).orderBy(F.desc("y"))
    vertical_gap = F.lag("y").over(top_down_window) - F.col("y")
    right_edge = F.col("x") + F.length("text") * F.col("size") * GLYPH_WIDTH
    # Normalise headings so that 'Card Number' and 'card-number' both match card_number.
    name = F.regexp_replace(F.lower(F.trim("text")), r"[\W_]+", "_")
    return (
        elements_df.withColumn(
            "rules", F.count_if(F.isnull("text")).over(top_down_window)
        )
        .filter(F.isnotnull("text") | F.isnotnull("problem"))
        .withColumn("is_lower", vertical_gap > F.col("size") * BASELINE_TOLERANCE)
        .withColumn("line", F.count_if("is_lower").over(top_down_window))
        .withColumn(
            "run",
            F.struct(
                "line", "x", right_edge.alias("right"), "text", name.alias("name")
            ),
        )
        .groupBy(*_PAGE_COLUMNS, "line")
        .agg(
            *[F.max(name).alias(name) for name in ("y", "size", "rules")],
            F.collect_list("run").alias("runs"),
        )
    )


def _group_into_rows(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Group lines into table rows, each with its ``runs`` and its table's ``header``."""
    page_window = Window.partitionBy(*_PAGE_COLUMNS)
    top_down_window = page_window.orderBy("line")
    matched_columns = F.array_intersect("runs.name", F.lit(list(columns)))
    latest_header = F.last(F.when(F.col("is_header"), F.col("runs")), ignorenulls=True)
    is_full = F.array_size("runs") >= F.array_size("header")
    # Use fully populated lines to infer whether this page separates rows by rules or by spacing.
    is_full_data_line = is_full & ~F.col("is_header")
    rows_are_ruled = F.bool_and(F.when(is_full_data_line, F.col("under_rule"))).over(
        page_window
    )
    median_row_gap = F.median(F.when(is_full_data_line, F.col("gap"))).over(page_window)
    is_adjacent = ~F.col("under_rule") & (F.col("gap") < F.col("size") * WRAP_DISTANCE)
    is_wrapped = (
        ~is_full
        & is_adjacent
        & (rows_are_ruled | (F.col("gap") < median_row_gap * 0.9))
    )
    return (
        lines_df.withColumns(
            {
                "is_header": F.array_size(matched_columns) > 1,
                "gap": F.lag("y").over(top_down_window) - F.col("y"),
                "under_rule": F.col("rules") > F.lag("rules").over(top_down_window),
            }
        )
        .withColumn("header", latest_header.over(top_down_window))
        .withColumn("starts_row", ~is_wrapped.eqNullSafe(True))
        .withColumn("row", F.count_if("starts_row").over(top_down_window))
        .groupBy(*_PAGE_COLUMNS, "row")
        .agg(
            F.flatten(F.collect_list("runs")).alias("runs"),
            F.first("header").alias("header"),
            F.bool_or("is_header").alias("is_header"),
        )
    )


def _assign_to_header(run: Column) -> Column:
    """Pair a run's text with the name of the heading it overlaps most, or else the nearest one."""

    def score_heading(heading: Column) -> Column:
        overlap = F.least(run["right"], heading["right"]) - F.greatest(
            run["x"], heading["x"]
        )
        return F.struct(overlap.alias("overlap"), heading["name"].alias("name"))

    name = F.array_max(F.transform("header", score_heading))["name"]
    return F.struct(name.alias("name"), run["text"].alias("text"))


def _get_text_by_header(name: str) -> Column:
    fragments = F.filter("cells", lambda cell: cell["name"] == name)["text"]
    return F.when(F.array_size(fragments) > 0, F.array_join(fragments, " ")).alias(name)


def find_tables(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows of every table whose header contains at least two of ``columns``.

    A single text run counts as a row if it is aligned with a heading or precedes a row with several
    runs. All other text gets a ``problem``: 'outside_table' for text such as a title or page
    number, or 'no_known_header' if its page has no recognised header.
    """
    page_window = Window.partitionBy(*_PAGE_COLUMNS)
    in_table = F.isnotnull("header") & ~F.col("is_header")
    last_multi_run_row = F.max(
        F.when(in_table & (F.array_size("runs") > 1), F.col("row"))
    ).over(page_window)
    start_x = F.col("runs")[0]["x"]
    is_aligned = F.exists(
        "header",
        lambda heading: F.abs(heading["x"] - start_x) < ALIGNMENT_TOLERANCE_POINTS,
    )
    is_record = in_table & ((F.col("row") <= last_multi_run_row) | is_aligned)
    has_table = F.bool_or("is_header").over(page_window)
    reject_reason = F.when(has_table, "outside_table").otherwise("no_known_header")
    error = F.coalesce("problem", F.when(is_record, None).otherwise(reject_reason))
    return (
        _group_into_rows(_group_into_lines(_extract_elements(files)), columns)
        .withColumns({"problem": error, "runs": F.sort_array("runs")})
        .filter(~F.col("is_header"))
        .withColumn(
            "line_number",
            F.count_if(F.isnull("problem")).over(page_window.orderBy("row")),
        )
        .withColumn("cells", F.transform("runs", _assign_to_header))
        .select(
            *FILE_METADATA_COLUMNS,
            "page_number",
            F.col("line_number").cast("int").alias("line_number"),
            *map(_get_text_by_header, columns),
            "problem",
            F.when(F.isnotnull("problem"), F.array_join("runs.text", " ")).alias(
                "text"
            ),
        )
    )


FREE_LAYOUT_CARD_PDFS = FileFormat(
    CARD_PDFS.name,
    CARD_PDFS.suffix,
    CARDS.columns,
    partial(find_tables, columns=CARDS.columns),
)


def extract_free_layout_pdfs(
    spark: SparkSession, folder: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Extract card tables from the delivered PDFs, including ruled, wrapped or compressed pages.

    Unreadable files and text outside any table row are listed in ``card_pdf_files_problems``.
    """
    return PackedFileSource(spark, folder, FREE_LAYOUT_CARD_PDFS).read(
        warehouse or Warehouse(spark)
    )
