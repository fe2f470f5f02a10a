"""Read sale times from column-oriented or record-oriented JSON documents."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.documents import parse_document
from tillstar.schema import FILE_METADATA_COLUMNS
from tillstar.sources.extracts import SOURCE_COLUMN_RENAMES
from tillstar.sources.files import PackedFileSource, FileFormat
from tillstar.storage.warehouse import Warehouse

DOCUMENT_FIELDS = ("timestamp", "month", "year", "day", "time_period", "date_uuid")
COLUMNS = tuple(SOURCE_COLUMN_RENAMES.get(name, name) for name in DOCUMENT_FIELDS)

_JSON_OBJECT_SCHEMA = "map<string,string>"


def _build_labelled_row(label: Column, values: Column) -> Column:
    return F.struct(label.alias("row_label"), values.alias("values"))


def _parse_record_oriented(records: Column, fields: Sequence[str]) -> Column:
    """Convert ``[{field: value}]`` to rows labelled by index; null unless all items are objects."""

    def build_row(record: Column, index: Column) -> Column:
        return _build_labelled_row(
            index.cast("string"), F.array(*[record[name] for name in fields])
        )

    return F.when(F.forall(records, F.isnotnull), F.transform(records, build_row))


def _parse_column_oriented(columns: Column, fields: Sequence[str]) -> Column:
    """Convert ``{field: {label: value}}`` to a row per label; null unless all fields are objects."""
    labels = F.array_distinct(F.flatten(F.transform(F.map_values(columns), F.map_keys)))
    empty_array = F.array().cast("array<string>")
    rows = F.map_from_entries(
        F.transform(labels, lambda label: _build_labelled_row(label, empty_array))
    )
    # Map lookups take linear time, whereas map_zip_with hashes the keys.
    for name in fields:
        column = F.coalesce(columns[name], F.create_map().cast(_JSON_OBJECT_SCHEMA))
        rows = F.map_zip_with(
            rows, column, lambda _, row, value: F.concat(row, F.array(value))
        )
    labelled_rows = F.map_values(F.transform_values(rows, _build_labelled_row))
    return F.when(F.forall(F.map_values(columns), F.isnotnull), labelled_rows)


def parse_sale_time_json(
    files: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse each document into string columns, detecting its layout from the first character."""
    body = F.col("file_body")
    columns = (*COLUMNS, *extra_columns)
    is_array = body.rlike(r"\A\s*\[")
    parsed_by_layout = {
        "records": F.when(
            is_array, parse_document(body, f"array<{_JSON_OBJECT_SCHEMA}>")
        ),
        "columns": F.when(
            ~is_array, parse_document(body, f"map<string,{_JSON_OBJECT_SCHEMA}>")
        ),
    }
    fields = (*DOCUMENT_FIELDS, *extra_columns)
    rows = F.coalesce(
        _parse_record_oriented(F.col("records"), fields),
        _parse_column_oriented(F.col("columns"), fields),
    )
    error = F.when(body.isNull(), "no_body").when(F.isnull("rows"), "not_a_json_table")
    return (
        files.withColumns(parsed_by_layout)
        .withColumn("rows", rows)
        .withColumn("problem", error)
        .select(*FILE_METADATA_COLUMNS, "problem", F.inline_outer("rows"))
        .filter(F.isnotnull("problem") | F.isnotnull("row_label"))
        .select(
            *FILE_METADATA_COLUMNS,
            "row_label",
            *[F.get("values", index).alias(name) for index, name in enumerate(columns)],
            "problem",
        )
    )


def sale_time_format(extra_columns: Sequence[str] = ()) -> FileFormat:
    """Build the format for sale-time documents, including any ``extra_columns``."""
    parse = partial(parse_sale_time_json, extra_columns=extra_columns)
    return FileFormat("sale_time_files", ".json", (*COLUMNS, *extra_columns), parse)


SALE_TIME_JSON = sale_time_format()


def read_sale_time_json(
    spark: SparkSession, folder: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read all delivered sale-time documents as one table of string columns.

    Unreadable files produce no rows; they are listed in ``sale_time_files_problems``.
    """
    return PackedFileSource(spark, folder, SALE_TIME_JSON).read(
        warehouse or Warehouse(spark)
    )
