"""Read the product catalogue from CSV files."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.frames import union_by_name
from tillstar.operators.skew import lookup
from tillstar.schema import FILE_METADATA_COLUMNS
from tillstar.sources.extracts import SOURCE_COLUMN_RENAMES, Extract
from tillstar.sources.files import PackedFileSource, FileFormat
from tillstar.storage.location import Location
from tillstar.storage.scratch import materialise
from tillstar.storage.warehouse import Warehouse

HEADER = ",product_name,product_price,weight,category,EAN,date_added,uuid,removed,product_code"
COLUMNS = tuple(
    SOURCE_COLUMN_RENAMES.get(name, name) or "row_label" for name in HEADER.split(",")
)

# Placeholders that spreadsheets and statistics tools write for missing values in CSV files.
MISSING_VALUE_TOKENS = (
    "",
    "N/A",
    "n/a",
    "NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Quoting can only begin at the start of a field. Possessive quantifiers keep matching linear.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def _build_header(extra_columns: Sequence[str]) -> str:
    return ",".join([HEADER, *extra_columns])


def _file_name() -> Column:
    return F.col("_metadata.file_path").alias("file_name")


def _split_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),")
    )


def _value(text: Column) -> Column:
    return F.when(~text.isin(*MISSING_VALUE_TOKENS), text)


def _unquote_field(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'\A"|"\z|"(")', "$1")
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_product_csv(files: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Parse the records of each file whose header is ``HEADER`` followed by ``extra_columns``.

    Short records are padded with nulls. Those with too many fields are flagged and kept as text.
    """
    body = F.col("file_body")
    columns = (*COLUMNS, *extra_columns)
    file_error = (
        F.when(body.isNull(), "no_body")
        .when(
            ~body.rlike(rf"\A\Q{_build_header(extra_columns)}\E(?:\r?\n|\z)"),
            "wrong_header",
        )
        .alias("problem")
    )
    records = F.when(
        F.isnull("problem"), F.regexp_extract_all(body, F.lit(_RECORD_PATTERN), 0)
    )
    has_too_many_fields = F.array_size("values") > len(columns)
    return (
        files.select("*", file_error)
        .select(
            *FILE_METADATA_COLUMNS,
            "problem",
            F.posexplode_outer(records).alias("place", "record"),
        )
        .filter(F.isnotnull("problem") | (F.col("place") > 0))
        .withColumn(
            "values",
            F.transform(
                F.transform(_split_fields(F.col("record")), _unquote_field), _value
            ),
        )
        .select(
            *FILE_METADATA_COLUMNS,
            *[F.get("values", index).alias(name) for index, name in enumerate(columns)],
            F.when(has_too_many_fields, "too_many_fields")
            .otherwise(F.col("problem"))
            .alias("problem"),
            F.when(has_too_many_fields, F.col("record")).alias("text"),
        )
    )


def product_csv_format(extra_columns: Sequence[str] = ()) -> FileFormat:
    """Build the format for product files with ``extra_columns`` after the standard columns."""
    parse = partial(parse_product_csv, extra_columns=extra_columns)
    return FileFormat(
        "product_csv_files", ".csv", (*COLUMNS[1:], *extra_columns), parse
    )


PRODUCT_CSV = product_csv_format()


@dataclass(frozen=True)
class LargeProductCsv:
    """Product files that are too large to hold in memory, read through Spark's CSV source.

    Produces the same rows and errors as the default reader; header validation costs a second scan.
    If no field contains a line break, disable ``multi_line`` so that a single file can be split
    across tasks.
    """

    spark: SparkSession
    location: str
    multi_line: bool = True
    extra_columns: Sequence[str] = ()

    def _reader(self) -> DataFrameReader:
        pattern = PRODUCT_CSV.name_pattern
        return self.spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)

    def _refused_files(self) -> DataFrame:
        """Return the ``file_name`` of each file whose first line isn't the expected header."""
        lines_df = (
            self._reader().text(self.location).filter("_metadata.file_block_start = 0")
        )
        is_header = F.col("value") == _build_header(self.extra_columns)
        return (
            lines_df.select(
                _file_name(), "value", F.monotonically_increasing_id().alias("place")
            )
            .groupBy("file_name")
            .agg(F.min_by(is_header, "place").alias("has_header"))
            .filter(~F.col("has_header"))
            .select("file_name")
        )

    def _records(self) -> DataFrame:
        columns = (*COLUMNS, *self.extra_columns)
        raw_df = self._reader().csv(
            self.location,
            ", ".join(f"`{name}` string" for name in (*columns, "text")),
            header=True,
            escape='"',
            multiLine=self.multi_line,
            columnNameOfCorruptRecord="text",
        )
        has_too_many_fields = F.array_size(_split_fields(F.col("text"))) > len(columns)
        values = [_value(F.col(name)).alias(name) for name in columns]
        error = F.when(has_too_many_fields, "too_many_fields").alias("problem")
        records_df = raw_df.select(_file_name(), *values, error, "text")
        rejected_files_df = materialise(self._refused_files())
        accepted_df = lookup(records_df, rejected_files_df, "file_name", "left_anti")
        return union_by_name(
            [
                accepted_df,
                rejected_files_df.withColumn("problem", F.lit("wrong_header")),
            ]
        )

    def found(self) -> bool:
        return Location(self.spark, self.location).exists()

    def has_rows(self) -> bool:
        return not self._records().dropna(how="all", subset=list(COLUMNS)).isEmpty()

    def extract(self, warehouse: Warehouse) -> Extract:
        is_valid = F.isnull("problem")
        records, errors = warehouse.stage_split(
            PRODUCT_CSV.name, self._records(), is_valid
        )
        quarantine_tables = {
            PRODUCT_CSV.problem_table: errors.only("file_name", "problem", "text")
        }
        fields = product_csv_format(self.extra_columns).fields
        return Extract(warehouse.scan(records.only(*fields)), quarantine_tables)


def read_product_csv(
    spark: SparkSession, folder: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read the records of all delivered product files as string columns.

    Unreadable files and records with too many fields are listed in ``product_csv_files_problems``.
    """
    return PackedFileSource(spark, folder, PRODUCT_CSV).read(
        warehouse or Warehouse(spark)
    )
