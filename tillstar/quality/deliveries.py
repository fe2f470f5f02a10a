"""Audits of supplier deliveries: empty files, duplicate files and failed requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.frames import union_with_source_label, ensure_min_parallelism
from tillstar.operators.skew import lookup
from tillstar.sources.card_pdfs import CARD_PDFS
from tillstar.sources.extracts import read_table
from tillstar.sources.files import FileFormat
from tillstar.sources.product_csv import PRODUCT_CSV
from tillstar.sources.sale_time_json import SALE_TIME_JSON
from tillstar.sources.store_service import RecordedService, is_valid_response
from tillstar.storage.scratch import materialise


def _count_records_per_file(files_df: DataFrame, file_format: FileFormat) -> DataFrame:
    parsed_df = file_format.parse(ensure_min_parallelism(files_df, "file_id"))
    return parsed_df.groupBy("file_id").agg(
        F.count_if(F.isnull("problem")).alias("n_records")
    )


def audit_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """List every delivered file with its count of parseable records, and flag duplicate files.

    ``copy_of`` is the earliest file received with identical content; it is null for that original.
    """
    formats = (CARD_PDFS, PRODUCT_CSV, SALE_TIME_JSON)
    file_dfs = {fmt: read_table(spark, folder, fmt.name) for fmt in formats}
    counts_df = union_with_source_label(
        {fmt.name: _count_records_per_file(file_dfs[fmt], fmt) for fmt in formats}
    )

    # Hash each file body so that only its digest is shuffled.
    summary_columns = [
        F.octet_length("file_body").cast("bigint").alias("n_bytes"),
        F.sha2("file_body", 256).alias("digest"),
    ]
    metadata_df = materialise(
        union_with_source_label(
            {
                fmt.name: file_dfs[fmt].select("*", *summary_columns).drop("file_body")
                for fmt in formats
            }
        ).withColumn("digest", F.concat("table_name", "digest"))
    )
    first_id = F.min(F.struct("received_at", "file_id"))["file_id"].alias("first_id")
    return (
        lookup(
            metadata_df, metadata_df.groupBy("digest").agg(first_id), "digest", "left"
        )
        .join(counts_df, ["table_name", "file_id"], "left")
        .select(
            "table_name",
            "file_id",
            "file_name",
            "n_bytes",
            F.coalesce("n_records", F.lit(0)).alias("n_records"),
            F.nullif("first_id", "file_id").alias("copy_of"),
        )
    )


def store_service_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Count store service responses and distinct store numbers by outcome.

    Outcomes are 'usable', 'no_answer', 'bad_body' (status 200 with an invalid body), or a non-200
    status such as 'status_429'.
    """
    status = F.col("status_code")
    outcome = (
        F.when(status.isNull(), "no_answer")
        .when(status != 200, F.concat(F.lit("status_"), status))
        .when(is_valid_response(), "usable")
        .otherwise("bad_body")
    )
    return (
        RecordedService(spark, folder)
        .log()
        .withColumn("outcome", outcome)
        .groupBy("outcome")
        .agg(
            F.count("*").alias("n_answers"),
            F.count_distinct("store_number").alias("n_numbers"),
        )
    )
