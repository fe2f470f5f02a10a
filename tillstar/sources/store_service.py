"""Fetch store records from an unreliable API that returns one store per request."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.documents import field_types, parse_document
from tillstar.operators.frames import union_by_name
from tillstar.operators.skew import lookup
from tillstar.schema import INPUT_SCHEMAS, STORES
from tillstar.sources.extracts import Extract, read_table, table_location
from tillstar.sources.http import HttpClient
from tillstar.storage.scratch import materialise
from tillstar.storage.warehouse import Warehouse

RECORDS_TABLE = "store_records"
FAILED_FETCHES_TABLE = "store_numbers_unanswered"
FIELDS = tuple(name for name in INPUT_SCHEMAS[STORES.extract] if name != "row_index")

ALL_STORE_NUMBERS = range(-(2**63), 2**63)


class StoreService(Protocol):
    """An interface for requesting store records by store number."""

    def found(self) -> bool:
        """Return whether the service is available."""

    def first_number(self) -> int | None:
        """Return the smallest store number, or None if there are no stores."""

    def portions(self, numbers: range) -> list[range]:
        """Split the requested store numbers into batches; progress is saved after each batch."""

    def answers(
        self, numbers: range, existing_df: DataFrame | None = None
    ) -> DataFrame:
        """Return responses for stores not in ``existing_df``; ``response_id`` orders attempts."""


def _in_store_range(numbers: range) -> Column:
    return F.col("store_number").between(numbers.start, numbers.stop - 1)


def _exclude_known_stores(df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    if existing_df is None:
        return df
    return lookup(df, existing_df.select("store_number"), "store_number", "left_anti")


@dataclass(frozen=True)
class RecordedService:
    """A store service that replays the responses logged in an extracts folder."""

    spark: SparkSession
    folder: str

    def log(self) -> DataFrame:
        return read_table(self.spark, self.folder, "store_responses")

    def found(self) -> bool:
        return table_location(self.spark, self.folder, "store_responses").exists()

    def first_number(self) -> int | None:
        return self.log().agg(F.min("store_number")).first()[0]

    def portions(self, numbers: range) -> list[range]:
        return [numbers]

    def answers(
        self, numbers: range, existing_df: DataFrame | None = None
    ) -> DataFrame:
        return _exclude_known_stores(
            self.log().filter(_in_store_range(numbers)), existing_df
        )


@dataclass(frozen=True)
class LiveService:
    """A client for the live store API.

    Attributes:
        count_url: Endpoint that returns the store count in the ``number_stores`` field.
        record_url: URL template for a single store, with a ``{store_number}`` placeholder.
        connections: Maximum number of concurrent requests.
        portion_size: Number of stores per batch; progress is saved after each batch.
    """

    spark: SparkSession
    count_url: str
    record_url: str
    client: HttpClient = field(default_factory=HttpClient)
    connections: int = 8
    portion_size: int = 100_000

    def count(self) -> int:
        return int(self.client.fetch(self.count_url)["number_stores"])

    def found(self) -> bool:
        return self.count() >= 0

    def first_number(self) -> int | None:
        return 0 if self.count() else None

    def portions(self, numbers: range) -> list[range]:
        valid_numbers = range(max(numbers.start, 0), min(numbers.stop, self.count()))
        offsets = range(0, max(len(valid_numbers), 1), self.portion_size)
        return [
            valid_numbers[offset : offset + self.portion_size] for offset in offsets
        ]

    def answers(
        self, numbers: range, existing_df: DataFrame | None = None
    ) -> DataFrame:
        client = self.client
        url_template = self.record_url
        schema = pa.schema(
            {
                "store_number": pa.int64(),
                "response_id": pa.int64(),
                "status_code": pa.int32(),
                "response_body": pa.binary(),
            }
        )

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [
                    dict(
                        zip(
                            schema.names,
                            (store_number, attempt, *response),
                            strict=True,
                        )
                    )
                    for store_number in batch["store_number"].to_pylist()
                    for attempt, response in enumerate(
                        client.attempts(url_template.format(store_number=store_number))
                    )
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

        pending_df = _exclude_known_stores(
            self.spark.range(numbers.start, numbers.stop).toDF("store_number"),
            existing_df,
        )
        responses_df = pending_df.repartition(
            self.connections, "store_number"
        ).mapInArrow(
            fetch_partition,
            "store_number long, response_id long, status_code int, response_body binary",
        )
        # Materialise immediately so that downstream actions don't resend the requests.
        return materialise(
            responses_df.withColumn("response_body", F.make_valid_utf8("response_body"))
        )


def _parse_record(body: Column) -> Column:
    return parse_document(body, "map<string,string>")


def is_valid_response() -> Column:
    """Return whether a response has status 200 and its entire body is a well-formed JSON object."""
    return (F.col("status_code") == 200) & _parse_record(
        F.col("response_body")
    ).isNotNull()


def get_first_valid_records(responses_df: DataFrame) -> DataFrame:
    """Return the first valid ``record`` per ``store_number`` and the ``attempts`` it took.

    ``record`` is null for stores with no valid response.
    """
    key = "store_number"
    response_id = F.col("response_id")
    body = F.col("response_body")
    first_success_df = (
        responses_df.filter(is_valid_response())
        .groupBy(key)
        .agg(F.min(response_id).alias("success"))
    )
    return (
        lookup(responses_df, first_success_df, key, "left", identity=["response_id"])
        .filter(F.isnull("success") | (response_id <= F.col("success")))
        .groupBy(key)
        .agg(
            F.count("*").cast("int").alias("attempts"),
            F.max(F.when(response_id == F.col("success"), body)).alias("record"),
        )
    )


def fetch_missing(
    service: StoreService, warehouse: Warehouse, numbers: range = ALL_STORE_NUMBERS
) -> DataFrame:
    """Fetch the stores missing from the warehouse, and return all records in the range.

    Records accumulate in ``store_records``, so an interrupted fetch resumes where it left off.
    Stores without a valid response are listed in ``store_numbers_unanswered`` and retried on the
    next run.
    """
    for batch in service.portions(numbers):
        existing_df = (
            warehouse.read(RECORDS_TABLE)
            if RECORDS_TABLE in warehouse.tables()
            else None
        )
        results_df = get_first_valid_records(service.answers(batch, existing_df))
        fetched, failed = warehouse.stage_split(
            RECORDS_TABLE, results_df, F.isnotnull("record")
        )
        failed = failed.only("store_number", "attempts")
        if existing_df is not None:
            other_failures_df = warehouse.read(FAILED_FETCHES_TABLE).filter(
                ~_in_store_range(batch)
            )
            failed = warehouse.stage(
                FAILED_FETCHES_TABLE,
                union_by_name([other_failures_df, warehouse.scan(failed)]),
            )
        warehouse.publish(
            {
                RECORDS_TABLE: warehouse.extended(RECORDS_TABLE, fetched),
                FAILED_FETCHES_TABLE: failed,
            }
        )
    return warehouse.read(RECORDS_TABLE).filter(_in_store_range(numbers))


def flatten_records(records_df: DataFrame) -> DataFrame:
    """Flatten each JSON ``record`` into one string column per known store field."""
    fields = [F.col("record")[name].alias(name) for name in FIELDS]
    parsed_df = records_df.withColumn("record", _parse_record(F.col("record")))
    return parsed_df.select("store_number", "attempts", *fields)


@dataclass(frozen=True)
class StoreServiceSource:
    """A source backed by the store service.

    A resumable load saves fetched records in its draft warehouse. Other loads refetch everything.
    """

    service: StoreService

    def found(self) -> bool:
        return self.service.found()

    def has_rows(self) -> bool:
        first_number = self.service.first_number()
        if first_number is None:
            return False
        result_df = get_first_valid_records(
            self.service.answers(range(first_number, first_number + 1))
        )
        return not result_df.dropna(subset="record").isEmpty()

    def extract(self, warehouse: Warehouse) -> Extract:
        checkpoint_warehouse = (
            warehouse if warehouse.is_draft else Warehouse(warehouse.spark)
        )
        records_df = flatten_records(
            fetch_missing(self.service, checkpoint_warehouse)
        ).select(*FIELDS)
        failed = warehouse.stage(
            FAILED_FETCHES_TABLE, checkpoint_warehouse.read(FAILED_FETCHES_TABLE)
        )
        return Extract(records_df, {FAILED_FETCHES_TABLE: failed})


def fetch_store_records(
    spark: SparkSession,
    folder: str,
    *,
    numbers: range = ALL_STORE_NUMBERS,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the raw record from each store's first valid response, with its attempt count.

    A rerun against the same warehouse fetches only the stores that are still missing.
    """
    service = RecordedService(spark, folder)
    return flatten_records(
        fetch_missing(service, warehouse or Warehouse(spark), numbers)
    )


def store_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift: count store records by field and JSON type, including missing fields."""
    records_df = get_first_valid_records(RecordedService(spark, folder).log()).dropna(
        subset="record"
    )
    # Append a null entry to each record so that the same pass computes the total record count.
    entries = F.concat(field_types(F.col("record")), F.array(F.lit(None)))
    counts_df = materialise(
        records_df.select(F.inline(entries))
        .groupBy("field_name", "json_type")
        .agg(F.count("*").alias("n_records"))
    )
    present_df = counts_df.dropna(subset="field_name")
    total_records = (
        counts_df.filter(F.isnull("field_name")).select("n_records").scalar()
    )
    missing_df = (
        present_df.groupBy("field_name")
        .agg(F.sum("n_records").alias("n_present"))
        .select(
            "field_name",
            F.lit("missing").alias("json_type"),
            (total_records - F.col("n_present")).alias("n_records"),
        )
    )
    return union_by_name([present_df, missing_df.filter(F.col("n_records") > 0)])
