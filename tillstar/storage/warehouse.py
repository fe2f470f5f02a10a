"""Named Parquet tables with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing its replacement and cannot span multiple
tables. Instead, every write is staged in a new folder under ``data/``, invisible to readers.
Publishing then adds a small manifest to ``releases/`` that lists the folders of each table.
Nothing is overwritten or deleted, so a job that fails at any point leaves the last release intact.

A warehouse supports one writer application at a time and any number of concurrent readers.
"""

import hashlib
import json
import threading
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstar.storage.location import Location
from tillstar.storage.scratch import create_scratch_folder

_PUBLISH_LOCK = threading.Lock()


def get_pending_table_name(name: str) -> str:
    """Return the name of the table that holds streamed rows not yet merged into ``name``."""
    return f"{name}_pending"


@dataclass(frozen=True)
class Stored:
    """A stored dataset: its file or folder paths, relative to the warehouse, and its schema."""

    paths: tuple[str, ...]
    schema: StructType

    @property
    def version(self) -> str:
        """A hash of the paths that identifies this version of the dataset."""
        return hashlib.sha256("\n".join(self.paths).encode()).hexdigest()

    def __add__(self, other: "Stored") -> "Stored":
        """Union two datasets and merge their schemas. Missing columns are read as null."""
        fields = {field.name: field for field in (*self.schema, *other.schema)}
        return Stored(self.paths + other.paths, StructType(list(fields.values())))

    def only(self, *columns: str) -> "Stored":
        """Return the same dataset projected to the given columns."""
        return Stored(self.paths, StructType([self.schema[name] for name in columns]))

    def staged_as(self, name: str) -> "Stored":
        """Return the subset of this dataset that was staged under ``name``."""
        return Stored(
            tuple(p for p in self.paths if p.startswith(f"data/{name}-")), self.schema
        )


class Warehouse:
    """Versioned tables under a root folder, which defaults to a temporary scratch folder."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        draft: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = (
            Location(spark, folder)
            if folder
            else create_scratch_folder(spark, "warehouse")
        )
        self.is_draft = draft is not None
        self._releases = self.root / (
            f"drafts/{draft}" if self.is_draft else "releases"
        )

    def draft(self, name: str) -> "Warehouse":
        """Open a separate release history over the same files, for checkpointing a long job."""
        return Warehouse(self.spark, self.root.uri, draft=name)

    def _release_file(self, number: int) -> Location:
        return self._releases / f"{number:010d}.json"

    def release_number(self) -> int:
        """Return the latest release number, or 0 if nothing has been published."""
        # Release numbers are contiguous, so an exponential search avoids listing the folder.
        latest, step = 0, 1
        while step:
            if self._release_file(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _release(self, number: int | None = None) -> dict[str, dict]:
        number = self.release_number() if number is None else number
        if number == 0:
            return {"tables": {}, "notes": {}}
        return json.loads(self._release_file(number).read_text())

    def tables(self, release: int | None = None) -> dict[str, Stored]:
        """Return the tables in a release, defaulting to the latest."""
        return {
            name: Stored(tuple(entry["paths"]), StructType.fromJson(entry["schema"]))
            for name, entry in self._release(release)["tables"].items()
        }

    def notes(self) -> dict[str, Any]:
        """Return the key-value metadata of the latest release."""
        return self._release()["notes"]

    def read(self, name: str) -> DataFrame:
        """Read a published table."""
        tables = self.tables()
        if name not in tables:
            raise LookupError(f"No table {name} is published in {self.root.uri}.")
        return self.scan(tables[name])

    def read_or_empty(self, name: str, like: DataFrame) -> DataFrame:
        """Read a published table, defaulting to an empty DataFrame with the schema of ``like``."""
        return self.scan(self.tables().get(name, Stored((), like.schema)))

    def scan(self, stored: Stored) -> DataFrame:
        """Read a stored dataset, whether or not it has been published."""
        paths = [(self.root / path).uri for path in stored.paths]
        if not paths:
            return self.spark.createDataFrame([], stored.schema).limit(0)
        return self.spark.read.schema(stored.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    @staticmethod
    def _new_path(name: str) -> str:
        return f"data/{name}-{uuid.uuid4().hex}"

    def stage(self, name: str, df: DataFrame) -> Stored:
        """Write a DataFrame without publishing it."""
        if not df.columns:
            return Stored((), df.schema)
        path = self._new_path(name)
        df.write.parquet((self.root / path).uri)
        return Stored((path,), df.schema)

    def stage_split(
        self, name: str, df: DataFrame, condition: Column
    ) -> tuple[Stored, Stored]:
        """Stage the rows that pass and fail ``condition`` as two datasets in a single write."""
        path = self._new_path(name)
        flagged_df = df.withColumn("passed", condition.eqNullSafe(True))
        flagged_df.write.partitionBy("passed").parquet((self.root / path).uri)
        partitions = (self.root / path).names()
        passed, failed = (
            Stored(
                (f"{path}/{partition}",) if partition in partitions else (), df.schema
            )
            for partition in ("passed=true", "passed=false")
        )
        return passed, failed

    def extended(self, name: str, staged: Stored) -> Stored:
        """Return the union of the published table, if it exists, and a staged dataset."""
        existing = self.tables().get(name)
        return existing + staged if existing else staged

    def publish(
        self, tables: Mapping[str, Stored], notes: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit the given tables and metadata as a new release.

        Replacing a table also drops its pending rows. Other tables are unchanged.
        """
        with _PUBLISH_LOCK:
            number = self.release_number()
            manifest = self._release(number)
            manifest["notes"].update(notes or {})
            for name, stored in tables.items():
                entry = {"paths": stored.paths, "schema": stored.schema.jsonValue()}
                manifest["tables"][name] = entry
                manifest["tables"].pop(get_pending_table_name(name), None)
            self._release_file(number + 1).create_text(json.dumps(manifest))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Stage and publish a single table, then read it back."""
        self.publish({name: self.stage(name, df)})
        return self.read(name)

    def compact(self, name: str) -> None:
        """Rewrite a table to compact the small files left by streaming writes or merges."""
        self.replace(name, self.read(name).hint("rebalance"))

    def unused_folders(self, keep: int) -> list[str]:
        """Return the data folders not referenced by any of the last ``keep`` releases.

        They are safe to delete only when no job is writing and no interrupted load needs resuming.
        """
        releases = range(self.release_number(), 0, -1)[:keep]
        retained = [
            stored for number in releases for stored in self.tables(number).values()
        ]
        referenced = {
            path.split("/")[1] for stored in retained for path in stored.paths
        }
        data_folder = self.root / "data"
        return [
            (data_folder / name).uri
            for name in data_folder.names()
            if name not in referenced
        ]
