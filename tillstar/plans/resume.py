"""Resumable warehouse loads with per-table checkpoints."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.frames import union_with_source_label
from tillstar.plans.loads import (
    AUDIT_TABLE,
    DEFAULT_OPTIONS,
    LoadOptions,
    Staged,
    publish_load,
    stage_table,
)
from tillstar.schema import CARDS, PRODUCTS, STAR_TABLES, STORES, USERS, Table
from tillstar.session import run_concurrently
from tillstar.sources.catalogue import Sources, get_initial_sources
from tillstar.storage.warehouse import Warehouse


class ResumableLoad:
    """A single run of the load identified by ``load_id``.

    Each completed table is checkpointed in a draft that is not visible to warehouse readers. A
    later run reuses the checkpointed tables and restages the rest, so files left by an incomplete
    table are never read.
    """

    def __init__(
        self,
        load_id: str,
        sources: Sources,
        warehouse: Warehouse,
        options: LoadOptions = DEFAULT_OPTIONS,
    ) -> None:
        self._sources = sources
        self._warehouse = warehouse
        self._options = options
        self._progress = warehouse.draft(load_id)
        self._receipt = f"published_load/{load_id}"
        self._run = self._progress.notes().get("runs", 0) + 1

    def finished_in_run(self, table: Table) -> int | None:
        """Return the 1-based number of the run that completed a table, or None if incomplete."""
        return self._progress.notes().get(table.name, {}).get("run")

    def write(self, table: Table) -> Staged:
        """Stage a table's files. A restart ignores them until they are checkpointed."""
        return stage_table(table, self._sources[table], self._progress, self._options)

    def complete(self, tables: Iterable[Table]) -> None:
        """Stage and checkpoint the given tables, skipping any that are already complete."""

        def write_and_checkpoint(table: Table) -> None:
            staged = self.write(table)
            note = {
                **staged.notes[table.name],
                "run": self._run,
                "parts": list(staged.tables),
            }
            self._progress.publish(staged.tables, {table.name: note})

        pending = [table for table in tables if self.finished_in_run(table) is None]
        if pending:
            self._progress.publish({}, {"runs": self._run})
            run_concurrently(self._warehouse.spark, write_and_checkpoint, pending)

    def finish(self, tables: Sequence[Table] = STAR_TABLES) -> DataFrame:
        """Complete the tables, publish them together and return the audit table. Idempotent."""
        if self._receipt in self._warehouse.notes():
            return self._warehouse.read(AUDIT_TABLE)
        self.complete(tables)
        checkpointed = self._progress.tables()
        progress = self._progress.notes()
        notes = {table.name: progress[table.name] for table in tables}
        parts = {
            name: checkpointed[name]
            for note in notes.values()
            for name in note["parts"]
        }
        return publish_load(
            Staged(parts, {**notes, self._receipt: True}), self._warehouse
        )


def resume_star_load(
    spark: SparkSession, folder: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Simulate an interrupted star schema load, resume it and verify the result.

    The first run completes three tables and stages a fourth without checkpointing it. Returns one
    row per table with the run that completed it and its published row and distinct key counts.
    """
    warehouse = warehouse or Warehouse(spark)
    sources = get_initial_sources(spark, folder)
    load_id = "recovery-rehearsal"

    interrupted_load = ResumableLoad(load_id, sources, warehouse)
    interrupted_load.complete([USERS, CARDS, STORES])
    if interrupted_load.finished_in_run(PRODUCTS) is None:
        interrupted_load.write(PRODUCTS)

    resumed_load = ResumableLoad(load_id, sources, warehouse)
    resumed_load.finish()
    return union_with_source_label(
        {
            table.name: warehouse.read(table.name).agg(
                F.lit(resumed_load.finished_in_run(table)).alias("finished_in_run"),
                F.count("*").alias("rows_published"),
                F.count_distinct(table.key).alias("distinct_keys"),
            )
            for table in STAR_TABLES
        }
    )
