"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillstar.storage.location import Location, TemporaryFolder

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create an empty folder on shared storage that is deleted on application exit."""
    return TemporaryFolder(
        Location(spark, _shared_folder(spark)), f"tillstar-{purpose}"
    )


def _round_trip_parquet(folder: Location, frame: DataFrame) -> DataFrame:
    frame.write.parquet(folder.uri, mode="append")
    return folder.spark.read.schema(frame.schema).parquet(folder.uri)


def materialise(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it is computed only once.

    This truncates lineage, survives executor loss, and gives the optimiser accurate size stats.
    """
    return _round_trip_parquet(create_scratch_folder(frame.sparkSession, "step"), frame)


@contextmanager
def temporary_copy(spark: SparkSession, frame: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialise``, but delete the copy on context exit, for long-running applications."""
    folder = create_scratch_folder(spark, "step")
    try:
        yield _round_trip_parquet(folder, frame)
    finally:
        folder.discard()
