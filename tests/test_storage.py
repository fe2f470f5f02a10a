"""Tests for warehouse publishing and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparison import assert_same_rows
from tillstar.operators.changes import upsert_rows
from tillstar.storage.scratch import materialise, create_scratch_folder, temporary_copy


def test_staged_tables_are_invisible_until_published_atomically(spark, warehouse):
    staged = {name: warehouse.stage(name, spark.range(2)) for name in ("a", "b")}
    with pytest.raises(LookupError):
        warehouse.read("a")
    warehouse.publish(staged)
    assert warehouse.release_number() == 1
    assert set(warehouse.tables()) == {"a", "b"}


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    old_df = warehouse.replace("a", spark.range(1))
    new_df = warehouse.replace("a", spark.range(5, 6))
    assert_same_rows(old_df, [(0,)])
    assert_same_rows(new_df, [(5,)])


def test_warehouse_resolves_latest_release(warehouse):
    for number in range(1, 12):
        warehouse.publish({}, {"number": number})
        assert warehouse.release_number() == warehouse.notes()["number"] == number


def test_upsert_preserves_columns_from_both_schemas(spark):
    target_df = spark.range(3).selectExpr("id", "'x' AS old")
    updates_df = spark.range(2, 4).selectExpr("id", "'y' AS new")
    merged_df = upsert_rows(target_df, updates_df, ["id"]).select("id", "old", "new")
    assert_same_rows(
        merged_df, [(0, "x", None), (1, "x", None), (2, None, "y"), (3, None, "y")]
    )


def test_compaction_preserves_rows_and_leaves_old_folder_unreferenced(spark, warehouse):
    original_df = warehouse.replace("a", spark.range(0, 8, numPartitions=4))
    (old_path,) = warehouse.tables()["a"].paths
    warehouse.compact("a")
    assert len(warehouse.read("a").inputFiles()) == 1
    assert_same_rows(warehouse.read("a"), original_df)
    assert warehouse.unused_folders(keep=2) == []
    assert warehouse.unused_folders(keep=1) == [(warehouse.root / old_path).uri]


def test_materialise_writes_to_checkpoint_dir(spark):
    files = materialise(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=cluster_context, conf={}), "step"
        )


def test_temporary_copy_is_deleted_on_context_exit(spark):
    with temporary_copy(spark, spark.range(3)) as df:
        folder = Path(df.inputFiles()[0].removeprefix("file://")).parent
        assert folder.exists() and df.count() == 3
    assert not folder.exists() and folder.parent.exists()
