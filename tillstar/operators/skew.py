"""Skew-aware many-to-one joins using broadcasting or key salting."""

from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.operators.frames import fits_broadcast
from tillstar.session import get_shuffle_partitions
from tillstar.storage.scratch import materialise

# Rows sampled per shuffle task to estimate the key distribution. A key is hot if it exceeds half
# an average partition. Salt buckets are much smaller, so several can safely share a partition.
SAMPLES_PER_TASK = 100
HOT_KEY_SAMPLE_THRESHOLD = 50
SAMPLES_PER_SALT_BUCKET = 4


def probe(frame: DataFrame, wanted: int, total: int) -> DataFrame:
    """Randomly sample approximately ``wanted`` rows from a DataFrame of ``total`` rows.

    Samples only affect partitioning; results are always computed from the full data.
    """
    return frame.sample(min(1.0, wanted / max(total, 1)), seed=0)


class HotKeyDetector:
    """Lazily detects hot keys in ``columns`` in one pass, ignoring columns missing from ``rows``.

    A hot key exceeds half an average partition, so a column has at most about two per shuffle
    task, regardless of data size. This bounds the data collected to the driver and broadcast.
    """

    def __init__(self, rows: DataFrame, columns: Sequence[str]) -> None:
        self.rows = rows
        self.columns = [name for name in columns if name in rows.columns]

    @cached_property
    def _found(self) -> pa.Table:
        sample_size = SAMPLES_PER_TASK * get_shuffle_partitions(self.rows.sparkSession)
        group_keys = [
            F.when(F.col("probed") == name, F.col(name)).alias(name)
            for name in self.columns
        ]
        return (
            probe(self.rows.select(self.columns), sample_size, self.rows.count())
            .withColumn("probed", F.explode(F.lit(self.columns)))
            .groupBy("probed", *group_keys)
            .count()
            .filter(F.col("count") > HOT_KEY_SAMPLE_THRESHOLD)
            .withColumn(
                "slices", (F.col("count") / SAMPLES_PER_SALT_BUCKET).cast("int")
            )
            .toArrow()
        )

    def findings(self) -> dict[str, Any]:
        """Return the hot keys and the shuffle partition count they apply to as a plain dict."""
        return {
            "tasks": get_shuffle_partitions(self.rows.sparkSession),
            "hot": self._found.to_pylist(),
        }

    def adopt(self, findings: Mapping[str, Any]) -> None:
        """Skip sampling by reusing ``findings`` for these rows if the partition count matches."""
        if findings["tasks"] == get_shuffle_partitions(self.rows.sparkSession):
            key_schema = to_arrow_schema(self.rows.select(self.columns).schema)
            schema = pa.schema(
                [("probed", pa.string()), *key_schema, ("slices", pa.int32())]
            )
            self._found = pa.Table.from_pylist(findings["hot"], schema)

    def hot_keys(self, column: str) -> pa.Table:
        """Return each ``hot_key`` in a column with its salt bucket count (``slices``)."""
        column_hot_keys = self._found.filter(pc.equal(self._found["probed"], column))
        return column_hot_keys.select([column, "slices"]).rename_columns(
            ["hot_key", "slices"]
        )

    def may_be_flooded(self, columns: Sequence[str]) -> bool:
        """Return whether the composite key formed by ``columns`` may have hot values."""
        if set(columns) <= set(self.columns):
            return all(self.hot_keys(name).num_rows for name in columns)
        row_hash_detector = HotKeyDetector(
            self.rows.select(F.xxhash64(*columns).alias("row")), ["row"]
        )
        return row_hash_detector.may_be_flooded(["row"])


SkewHint = DataFrame | HotKeyDetector


def _as_hot_key_detector(guide: SkewHint, key: str) -> HotKeyDetector:
    return guide if isinstance(guide, HotKeyDetector) else HotKeyDetector(guide, [key])


class KeySalter:
    """Salts hot join keys to spread their rows across tasks.

    If there are no hot keys, both sides of the join are left unchanged.

    Args:
        guide: A DataFrame with the same key distribution as the many side, ideally a plain scan,
            or a ``HotKeyDetector`` for one.
        key: The join key.
        how: The join type. Null keys are also salted if the join keeps unmatched rows.

    Attributes:
        columns: The join keys for the salted and replicated sides.
    """

    def __init__(self, guide: SkewHint, key: str, how: str = "inner") -> None:
        hot_keys = _as_hot_key_detector(guide, key).hot_keys(key)
        self._key = key
        self._hot = hot_keys if how in ("left", "left_anti") else hot_keys.drop_null()
        self.is_needed = self._hot.num_rows > 0
        self.columns = [key, "salt"] if self.is_needed else [key]

    def _salted(self, frame: DataFrame, salt: Column) -> DataFrame:
        if not self.is_needed:
            return frame
        hot_keys_df = F.broadcast(frame.sparkSession.createDataFrame(self._hot))
        return (
            frame.join(
                hot_keys_df, F.col(self._key).eqNullSafe(F.col("hot_key")), "left"
            )
            .fillna({"slices": 1})
            .withColumn("salt", salt)
            .drop("hot_key", "slices")
        )

    def scatter(self, many: DataFrame, identity: Sequence[str]) -> DataFrame:
        """Assign each row a deterministic ``salt`` so that task retries pick the same bucket."""
        return self._salted(
            many, F.pmod(F.xxhash64(*identity), F.col("slices")).cast("int")
        )

    def replicate(self, one: DataFrame) -> DataFrame:
        """Replicate each row once per ``salt`` value of its key."""
        return self._salted(one, F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))


def lookup(
    many: DataFrame,
    one: DataFrame,
    key: str,
    how: str = "inner",
    *,
    guide: SkewHint | None = None,
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Join a DataFrame to a lookup table that has at most one row per key.

    The lookup table is broadcast if it fits. Otherwise this is a shuffle join with hot keys salted.

    Args:
        how: 'inner', 'left', 'left_semi' or 'left_anti'.
        guide: A cheaper DataFrame with the same key distribution as ``many``.
        identity: Columns that distinguish rows with the same key. Defaults to all columns.
    """
    if fits_broadcast(one):
        # The hint prevents adaptive query execution from switching to an unsalted shuffle join.
        return many.join(F.broadcast(one), key, how)
    salter = KeySalter(many if guide is None else guide, key, how)
    salted_df = salter.scatter(many, identity or many.columns)
    return salted_df.join(salter.replicate(one), salter.columns, how).drop("salt")


def lookup_and_deduplicate(
    many: DataFrame,
    one: DataFrame,
    key: str,
    how: str = "inner",
    *,
    guide: SkewHint | None = None,
    identity: Sequence[str],
) -> DataFrame:
    """Join as in ``lookup`` and drop duplicate rows.

    Duplicates share a join key, so the join's shuffle and sort already co-locate them. This avoids
    the extra shuffle of a separate ``distinct``.

    Args:
        identity: Columns that, together with the join key, identify duplicate rows.
    """
    if fits_broadcast(one):
        return many.join(F.broadcast(one), key, how).distinct()
    guide = _as_hot_key_detector(many if guide is None else guide, key)
    salter = KeySalter(guide, key, how)
    if salter.is_needed and guide.may_be_flooded([key, *identity]):
        # Duplicates get the same salt, so heavily duplicated rows need map-side deduplication first.
        return lookup(materialise(many.distinct()), one, key, how, identity=identity)
    window = Window.partitionBy(*salter.columns).orderBy(*identity)
    return (
        salter.scatter(many, identity)
        .withColumn("is_first", F.row_number().over(window) == F.rank().over(window))
        .filter("is_first")
        .join(salter.replicate(one), salter.columns, how)
        .drop("salt", "is_first")
    )
