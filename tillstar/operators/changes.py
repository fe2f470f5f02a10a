"""Working out what a delivery changes in a table that has one row per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Where a merged row came from. The pair also ranks rival rows: the greater one wins.
PROVENANCE = {"source_received_at": "timestamp_ntz", "source_file_id": "bigint"}


def _packed(rows: DataFrame, key: str, name: str) -> DataFrame:
    return rows.select(
        key, F.struct(*[c for c in rows.columns if c != key]).alias(name)
    )


def differences(
    old: DataFrame, new: DataFrame, key: str, decimals: Mapping[str, int] | None = None
) -> DataFrame:
    """The keys on which two versions of a table differ, nulls equalling nulls.

    Args:
        decimals: For some numeric columns, the places to which they are compared.

    Returns:
        The key, its ``change_type``, an array of the ``changed_columns`` in alphabetical order, and
        the structs ``old`` and ``new``, each null where that version lacks the key.
    """

    def name_if_changed(name: str) -> Column:
        before = F.col("old")[name]
        after = F.col("new")[name]
        if decimals and name in decimals:
            before = F.round(before, decimals[name])
            after = F.round(after, decimals[name])
        return F.when(~before.eqNullSafe(after), name)

    compared = sorted(name for name in old.columns if name != key)
    changed = F.array_compact(F.array(*map(name_if_changed, compared)))
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(F.array_size("changed_columns") > 0, "changed")
    )
    return (
        _packed(old, key, "old")
        .join(_packed(new, key, "new"), key, "full")
        .withColumn("changed_columns", changed)
        .withColumn("change_type", change_type)
        .dropna(subset="change_type")
    )


def upserted(stored: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A table in which ``rows`` replace those with the same key or are added.

    A column that only one side has is null in the other. ``rows`` should be cheap to scan again.
    """
    return rows.unionByName(
        stored.join(rows, list(keys), "left_anti"), allowMissingColumns=True
    )


def latest_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Of each key's rows, the one with the greatest ``PROVENANCE``; a row without any loses."""
    others = [name for name in rows.columns if name != key and name not in PROVENANCE]
    winner = F.max(F.struct(*PROVENANCE, *others)).alias("winner")
    return rows.groupBy(key).agg(winner).select(key, "winner.*").select(*rows.columns)


def newer_than_stored(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """The rows that no stored row of the same or a later ``PROVENANCE`` stands against."""
    if not set(PROVENANCE) <= set(stored.columns):
        return rows
    held = stored.dropna(subset=list(PROVENANCE)).select(
        key, F.struct(*PROVENANCE).alias("held")
    )
    is_newer = F.isnull("held") | (F.struct(*PROVENANCE) > F.col("held"))
    return rows.join(held, key, "left").filter(is_newer).select(*rows.columns)


def first_versions(
    rows: DataFrame, key: str, tracked: Sequence[str], version: str
) -> DataFrame:
    """The start of a history: every row as version 1, valid since ever and until further notice."""
    open_end = F.lit(None).cast("timestamp_ntz")
    return rows.select(
        key,
        F.lit(1).alias(version),
        *tracked,
        open_end.alias("valid_from"),
        open_end.alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def version_changes(
    history: DataFrame,
    delivery: DataFrame,
    key: str,
    tracked: Sequence[str],
    version: str,
    moment: Column,
) -> DataFrame:
    """The rows that bring a history up to a complete delivery made at ``moment``.

    A current version is closed if its key is gone or differs in a tracked column. A new version is
    opened for a key that differs, is new or comes back. Applying a delivery twice adds nothing.
    """
    fields = [version, *tracked, "valid_from", "valid_to"]
    last, new = F.col("last"), F.col("new")
    is_open = last.isNotNull() & last["valid_to"].isNull()
    unchanged = is_open & F.struct(
        *[last[name].alias(name) for name in tracked]
    ).eqNullSafe(new)
    closed = F.when(is_open, last.withField("valid_to", moment))
    opened = F.when(
        new.isNotNull(),
        F.struct(
            F.coalesce(last[version] + 1, F.lit(1)).alias(version),
            *[new[name].alias(name) for name in tracked],
            moment.alias("valid_from"),
            F.lit(None).cast("timestamp_ntz").alias("valid_to"),
        ),
    )
    return (
        history.groupBy(key)
        .agg(F.max(F.struct(*fields)).alias("last"))
        .join(_packed(delivery.select(key, *tracked), key, "new"), key, "full")
        .filter(~unchanged)
        .select(key, F.inline(F.array_compact(F.array(closed, opened))))
        .withColumn("is_current", F.isnull("valid_to"))
    )
