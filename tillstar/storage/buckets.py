"""Bucketed storage of a large table's keys, for repeated joins with small batches."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillstar.session import get_shuffle_partitions
from tillstar.storage.location import Location


@contextmanager
def bucketed_keys(keys: DataFrame, home: Location) -> Iterator[DataFrame]:
    """Yield a key column as a bucketed table, so semi and anti joins shuffle only the other side.

    The buckets are written on first use, so ``home`` must change whenever the keys do. Retrying an
    interrupted write may leave duplicate keys.
    """
    spark, (key,) = keys.sparkSession, keys.columns
    table_name = f"tillstar_keys_{uuid.uuid4().hex}"
    num_buckets = get_shuffle_partitions(spark)
    folder = home / f"{num_buckets}_buckets"
    spark.sql(
        f"CREATE TABLE {table_name} ({keys.schema.toNullable().toDDL()}) USING parquet "
        f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {num_buckets} BUCKETS LOCATION {{folder}}",
        folder=folder.qualified(),
    )
    try:
        if not (folder / "_SUCCESS").exists():
            keys.repartition(num_buckets, key).write.insertInto(table_name)
        yield spark.table(table_name)
    finally:
        # The table is external, so dropping it doesn't delete its files.
        spark.sql(f"DROP TABLE {table_name}")
