"""Query interface that reports use to read and join the six star schema tables."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from functools import cache, cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import price_to_amount, multiply_amount
from tillstar.operators.changes import latest_per_key
from tillstar.operators.cleaning import clean, repair_values
from tillstar.operators.keys import drop_duplicates_and_conflicts
from tillstar.operators.skew import HotKeyDetector, lookup, lookup_and_deduplicate
from tillstar.operators.types import convert_types, filter_and_convert_types
from tillstar.schema import (
    FOREIGN_KEYS,
    ORDERS,
    PRODUCTS,
    SALE_TIMES,
    STAR_TABLES,
    Table,
)
from tillstar.session import run_concurrently
from tillstar.sources.extracts import read_table
from tillstar.storage.warehouse import Stored, Warehouse, get_pending_table_name

Columns = Sequence[Column | str]

# Order columns required by ``Star.priced``.
LINE_ITEM_COLUMNS = (PRODUCTS.key, "product_quantity")


class Star(ABC):
    """The six star schema tables, cleaned, typed and with unique keys."""

    @abstractmethod
    def table(self, table: Table) -> DataFrame:
        """Return the full table."""

    def outline(self, table: Table) -> DataFrame:
        """Return a plain scan that approximates the table's distribution, to plan partitions."""
        return self.table(table)

    @cached_property
    def order_keys(self) -> HotKeyDetector:
        """The hot key detector for orders, cached and shared by all joins."""
        return HotKeyDetector(self.outline(ORDERS), [ORDERS.key, *FOREIGN_KEYS])

    def orders(self, *columns: str) -> DataFrame:
        """Return one row per order, with ``level_0`` and the given columns."""
        return self.table(ORDERS).select(ORDERS.key, *columns)

    def _order_rows(self) -> DataFrame:
        """Return the orders using the cheapest plan. The result may contain duplicates."""
        return self.table(ORDERS)

    def _chosen(
        self, dimension: Table, columns: Columns, where: Column | None
    ) -> DataFrame:
        df = (
            self.table(dimension)
            if where is None
            else self.table(dimension).filter(where)
        )
        return df.select(dimension.key, *columns)

    def join(
        self,
        fact_df: DataFrame,
        dimension: Table,
        *columns: Column | str,
        where: Column | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Join dimension columns to order-level rows, filtering the dimension by ``where``.

        Prefer a plain join for orders already aggregated by the dimension key, as they no longer
        have hot keys.
        """
        return lookup(
            fact_df,
            self._chosen(dimension, columns, where),
            dimension.key,
            how,
            guide=self.order_keys,
            identity=[ORDERS.key] if ORDERS.key in fact_df.columns else None,
        )

    def orders_with(
        self,
        dimension: Table,
        *columns: Column | str,
        keep: Sequence[str] = (),
        where: Column | None = None,
        how: str = "inner",
    ) -> DataFrame:
        """Start a query by joining orders to a dimension, retaining the ``keep`` order columns."""
        orders_df = self.orders(dimension.key, *keep)
        return self.join(orders_df, dimension, *columns, where=where, how=how)

    def timed_orders(self, *columns: str) -> DataFrame:
        """Like ``orders``, but add ``date_timestamp`` and exclude orders without a sale time."""
        return self.orders_with(SALE_TIMES, "date_timestamp", keep=columns)

    def key_pairs(self, other: Table, dimension: Table, *columns: str) -> DataFrame:
        """Return the distinct non-null foreign key pairs in orders, with ``dimension`` columns.

        The ``dimension`` key must exist in its table; the ``other`` key may be an orphan.
        """
        return lookup_and_deduplicate(
            self._order_rows().select(dimension.key, other.key).dropna(),
            self._chosen(dimension, columns, None),
            dimension.key,
            guide=self.order_keys,
            identity=[other.key],
        )

    def sales_of(self, dimension: Table) -> DataFrame:
        """Return one row per sale and referenced dimension key, with ``date_timestamp``."""
        return self.key_pairs(dimension, SALE_TIMES, "date_timestamp")

    def priced(
        self, fact_df: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join orders to products, adding ``currency`` and the ``order_value`` amount."""
        unit_price = price_to_amount(F.col("product_price")).alias("unit_price")
        joined_df = self.join(
            fact_df, PRODUCTS, "currency", unit_price, *columns, how=how
        )
        order_value = multiply_amount("unit_price", F.col("product_quantity"))
        return joined_df.withColumn("order_value", order_value).drop("unit_price")

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name for ``spark.sql``."""
        for table in STAR_TABLES:
            self.table(table).createOrReplaceTempView(table.name)


class StoredStar(Star):
    """A star schema pinned to one warehouse release and isolated from later ones.

    Streamed rows that have not yet been compacted into a dimension are merged on read.

    Args:
        staged: Staged tables that override the published ones.
        orders: Orders that override the stored ones, such as an incoming batch.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        staged: Mapping[str, Stored] | None = None,
        orders: DataFrame | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._stored = {**warehouse.tables(), **(staged or {})}
        self._frames = {} if orders is None else {ORDERS: orders}
        stored_orders = self._stored.get(ORDERS.name) if orders is None else None
        self._orders_version = stored_orders and stored_orders.version

    def __contains__(self, table: Table) -> bool:
        return table in self._frames or table.name in self._stored

    def table(self, table: Table) -> DataFrame:
        if table not in self:
            raise LookupError(
                f"No table {table.name} is published in {self._warehouse.root.uri}."
            )
        if table not in self._frames:
            base = self._stored[table.name]
            pending = self._stored.get(get_pending_table_name(table.name))
            if pending:
                resolved_df = latest_per_key(
                    self._warehouse.scan(base + pending), table.key
                )
            else:
                resolved_df = self._warehouse.scan(base)
            self._frames[table] = resolved_df
        return self._frames[table]

    @cached_property
    def order_keys(self) -> HotKeyDetector:
        """The hot key detector, reusing published hot keys to plan joins without an orders scan."""
        detector = super().order_keys
        hot_keys = self._warehouse.notes().get(ORDERS.name, {}).get("hot_keys")
        if hot_keys and hot_keys["version"] == self._orders_version:
            detector.adopt(hot_keys)
        return detector

    def hot_keys_note(self) -> dict[str, Any]:
        """Return the ``hot_keys`` metadata to publish, valid only for this version of orders."""
        return {"version": self._orders_version, **self.order_keys.findings()}


class DerivedStar(Star):
    """The star schema that a load would publish, computed from the raw extracts at query time."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._raw = cache(lambda table: read_table(spark, folder, table.extract))
        self._outlines: dict[Table, DataFrame] = {}

    def _typed(self, table: Table) -> DataFrame:
        # Rows are deduplicated by key downstream, so cleaning can skip that shuffle.
        return filter_and_convert_types(
            clean(self._raw(table), table, keep_repeats=True), table
        )

    def table(self, table: Table) -> DataFrame:
        df = self._typed(table)
        return (
            df.distinct()
            if table is ORDERS
            else drop_duplicates_and_conflicts(df, [table.key])
        )

    def outline(self, table: Table) -> DataFrame:
        if table not in self._outlines:
            self._outlines[table] = convert_types(
                repair_values(self._raw(table), table), table
            )
        return self._outlines[table]

    def orders(self, *columns: str) -> DataFrame:
        # Rows with the same level_0 are exact duplicates, so shuffle only the requested columns.
        return self._order_rows().select(ORDERS.key, *columns).distinct()

    def _order_rows(self) -> DataFrame:
        return self._typed(ORDERS)

    def orders_with(
        self,
        dimension: Table,
        *columns: Column | str,
        keep: Sequence[str] = (),
        where: Column | None = None,
        how: str = "inner",
    ) -> DataFrame:
        # Deduplicate within the join to avoid an extra shuffle of all orders.
        return lookup_and_deduplicate(
            self._order_rows().select(ORDERS.key, dimension.key, *keep),
            self._chosen(dimension, columns, where),
            dimension.key,
            how,
            guide=self.order_keys,
            identity=[ORDERS.key],
        )


def open_star(spark: SparkSession, folder: str) -> Star:
    """Open a folder's published star schema, or derive one from its raw extracts."""
    stored_star = StoredStar(Warehouse(spark, folder))
    return (
        stored_star
        if any(table in stored_star for table in STAR_TABLES)
        else DerivedStar(spark, folder)
    )


def materialise_star(spark: SparkSession, folder: str) -> Star:
    """Like ``open_star``, but clean and store raw extracts once for reuse across queries."""
    star = open_star(spark, folder)
    if isinstance(star, StoredStar):
        return star
    warehouse = Warehouse(spark)
    ensure_published(warehouse, folder, STAR_TABLES)
    return StoredStar(warehouse)


def ensure_published(
    warehouse: Warehouse, folder: str, tables: Iterable[Table]
) -> None:
    """Bootstrap any of the given tables missing from the warehouse, from a folder's star schema."""
    published = warehouse.tables()
    missing = [table for table in tables if table.name not in published]
    if missing:
        star = open_star(warehouse.spark, folder)
        staged = run_concurrently(
            warehouse.spark,
            lambda table: warehouse.stage(table.name, star.table(table)),
            missing,
        )
        warehouse.publish({table.name: stored for table, stored in staged.items()})
