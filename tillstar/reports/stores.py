"""Store reports: locations, staffing and sales performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import as_double, round_to_cents, total
from tillstar.functions.sales import sales_channel
from tillstar.operators.measures import grand_total, order_by_measure_desc
from tillstar.operators.skew import lookup
from tillstar.plans.star import LINE_ITEM_COLUMNS, Star, open_star
from tillstar.schema import STORES, WEB_STORE_TYPE
from tillstar.storage.scratch import materialise


def _count_physical_stores_by(star: Star, group_key: str) -> DataFrame:
    physical_stores = star.table(STORES).filter(F.col("store_type") != WEB_STORE_TYPE)
    counts = physical_stores.groupBy(group_key).agg(
        F.count("*").alias("total_number_of_stores")
    )
    return order_by_measure_desc(counts, "total_number_of_stores", group_key)


def stores_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Count physical stores per country, in descending order."""
    counts = _count_physical_stores_by(open_star(spark, folder), "country_code")
    return counts.withColumnRenamed("country_code", "country")


def top_store_country(spark: SparkSession, folder: str) -> DataFrame:
    """Find the country with the most physical stores."""
    counts = _count_physical_stores_by(open_star(spark, folder), "country_code")
    return counts.limit(1).withColumnRenamed("total_number_of_stores", "count")


def top_store_localities(
    spark: SparkSession, folder: str, *, top: int = 7
) -> DataFrame:
    """Find the localities with the most physical stores."""
    return _count_physical_stores_by(open_star(spark, folder), "locality").limit(top)


def staff_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Sum staff headcount per country, including the web store, in descending order."""
    stores = open_star(spark, folder).table(STORES)
    staff = stores.groupBy("country_code").agg(
        F.sum("staff_numbers").alias("total_staff_numbers")
    )
    columns = ("total_staff_numbers", "country_code")
    return order_by_measure_desc(staff.select(*columns), *columns)


def orders_per_store(star: Star) -> DataFrame:
    """Return each store that has orders, with its ``n_orders`` and ``units``.

    Aggregating before the join avoids skew by reducing the web store's orders to one row per task.
    """
    return (
        star.orders(STORES.key, "product_quantity")
        .groupBy(STORES.key)
        .agg(F.count("*").alias("n_orders"), F.sum("product_quantity").alias("units"))
        .join(star.table(STORES), STORES.key)
    )


def sales_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the number of orders and the units sold online and offline."""
    return (
        orders_per_store(open_star(spark, folder))
        .groupBy(sales_channel(F.col("store_type")).alias("location"))
        .agg(
            F.sum("n_orders").alias("number_of_sales"),
            F.sum("units").alias("product_quantity_count"),
        )
        .select("number_of_sales", "product_quantity_count", "location")
    )


def store_type_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store type's order count (``total_sales``) and its percentage of the total."""
    counts = (
        orders_per_store(open_star(spark, folder))
        .groupBy("store_type")
        .agg(F.sum("n_orders").alias("total_sales"))
    )
    percent = (
        F.col("total_sales").cast("decimal(20,0)")
        * 100
        / grand_total(counts, "total_sales")
    )
    shares = counts.withColumn("percentage_total", F.round(percent, 2).cast("double"))
    return order_by_measure_desc(shares, "total_sales", "store_type")


def store_productivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare stores by revenue per member of staff and by share of their country's revenue."""
    star = open_star(spark, folder)
    store_columns = ("country_code", "store_type", "staff_numbers")
    stores = materialise(
        star.priced(star.orders(STORES.key, *LINE_ITEM_COLUMNS))
        .groupBy(STORES.key, "currency")
        .agg(round_to_cents(total("order_value")).alias("revenue"))
        .join(star.table(STORES).select(STORES.key, *store_columns), STORES.key)
        # A struct join key is null-safe, so stores with a null country still match.
        .withColumn("market", F.struct("country_code", "currency"))
    )
    markets = stores.groupBy("market").agg(
        as_double(total("revenue")).alias("market_revenue")
    )
    revenue = as_double("revenue")
    return lookup(stores, markets, "market", identity=[STORES.key]).select(
        STORES.key,
        "currency",
        *store_columns,
        revenue.alias("revenue"),
        F.try_divide(revenue, "staff_numbers").alias("revenue_per_staff"),
        F.try_divide(revenue, "market_revenue").alias("country_share"),
    )
