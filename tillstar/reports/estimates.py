"""Approximate reports that accept a bounded error to avoid an extra sort or deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import year_and_month
from tillstar.functions.sketches import distinct_sketch
from tillstar.plans.star import LINE_ITEM_COLUMNS, open_star
from tillstar.schema import PRODUCTS, STORES
from tillstar.storage.warehouse import Warehouse

BUYER_SKETCHES_TABLE = "monthly_buyer_sketches"
ORDER_VALUE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def approx_order_value_quantiles(
    spark: SparkSession, folder: str, *, accuracy: int = 2000
) -> DataFrame:
    """Estimate the quartiles and 99th percentile of order value per store type and currency.

    Each estimate is an actual order value, with a relative rank error of at most 1/``accuracy``.
    """
    star = open_star(spark, folder)
    orders = star.orders_with(STORES, "store_type", keep=LINE_ITEM_COLUMNS)
    probabilities = list(ORDER_VALUE_QUANTILES.values())
    estimates = F.percentile_approx("order_value", probabilities, accuracy)
    return (
        star.join(orders, PRODUCTS, "currency", "product_price")
        .withColumn("order_value", F.col("product_price") * F.col("product_quantity"))
        .dropna(subset="order_value")
        .groupBy("store_type", "currency")
        .agg(
            F.count("*").alias("n_orders"),
            *[
                estimates[index].alias(name)
                for index, name in enumerate(ORDER_VALUE_QUANTILES)
            ],
        )
    )


def roll_up_buyers(sketches: DataFrame) -> DataFrame:
    """Roll up monthly sketches to order counts and estimated buyers by month, year and overall."""
    month = F.format_string("%d-%02d", "year", "month")
    periods = F.array(month, F.col("year").cast("string"), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("store_type", "period")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_customers"),
        )
    )


def approx_active_customers(
    spark: SparkSession, folder: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Estimate distinct buyers per store type by month, by year and overall.

    Writes one HyperLogLog sketch per store type and month, and merges them for longer periods.
    """
    star = open_star(spark, folder)
    orders = star.timed_orders("store_code", "user_uuid").filter(
        F.isnotnull("user_uuid")
    )
    sketches = (
        star.join(orders, STORES, "store_type")
        .groupBy("store_type", *year_and_month("date_timestamp"))
        .agg(
            F.count("*").alias("n_orders"),
            distinct_sketch(F.col("user_uuid")).alias("buyers"),
        )
    )
    return roll_up_buyers(
        (warehouse or Warehouse(spark)).replace(BUYER_SKETCHES_TABLE, sketches)
    )
