"""Revenue reports by period, location and product."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import year_and_month
from tillstar.functions.money import as_double, to_rounded_double, round_to_cents, total
from tillstar.functions.sales import sales_channel
from tillstar.operators.measures import (
    order_by_measure_desc,
    order_by_measure_asc,
    sum_or_zero,
)
from tillstar.plans.star import LINE_ITEM_COLUMNS, Star, open_star
from tillstar.schema import PRODUCTS, SALE_TIMES, STORES
from tillstar.storage.warehouse import Warehouse

REVENUE_SUMMARY_TABLE = "revenue_summary"


def _revenue_by(star: Star, *period_keys: str) -> DataFrame:
    """Aggregate ``revenue`` by currency and ``period_keys`` (``year``, ``month`` or both)."""
    return (
        star.priced(star.timed_orders(*LINE_ITEM_COLUMNS))
        .select("currency", *year_and_month("date_timestamp"), "order_value")
        .groupBy("currency", *period_keys)
        .agg(round_to_cents(total("order_value")).alias("revenue"))
    )


def _top_periods_by_revenue(star: Star, top: int, *period_keys: str) -> DataFrame:
    sales = as_double("revenue").alias("total_sales")
    totals = _revenue_by(star, *period_keys).select("currency", sales, *period_keys)
    return order_by_measure_desc(totals, "total_sales", *period_keys, "currency").limit(
        top
    )


def top_sales_months(spark: SparkSession, folder: str, *, top: int = 6) -> DataFrame:
    """Find the calendar months and currencies with the highest revenue summed across all years."""
    return _top_periods_by_revenue(open_star(spark, folder), top, "month")


def top_sales_year_months(
    spark: SparkSession, folder: str, *, top: int = 10
) -> DataFrame:
    """Find the year, month and currency combinations with the highest revenue."""
    return _top_periods_by_revenue(open_star(spark, folder), top, "year", "month")


def country_sales_by_store_type(
    spark: SparkSession, folder: str, *, country_code: str = "DE"
) -> DataFrame:
    """Return revenue by store type and currency for one country, in ascending order.

    Orders without a sale time are excluded, so the totals reconcile with the monthly reports.
    """
    star = open_star(spark, folder)
    in_country = F.col("country_code") == country_code
    orders = star.orders_with(
        STORES, "store_type", keep=("date_uuid", *LINE_ITEM_COLUMNS), where=in_country
    )
    totals = (
        star.join(star.priced(orders), SALE_TIMES)
        .groupBy("currency", "store_type")
        .agg(to_rounded_double(total("order_value")).alias("total_sales"))
        .select(
            "currency",
            "total_sales",
            "store_type",
            F.lit(country_code).alias("country_code"),
        )
    )
    return order_by_measure_asc(totals, "total_sales", "store_type", "currency")


def monthly_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly revenue, year-to-date revenue and year-over-year growth per currency.

    Also flags each year's best month. Months without orders are filled with 0, so a 12-row lag
    always refers to the same month of the prior year.
    """
    month_start = F.make_date("year", "month", F.lit(1))
    currency_window = Window.partitionBy("currency").orderBy("year", "month")
    year_window = Window.partitionBy("currency", "year")
    # Fill gaps by exploding each month with orders to include the empty months that follow it.
    fill_end = F.coalesce(
        F.add_months(F.lead(month_start).over(currency_window), -1), month_start
    )
    filled_months = F.posexplode(
        F.sequence(month_start, "until", F.expr("INTERVAL 1 MONTH"))
    )
    observed_revenue = F.when(F.col("offset") == 0, F.col("revenue"))

    revenue = F.zeroifnull(as_double("amount"))
    prior_year_revenue = F.lag(revenue, 12).over(currency_window)
    rank = F.row_number().over(year_window.orderBy(revenue.desc(), "month"))
    return (
        _revenue_by(open_star(spark, folder), "year", "month")
        .withColumn("until", fill_end)
        .select("currency", "revenue", filled_months.alias("offset", "first_day"))
        .select(
            "currency", *year_and_month("first_day"), observed_revenue.alias("amount")
        )
        .select(
            "currency",
            "year",
            "month",
            revenue.alias("revenue"),
            F.zeroifnull(
                as_double(total("amount", year_window.orderBy("month")))
            ).alias("year_to_date"),
            prior_year_revenue.alias("prior_year_revenue"),
            F.try_divide(revenue, prior_year_revenue).alias("growth_ratio"),
            (rank == 1).alias("is_best_month"),
        )
    )


def revenue_summary(
    spark: SparkSession, folder: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a revenue cube over year, month, country and store type for dashboards.

    ``total_level`` is a bitmask of the rolled-up dimensions (8, 4, 2 and 1, respectively). It
    distinguishes subtotal rows from rows for stores whose country is null.
    """
    star = open_star(spark, folder)
    dimensions = ("year", "month", "country_code", "store_type")
    orders = star.timed_orders("store_code", *LINE_ITEM_COLUMNS)
    base_totals = (
        star.priced(star.join(orders, STORES, "country_code", "store_type"))
        .groupBy(
            "currency", *year_and_month("date_timestamp"), "country_code", "store_type"
        )
        .agg(
            F.count("*").alias("n_orders"),
            F.sum("product_quantity").alias("units"),
            total("order_value").alias("revenue"),
        )
    )
    # A cube replicates each input row per grouping set, so run it on pre-aggregated totals.
    summary = (
        base_totals.cube("currency", *dimensions)
        .agg(
            F.grouping_id().cast("int").alias("total_level"),
            F.sum("n_orders").alias("n_orders"),
            sum_or_zero("units").alias("units"),
            to_rounded_double(total("revenue")).alias("revenue"),
        )
        .filter(F.col("total_level") < 2 ** len(dimensions))
        .select("currency", "total_level", *dimensions, "n_orders", "units", "revenue")
    )
    return (warehouse or Warehouse(spark)).replace(REVENUE_SUMMARY_TABLE, summary)


def top_products_by_country(
    spark: SparkSession, folder: str, *, top: int = 10
) -> DataFrame:
    """Find the best-selling products by revenue in each country and currency."""
    star = open_star(spark, folder)
    market_keys = ("country_code", "currency")
    # The rank filter enables a window group limit: each task emits only its top rows per market.
    rank_window = Window.partitionBy(*market_keys).orderBy(
        F.desc("revenue"), "product_code"
    )
    return (
        star.priced(star.orders_with(STORES, "country_code", keep=LINE_ITEM_COLUMNS))
        .groupBy(*market_keys, "product_code")
        .agg(
            F.sum("product_quantity").alias("units"),
            to_rounded_double(total("order_value")).alias("revenue"),
        )
        .dropna(subset="revenue")
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= top)
        .select(*market_keys, "sales_rank", "product_code", "units", "revenue")
    )


def delivery_load_by_weight_class(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the units and kilograms sold per year, channel and weight class, to plan deliveries."""
    star = open_star(spark, folder)
    quantity = F.col("product_quantity")
    orders = star.timed_orders("store_code", *LINE_ITEM_COLUMNS)
    channel = sales_channel(F.col("store_type")).alias("location")
    shipped_orders = star.join(orders.filter(quantity > 0), STORES, channel)
    return (
        star.join(shipped_orders, PRODUCTS, "weight", "weight_class")
        .groupBy(F.year("date_timestamp").alias("year"), "location", "weight_class")
        .agg(
            F.count("*").alias("n_orders"),
            F.sum(quantity).alias("units"),
            sum_or_zero(F.col("weight") * quantity).alias("total_kg"),
            F.count_if(F.isnull("weight")).alias("unknown_weight_orders"),
        )
    )
