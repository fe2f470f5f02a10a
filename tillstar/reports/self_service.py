"""Self-service access to the star schema: ad hoc SQL and a denormalised sales table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import as_double
from tillstar.plans.star import open_star, materialise_star
from tillstar.schema import CARDS, PRODUCTS, STORES, USERS
from tillstar.storage.warehouse import Warehouse

WIDE_SALES_TABLE = "sales_wide"

WIDE_COLUMNS = (
    "level_0",
    "date_timestamp",
    "store_code",
    "store_type",
    "store_country",
    "product_code",
    "category",
    "currency",
    "product_quantity",
    "order_value",
    "user_uuid",
    "user_country",
    "card_provider",
)

# Pre-aggregate by join key to avoid skew from hot keys.
ORDER_MIX_SQL = """
SELECT trait, value, sum(n) AS n_orders
FROM (
  SELECT 'store_type' AS trait, store_type AS value, n FROM dim_store_details
  JOIN (SELECT store_code, count(*) AS n FROM orders_table GROUP BY 1) USING (store_code)
  UNION ALL
  SELECT 'category', category, n FROM dim_products
  JOIN (SELECT product_code, count(*) AS n FROM orders_table GROUP BY 1) USING (product_code)
  UNION ALL
  SELECT 'user_country', country_code, n FROM dim_users
  JOIN (SELECT user_uuid, count(*) AS n FROM orders_table GROUP BY 1) USING (user_uuid)
  UNION ALL
  SELECT 'card_provider', card_provider, n FROM dim_card_details
  JOIN (SELECT card_number, count(*) AS n FROM orders_table GROUP BY 1) USING (card_number)
  UNION ALL
  SELECT 'time_period', time_period, n FROM dim_date_times
  JOIN (SELECT date_uuid, count(*) AS n FROM orders_table GROUP BY 1) USING (date_uuid)
)
GROUP BY trait, value
"""


def ad_hoc_star_sql(
    spark: SparkSession, folder: str, *, statement: str = ORDER_MIX_SQL
) -> DataFrame:
    """Register the six star schema tables as views and run a SQL statement against them.

    The default query counts orders by one attribute of each dimension. The views remain in the
    session for later ``spark.sql`` calls.
    """
    materialise_star(spark, folder).register_views()
    return spark.sql(statement)


def join_star(
    spark: SparkSession, folder: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write a denormalised table of orders joined to their time, product, store, customer and card.

    Orders with no matching time, product or store are dropped. Customers and cards are left-joined.
    """
    star = open_star(spark, folder)
    country = F.col("country_code")
    orders = star.timed_orders(
        USERS.key, CARDS.key, STORES.key, PRODUCTS.key, "product_quantity"
    )
    orders = star.join(orders, CARDS, "card_provider", how="left")
    orders = star.join(orders, USERS, country.alias("user_country"), how="left")
    orders = star.join(orders, STORES, "store_type", country.alias("store_country"))
    orders = star.priced(orders, "category")
    wide_sales = orders.withColumn("order_value", as_double("order_value")).select(
        *WIDE_COLUMNS
    )
    return (warehouse or Warehouse(spark)).replace(WIDE_SALES_TABLE, wide_sales)
