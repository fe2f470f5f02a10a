"""Customer reports: cross-border sales, customer value, cohort retention and account linking."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import month_index
from tillstar.functions.money import to_rounded_double, total
from tillstar.functions.sales import sales_channel
from tillstar.operators.frames import union_by_name
from tillstar.operators.graph import connected_components
from tillstar.operators.skew import lookup
from tillstar.plans.star import LINE_ITEM_COLUMNS, Star, open_star
from tillstar.schema import CARDS, CURRENCIES, STORES, USERS
from tillstar.storage.scratch import materialise


def cross_border_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate sales by customer country, store country, channel and currency."""
    star = open_star(spark, folder)
    store_columns = [
        F.col("country_code").alias("store_country"),
        sales_channel(F.col("store_type")).alias("location"),
    ]
    market_keys = ("store_country", "location", "currency")
    users = star.table(USERS).select(
        USERS.key, F.col("country_code").alias("user_country")
    )
    return (
        star.priced(
            star.orders_with(
                STORES, *store_columns, keep=(USERS.key, *LINE_ITEM_COLUMNS)
            )
        )
        .groupBy(USERS.key, *market_keys)
        .agg(F.count("*").alias("n_orders"), total("order_value").alias("revenue"))
        .join(users, USERS.key)
        .groupBy("user_country", *market_keys)
        .agg(
            F.sum("n_orders").alias("n_orders"),
            F.count("*").alias("n_customers"),
            to_rounded_double(total("revenue")).alias("revenue"),
        )
    )


def aggregate_customer_activity(star: Star, **measures: Column) -> DataFrame:
    """Return sale count, units, first and last sale, recency and ``measures`` per customer.

    Recency is measured in days before the latest sale to any known customer, so the result does
    not depend on the current date.
    """
    activity = (
        star.priced(star.timed_orders(USERS.key, *LINE_ITEM_COLUMNS))
        .groupBy(USERS.key)
        .agg(
            F.count_distinct("date_uuid").alias("n_sales"),
            F.sum("product_quantity").alias("units"),
            F.min("date_timestamp").alias("first_sale"),
            F.max("date_timestamp").alias("last_sale"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
    )
    customers = materialise(
        star.table(USERS).select(USERS.key).join(activity, USERS.key, "left")
    )
    latest = customers.agg(F.max("last_sale")).scalar()
    recency = F.datediff(latest.cast("date"), F.col("last_sale").cast("date")).alias(
        "recency_days"
    )
    return customers.fillna(0).select(
        USERS.key, "n_sales", "units", "first_sale", "last_sale", recency, *measures
    )


def customer_value(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise recency, frequency and spend per customer, including those with no orders."""

    def total_spend(symbol: str) -> Column:
        return to_rounded_double(
            total(F.when(F.col("currency") == symbol, F.col("order_value")))
        )

    measures = {
        f"spend_{code.lower()}": total_spend(symbol)
        for symbol, code in CURRENCIES.items()
    }
    return aggregate_customer_activity(open_star(spark, folder), **measures)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each monthly signup cohort that buys, by months since signup."""
    star = open_star(spark, folder)
    user_cohorts = (
        star.table(USERS)
        .select(USERS.key, F.trunc("join_date", "month").alias("cohort_month"))
        .dropna()
    )
    # Safe to broadcast: at most one row per calendar month, regardless of the customer count.
    sizes = F.broadcast(
        user_cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    )
    monthly_active_users = (
        star.sales_of(USERS)
        .select(USERS.key, month_index("date_timestamp").alias("sale_month"))
        .distinct()
    )
    return (
        monthly_active_users.join(user_cohorts, USERS.key)
        .withColumn("months_since", F.col("sale_month") - month_index("cohort_month"))
        .filter(F.col("months_since") >= 0)
        .join(sizes, "cohort_month")
        .groupBy("cohort_month", "months_since", "cohort_size")
        .agg(F.count("*").alias("active_customers"))
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def _build_account_edges(users: DataFrame, user_cards: DataFrame) -> DataFrame:
    """Build edges between accounts that share an email address or a card.

    Each account links only to the smallest ``user_uuid`` with the same identifier, so n accounts
    produce n edges rather than one per pair.
    """
    email = F.concat(F.lit("email:"), F.lower(F.trim("email_address")))
    card = F.concat(F.lit("card:"), CARDS.key)
    token_dfs = [users.withColumn("token", email), user_cards.withColumn("token", card)]
    user_tokens = materialise(
        union_by_name(df.select(USERS.key, "token") for df in token_dfs)
    )
    token_targets = (
        user_tokens.groupBy("token")
        .agg(F.min(USERS.key).alias("target"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    shared_tokens = lookup(user_tokens, token_targets, "token")
    return shared_tokens.select(F.col(USERS.key).alias("source"), "target")


def link_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts linked directly or transitively by a shared email address or card.

    The ``group_id`` is the smallest ``user_uuid`` in the group.
    """
    star = open_star(spark, folder)
    users = materialise(star.table(USERS).select(USERS.key, "email_address"))
    user_keys = users.select(USERS.key)
    user_cards = lookup(
        star.key_pairs(USERS, CARDS), user_keys, USERS.key, guide=star.order_keys
    )
    groups = connected_components(_build_account_edges(users, user_cards))
    return user_keys.join(
        groups.withColumnRenamed("node", USERS.key), USERS.key, "left"
    ).select(
        USERS.key,
        F.coalesce("component", USERS.key).alias("group_id"),
        F.coalesce("component_size", F.lit(1)).alias("group_size"),
    )
