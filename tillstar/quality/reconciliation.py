"""Reconciliation checks for dropped rows, unmatched keys and inconsistent timestamps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import card_valid_until, seconds_between, year_and_month
from tillstar.operators.cleaning import clean, trace_cleaning
from tillstar.operators.frames import union_with_source_label
from tillstar.operators.keys import count_distinct_ids
from tillstar.operators.measures import sum_or_zero
from tillstar.operators.ordering import with_running_max
from tillstar.operators.types import convert_types, misfit
from tillstar.plans.star import open_star
from tillstar.schema import (
    CARDS,
    DIMENSIONS,
    ORDERS,
    PRODUCTS,
    SALE_TIMES,
    STAR_TABLES,
    STORES,
    USERS,
    Table,
)
from tillstar.sources.extracts import read_table

SECONDS_PER_DAY = 86_400

_KEY_STEPS = ("n_merged", "n_keyed", "n_unique")

_STATUS_COLUMNS = {
    SALE_TIMES: "date_status",
    USERS: "user_status",
    CARDS: "card_status",
    STORES: "store_status",
    PRODUCTS: "product_status",
}


def _count_orders_by_step(raw_df: DataFrame) -> DataFrame:
    """Return a single row with the number of orders remaining after each load step."""
    df = clean(raw_df, ORDERS, keep_repeats=True).withColumn(
        "fits", F.isnull(misfit(ORDERS))
    )
    distinct_count = F.col("n_ids")
    valid_count = F.when(F.col("fits"), F.col("n_ids"))
    return count_distinct_ids(df, ORDERS.key, "fits").agg(
        sum_or_zero("n_rows").alias("n_raw"),
        *[sum_or_zero(distinct_count).alias(name) for name in ("n_distinct", "n_kept")],
        *[sum_or_zero(valid_count).alias(name) for name in ("n_fitting", *_KEY_STEPS)],
    )


def _count_dimension_rows_by_step(raw_df: DataFrame, table: Table) -> DataFrame:
    """Return a single row with the number of dimension rows remaining after each load step."""
    is_valid = F.col("kept") & F.isnull(misfit(table))
    step_counts = {
        "n_raw": F.col("copies"),
        "n_distinct": F.lit(1),
        "n_kept": F.col("kept").cast("int"),
        "n_fitting": F.col("fits").cast("int"),
    }
    sums = [F.sum(name).alias(name) for name in step_counts]
    return (
        convert_types(trace_cleaning(raw_df, table).withColumn("fits", is_valid), table)
        .withColumns(step_counts)
        .groupBy(*table.columns, "fits")
        .agg(*sums)
        .groupBy(table.key)
        .agg(*sums, F.count_if("fits").alias("n_merged"))
        .withColumn("n_keyed", F.when(F.isnotnull(table.key), F.col("n_merged")))
        .withColumn("n_unique", F.when(F.col("n_keyed") == 1, 1))
        .agg(*[sum_or_zero(name).alias(name) for name in (*step_counts, *_KEY_STEPS)])
    )


def explain_row_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows excluded from the star schema, by the first step that drops them."""
    raw_dfs = {table: read_table(spark, folder, table.extract) for table in STAR_TABLES}
    step_counts = {
        table.name: _count_dimension_rows_by_step(raw_dfs[table], table)
        for table in DIMENSIONS
    }
    step_counts[ORDERS.name] = _count_orders_by_step(raw_dfs[ORDERS])
    return union_with_source_label(step_counts).selectExpr(
        "table_name",
        "n_raw AS rows_in",
        "n_raw - n_distinct AS repeated_rows",
        "n_distinct - n_kept AS filtered_rows",
        "n_kept - n_fitting AS misfit_rows",
        "n_fitting - n_merged AS merged_rows",
        "n_merged - n_keyed AS null_key_rows",
        "n_keyed - n_unique AS shared_key_rows",
        "n_unique AS rows_published",
    )


def reconcile_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by the status of their five foreign keys: matched, absent (null) or orphan.

    Reports join different dimensions and so drop different orders; this explains the differences.
    """
    star = open_star(spark, folder)
    match_marker = F.lit("matched").alias("found")

    def add_key_status(df: DataFrame, dimension: Table) -> DataFrame:
        # Drop each join key once its status is known, to reduce the size of the next shuffle.
        unmatched_status = F.when(F.isnull(dimension.key), "absent").otherwise("orphan")
        status = F.coalesce("found", unmatched_status)
        return df.withColumn(_STATUS_COLUMNS[dimension], status).drop(
            "found", dimension.key
        )

    first_dimension, *other_dimensions = _STATUS_COLUMNS
    order_columns = [
        "product_quantity",
        *(dimension.key for dimension in other_dimensions),
    ]
    orders_df = add_key_status(
        star.orders_with(first_dimension, match_marker, keep=order_columns, how="left"),
        first_dimension,
    )
    for dimension in other_dimensions:
        orders_df = add_key_status(
            star.join(orders_df, dimension, match_marker, how="left"), dimension
        )
    return orders_df.groupBy(*_STATUS_COLUMNS.values()).agg(
        F.count("*").alias("n_orders"), sum_or_zero("product_quantity").alias("units")
    )


def check_sale_chronology(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders that predate their customer, store or product, or that use an expired card."""
    star = open_star(spark, folder)
    date_rules: dict[str, tuple[Table, Column]] = {
        "before_opening": (STORES, F.col("opening_date")),
        "before_listing": (PRODUCTS, F.col("date_added")),
        "before_join": (USERS, F.col("join_date")),
        "card_expired": (CARDS, card_valid_until(F.col("expiry_date"))),
    }
    orders_df = star.timed_orders(
        *[dimension.key for dimension, _ in date_rules.values()]
    )
    for rule, (dimension, limit_date) in date_rules.items():
        orders_df = star.join(orders_df, dimension, limit_date.alias(rule), how="left")

    sale_date = F.col("sale_date")
    limit_date = F.col("limit_date")
    is_violation = F.when(
        F.col("broken_rule") == "card_expired", sale_date > limit_date
    ).otherwise(sale_date < limit_date)
    return (
        orders_df.withColumn("sale_date", F.col("date_timestamp").cast("date"))
        .unpivot(
            [ORDERS.key, "sale_date"], list(date_rules), "broken_rule", "limit_date"
        )
        .filter(is_violation)
        .select(ORDERS.key, "broken_rule", "sale_date", "limit_date")
    )


def sale_arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure late-arriving sale times to show how long monthly totals keep changing.

    A row's lateness is how far its event time lags the maximum event time seen when it arrived.
    """
    raw_df = read_table(spark, folder, SALE_TIMES.extract).withColumnRenamed(
        "row_index", "arrival"
    )
    arrivals_df = clean(raw_df, SALE_TIMES).select("arrival", "date_timestamp")
    lateness = seconds_between(F.col("date_timestamp"), F.col("running"))
    return (
        with_running_max(arrivals_df, ["arrival"], "date_timestamp", guide=raw_df)
        .groupBy(*year_and_month("date_timestamp"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(lateness > 0).alias("late_rows"),
            F.count_if(lateness > SECONDS_PER_DAY).alias("over_day_rows"),
            F.count_if(lateness > 30 * SECONDS_PER_DAY).alias("over_month_rows"),
            F.max(lateness).alias("max_lateness_seconds"),
        )
    )
