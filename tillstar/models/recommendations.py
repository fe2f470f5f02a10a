"""Product recommendations for each customer.

A purchase is modelled as two choices: the customer picks a category by personal preference, then a
product by its popularity within that category. Preferences come from the customer's purchase
history, smoothed towards the global distribution. Unlike matrix factorisation, this gives the exact
top-k without scoring every product for every customer: the only candidates are the most popular
unpurchased products, either in a category that the customer buys from or in the whole catalogue.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.models.evaluation import (
    HOLDOUT_YEAR,
    QualityMetrics,
    publish_with_metrics,
)
from tillstar.operators.frames import union_by_name
from tillstar.operators.ordering import with_running_sum
from tillstar.operators.skew import lookup
from tillstar.plans.star import open_star
from tillstar.schema import PRODUCTS, USERS
from tillstar.storage.scratch import materialise
from tillstar.storage.warehouse import Warehouse

# Weight of the global prior in each customer's preferences, as a pseudo-count of products.
PRIOR_STRENGTH = 1.0

# Every product is ranked in two groups (the ``shelf`` column): its category and this global group.
GLOBAL_GROUP = "shop"


def _rank_products_by_popularity(group_purchases: DataFrame) -> DataFrame:
    """Assign consecutive positions to available products, by group and then descending popularity.

    An unavailable product repeats the previous row's position (``place``).
    """
    products = materialise(
        group_purchases.groupBy("shelf", "product_code", "still_available")
        .agg(F.count("*").alias("buyers"))
        .withColumns(
            {"rarity": -F.col("buyers"), "width": F.col("still_available").cast("int")}
        )
    )
    ranked_products = with_running_sum(
        products, ["shelf", "rarity", "product_code"], "width"
    )
    return materialise(ranked_products.withColumnRenamed("running", "place"))


def _compute_customer_preferences(
    group_purchases: DataFrame, ranked_products: DataFrame, top: int
) -> DataFrame:
    """Compute the preference weight (``pull``) and candidate position range per customer and group.

    The customer's first ``top`` unpurchased products have positions in ``(start, horizon]``.
    """
    group_stats = ranked_products.groupBy("shelf").agg(
        F.min(F.col("place") - F.col("width")).alias("start"),
        F.max("place").alias("end"),
        F.sum("buyers").alias("shelf_buyers"),
    )
    is_category = F.col("shelf") != GLOBAL_GROUP
    total_purchases = ranked_products.filter(is_category).agg(F.sum("buyers")).scalar()
    customer_weight = F.when(
        is_category, F.col("owned") / F.col("shelf_buyers")
    ).otherwise(0)
    purchase_counts = group_purchases.groupBy("user_uuid", "shelf").agg(
        F.count("*").alias("owned")
    )
    return lookup(purchase_counts, group_stats, "shelf", guide=group_purchases).select(
        F.struct("user_uuid", "shelf").alias("taste"),
        (customer_weight + PRIOR_STRENGTH / total_purchases).alias("pull"),
        "start",
        F.least("end", F.col("start") + F.col("owned") + top).alias("horizon"),
    )


def _find_candidate_positions(
    purchased_positions: DataFrame, preferences: DataFrame, top: int
) -> DataFrame:
    """Find positions of unpurchased products, including the first ``top`` per customer and group.

    Each candidate is at most ``top`` positions after the group's start or a purchased product, so
    the cost is linear in the history size, even for a customer who has bought nearly everything.
    """
    start_positions = union_by_name(
        [preferences.withColumn("place", F.col("start")), purchased_positions]
    )
    return (
        start_positions.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(top))))
        .withColumn("place", F.col("place") + F.col("step"))
        .filter(F.col("place") <= F.col("horizon"))
        .groupBy("taste", "place")
        .agg(F.max("pull").alias("pull"), F.min("step").alias("step"))
        .filter(F.col("step") > 0)
        .select("taste.user_uuid", "place", "pull")
    )


def suggest(history: DataFrame, top: int) -> DataFrame:
    """Return each customer's top available, unpurchased products, ranked by ``suggestion_rank``.

    Args:
        history: One row per ``user_uuid`` and purchased ``product_code``, with the product's
            ``category`` and ``still_available``. It is scanned several times.
    """
    category = F.concat_ws(":", F.lit("category"), "category")
    group_purchases = history.withColumn(
        "shelf", F.explode(F.array(category, F.lit(GLOBAL_GROUP)))
    )
    ranked_products = _rank_products_by_popularity(group_purchases)
    preferences = materialise(
        _compute_customer_preferences(group_purchases, ranked_products, top)
    )

    available_products = ranked_products.filter("still_available")
    join_key = F.struct("shelf", "product_code").alias("slot")
    purchases = group_purchases.select(
        F.struct("user_uuid", "shelf").alias("taste"), join_key
    )
    purchased_positions = lookup(
        purchases, available_products.select(join_key, "place"), "slot"
    ).drop("slot")
    candidates = _find_candidate_positions(
        lookup(purchased_positions, preferences, "taste", guide=purchases),
        preferences,
        top,
    )

    top_positions = preferences.select(
        F.explode(F.sequence("start", F.col("start") + top)).alias("place")
    )
    rank_window = Window.partitionBy("user_uuid").orderBy(
        F.desc("score"), "product_code"
    )
    return (
        lookup(
            candidates,
            available_products.select("place", "product_code", "buyers"),
            "place",
            guide=top_positions,
        )
        .groupBy("user_uuid", "product_code")
        .agg(F.max(F.col("pull") * F.col("buyers")).alias("score"))
        .withColumn("suggestion_rank", F.row_number().over(rank_window))
        .filter(F.col("suggestion_rank") <= top)
    )


def _evaluate_recommendations(suggestions: DataFrame) -> QualityMetrics:
    precision = F.avg(F.col("bought_later").cast("int")).alias("share_bought_later")
    return suggestions.agg(precision).first().asDict()


def recommend_products(
    spark: SparkSession,
    folder: str,
    *,
    top: int = 5,
    year: int = HOLDOUT_YEAR,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Recommend products per customer from orders before ``year``, flagging those bought later."""
    star = open_star(spark, folder)
    key_columns = ["user_uuid", "product_code"]
    orders = star.timed_orders(*key_columns, "product_quantity").filter(
        "product_quantity > 0"
    )
    enriched_orders = star.join(
        star.join(orders, PRODUCTS, "category", "still_available"), USERS
    )
    is_history = F.year("date_timestamp") < year
    purchases = materialise(
        enriched_orders.groupBy(*key_columns, "category", "still_available").agg(
            F.bool_or(is_history).alias("in_history"),
            F.bool_or(~is_history).alias("bought_later"),
        )
    )
    suggestions = (
        suggest(purchases.filter("in_history"), top)
        .join(purchases.filter("bought_later"), key_columns, "left")
        .select("user_uuid", "suggestion_rank", "product_code", "score", "bought_later")
        .fillna({"bought_later": False})
    )
    return publish_with_metrics(
        "product_suggestions", suggestions, _evaluate_recommendations, warehouse
    )
