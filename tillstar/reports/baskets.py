"""Market basket analysis of products bought in the same sale."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.graph import page_rank
from tillstar.operators.pairs import find_frequent_pairs
from tillstar.plans.star import open_star
from tillstar.schema import PRODUCTS, SALE_TIMES


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs that co-occur in at least two sales and compute their lift."""
    basket_items_df = open_star(spark, folder).key_pairs(SALE_TIMES, PRODUCTS)
    pairs_df = find_frequent_pairs(
        basket_items_df.select("date_uuid", "product_code").toDF("basket", "item")
    )
    expected_count = F.col("n_a").cast("double") * F.col("n_b") / F.col("n_all")
    return pairs_df.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        "n_together",
        "n_a",
        "n_b",
        (F.col("n_together") / expected_count).alias("lift"),
    )


def rank_products_by_affinity(
    spark: SparkSession, folder: str, *, iterations: int = 20
) -> DataFrame:
    """Rank products by weighted PageRank on the co-purchase graph."""
    edges_df = products_bought_together(spark, folder).select(
        "product_a", "product_b", "n_together"
    )
    ranks_df = page_rank(edges_df.toDF("source", "target", "weight"), iterations)
    return ranks_df.withColumnsRenamed(
        {"node": "product_code", "degree": "n_neighbours"}
    )
