"""Exact co-occurrence counts for item pairs that share at least two baskets of any size.

Baskets verified to fit in one block are expanded into pairs directly, at a bounded cost per item.
Larger baskets use prefix filtering from set-similarity joins (Chaudhuri, Ganti and Kaushik,
ICDE 2006): two items that share two baskets must share one that is neither item's largest. Each
item's largest basket is therefore excluded from candidate generation and checked with a lookup
afterwards. A single very large basket produces no candidates, and a second produces only the pairs
that occur in both.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.measures import sum_or_zero
from tillstar.operators.skew import lookup
from tillstar.storage.scratch import materialise

ITEMS_PER_BLOCK = 128

_PAIR_COLUMNS = ("item_a", "item_b")


def _generate_small_basket_pairs(basket_items_df: DataFrame) -> DataFrame:
    return (
        basket_items_df.groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("items", F.posexplode("items").alias("place", "item_b"))
        .select(
            F.explode(F.slice("items", 1, F.col("place"))).alias("item_a"), "item_b"
        )
    )


def _generate_pairs_by_block(
    basket_items_df: DataFrame, items_per_block: int
) -> DataFrame:
    """Generate item pairs with a self-join keyed by block pair, spreading baskets across tasks."""
    num_blocks = F.ceil(F.count("*") / items_per_block).alias("blocks")
    sized_df = lookup(
        basket_items_df, basket_items_df.groupBy("basket").agg(num_blocks), "basket"
    )
    block_id = F.pmod(F.xxhash64("item"), "blocks")
    left_df = sized_df.select(
        "basket",
        block_id.alias("left_block"),
        F.explode(F.sequence(block_id, F.col("blocks") - 1)).alias("right_block"),
        F.col("item").alias("left"),
    )
    right_df = sized_df.select(
        "basket",
        F.explode(F.sequence(F.lit(0), block_id)).alias("left_block"),
        block_id.alias("right_block"),
        F.col("item").alias("right"),
    )
    return (
        left_df.join(right_df, ["basket", "left_block", "right_block"])
        .filter(
            (F.col("left_block") < F.col("right_block"))
            | (F.col("left") < F.col("right"))
        )
        .select(F.least("left", "right"), F.greatest("left", "right"))
        .toDF(*_PAIR_COLUMNS)
    )


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("n_together"))


def _join_item_values(
    pairs_df: DataFrame, item_values_df: DataFrame, prefix: str
) -> DataFrame:
    """Add ``<prefix>_a`` and ``<prefix>_b`` from an (item, value) lookup table."""
    joined_df = pairs_df
    for side in "ab":
        join_key = f"item_{side}"
        joined_df = lookup(
            joined_df,
            item_values_df.toDF(join_key, f"{prefix}_{side}"),
            join_key,
            "left",
            guide=pairs_df,
        )
    return joined_df


def _count_pairs_with_large_baskets(
    small_pairs_df: DataFrame, large_baskets_df: DataFrame, items_per_block: int
) -> DataFrame:
    """Count co-occurrences of candidate pairs across both small and large baskets."""
    basket_rank = F.struct("basket_size", "basket")
    largest_basket_df = materialise(
        large_baskets_df.groupBy("item").agg(F.max(basket_rank).alias("largest"))
    )
    prefix_df = (
        lookup(large_baskets_df, largest_basket_df, "item")
        .filter(basket_rank < F.col("largest"))
        .select("basket", "item")
    )
    candidates_df = _count_pairs(
        small_pairs_df.union(
            _generate_pairs_by_block(materialise(prefix_df), items_per_block)
        )
    )

    # Of the two excluded baskets, only the smaller can contain both items.
    a_is_smaller = F.col("largest_a") <= F.col("largest_b")
    membership_key = F.struct(
        F.least("largest_a", "largest_b")["basket"].alias("basket"),
        F.when(a_is_smaller, F.col("item_b"))
        .when(~a_is_smaller, F.col("item_a"))
        .alias("item"),
    )
    keyed_pairs_df = _join_item_values(
        materialise(candidates_df), largest_basket_df, "largest"
    ).withColumn("entry", membership_key)
    memberships_df = large_baskets_df.select(
        F.struct("basket", "item").alias("entry"), F.lit(1).alias("found")
    )
    total_count = F.col("n_together") + F.coalesce("found", F.lit(0))
    return lookup(keyed_pairs_df, memberships_df, "entry", "left").select(
        *_PAIR_COLUMNS, total_count.alias("n_together")
    )


def find_frequent_pairs(
    basket_items_df: DataFrame, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Find all item pairs that co-occur in at least two baskets.

    Args:
        basket_items_df: Distinct rows with a non-null ``basket`` and ``item``.

    Returns:
        One row per pair, where ``item_a`` < ``item_b``, with the number of baskets containing both
        items (``n_together``), containing each item (``n_a``, ``n_b``) and in total (``n_all``).
    """
    basket_items_df = materialise(basket_items_df)
    # One row per large basket, plus one row with a null key for all the small baskets.
    basket_stats_df = materialise(
        basket_items_df.groupBy("basket")
        .count()
        .groupBy(
            F.when(F.col("count") > items_per_block, F.col("basket")).alias("basket")
        )
        .agg(F.max("count").alias("basket_size"), F.count("*").alias("n_baskets"))
    )
    num_baskets, num_large_baskets = basket_stats_df.agg(
        sum_or_zero("n_baskets"), F.count("basket")
    ).first()
    if num_large_baskets:
        small_pairs_df = _generate_small_basket_pairs(
            lookup(basket_items_df, basket_stats_df, "basket", "left_anti")
        )
        large_baskets_df = materialise(
            lookup(basket_items_df, basket_stats_df.drop("n_baskets"), "basket")
        )
        pair_counts_df = _count_pairs_with_large_baskets(
            small_pairs_df, large_baskets_df, items_per_block
        )
    else:
        pair_counts_df = _count_pairs(_generate_small_basket_pairs(basket_items_df))

    frequent_pairs_df = materialise(pair_counts_df.filter(F.col("n_together") > 1))
    return _join_item_values(
        frequent_pairs_df, basket_items_df.groupBy("item").count(), "n"
    ).select(
        *_PAIR_COLUMNS,
        "n_together",
        "n_a",
        "n_b",
        F.lit(num_baskets).cast("bigint").alias("n_all"),
    )
