"""Tests for the distributed operators against built-in or brute-force implementations."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.comparison import as_dict, assert_same_rows
from tillstar.operators import keys
from tillstar.operators.frames import prefilter_by_keys, create_literal_df
from tillstar.operators.frequent import find_frequent_values
from tillstar.operators.graph import connected_components, page_rank
from tillstar.operators.keys import (
    count_distinct_ids,
    count_distinct_orphans,
    drop_duplicates_and_conflicts,
)
from tillstar.operators.ordering import (
    with_next_row,
    with_running_max,
    with_running_sum,
)
from tillstar.operators.pairs import find_frequent_pairs
from tillstar.operators.quantiles import describe
from tillstar.operators.skew import lookup, lookup_and_deduplicate
from tillstar.schema import STORES
from tillstar.storage.scratch import materialise

NUM_ROWS = 24_000


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the DataFrame's largest partition."""
    sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.fixture
def skewed(shuffling_spark):
    """Return skewed facts (1/3 key 0, 1/3 null key) and a dimension covering half the keys."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 END").alias("key")
    dim_df = shuffling_spark.range(500).selectExpr(
        "id AS key", "concat('n', id) AS name"
    )
    return shuffling_spark.range(NUM_ROWS).select(key, "id"), dim_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_join_and_reduces_skew(skewed, how):
    fact_df, dim_df = skewed
    unsalted_df = fact_df.join(dim_df, "key", how)
    salted_df = lookup(fact_df, dim_df, "key", how)
    assert_same_rows(salted_df, unsalted_df)
    assert max_partition_fraction(salted_df) < max_partition_fraction(unsalted_df) * 0.6


@pytest.mark.parametrize("flood", [0, NUM_ROWS])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_and_deduplicate_removes_duplicates(skewed, how, flood):
    fact_df, dim_df = skewed
    duplicates_df = fact_df.sparkSession.range(flood).selectExpr(
        "4L AS key", "4L AS id"
    )
    input_df = fact_df.union(fact_df.filter("id < 900")).union(duplicates_df)
    result_df = lookup_and_deduplicate(input_df, dim_df, "key", how, identity=["id"])
    assert_same_rows(result_df, fact_df.join(dim_df, "key", how))
    assert max_partition_fraction(result_df) < 1 / 3


def test_lookup_avoids_skew_when_dimension_size_is_underestimated(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "40k")
    session.conf.set("spark.sql.files.minPartitionNum", "8")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    fact_df = session.range(0, NUM_ROWS, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id % 2000) AS key", "id"
    )
    compressible_df = session.range(0, 2000, 1, 1).selectExpr(
        "id AS key", "repeat('n', 100) AS name"
    )
    dim_df = drop_duplicates_and_conflicts(materialise(compressible_df), ["key"])
    assert (
        max_partition_fraction(
            lookup_and_deduplicate(materialise(fact_df), dim_df, "key", identity=["id"])
        )
        < 1 / 3
    )


def test_prefilter_applies_only_to_large_table_and_small_key_set(spark):
    large_df = spark.range(5_000_000)
    small_df = spark.range(3)
    assert_same_rows(prefilter_by_keys(large_df, small_df, "id"), small_df)
    assert (
        prefilter_by_keys(large_df, large_df, "id") is large_df
        and prefilter_by_keys(small_df, small_df, "id") is small_df
    )


@pytest.fixture
def tied(shuffling_spark):
    """Return a DataFrame in which a third of the rows tie on the first sort column."""
    return shuffling_spark.range(NUM_ROWS).selectExpr(
        "timestamp_ntz'2020-03-08' + make_dt_interval(0, 0, if(id % 3 = 0, 150, id % 977)) AS time",
        "md5(string(id)) AS name",
        "nullif(hash(id) % 1000, 7) + id AS value",
    )


def test_next_row_matches_lead_across_range_partitions(tied):
    next_row = F.lead(F.struct("time", "name")).over(Window.orderBy("time", "name"))
    result_df = with_next_row(tied, ["time", "name"])
    assert_same_rows(result_df, tied.withColumn("next", next_row))
    assert max_partition_fraction(result_df) < 0.2


@pytest.mark.parametrize(
    ("ranged", "plain"), [(with_running_max, F.max), (with_running_sum, F.sum)]
)
def test_running_aggregates_match_global_window(tied, ranged, plain):
    expected_df = tied.withColumn(
        "running", plain("value").over(Window.orderBy("time", "name"))
    )
    assert_same_rows(ranged(tied, ["time", "name"], "value"), expected_df)


def test_describe_matches_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {"spread": rng.normal(size=9000), "tied": rng.integers(0, 3, 5001) * 1.0}
    rows = [(name, value) for name, values in groups.items() for value in values]
    df = create_literal_df(
        spark, [*rows, ("one", 4.0), ("none", None)], "name string, value double"
    )
    expected = [
        (
            name,
            len(v),
            v.mean(),
            v.std(ddof=1),
            *np.quantile(v, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, v in groups.items()
    ]
    assert_same_rows(
        describe(df, "name"), [*expected, ("one", 1, 4.0, None, *[4.0] * 5)]
    )


def test_deduplicates_rows_and_drops_conflicting_keys(spark):
    rows = [
        ("copied", None),
        ("copied", None),
        ("rival", "a"),
        ("rival", None),
        (None, "a"),
    ]
    df = create_literal_df(spark, rows, "key string, value string")
    assert_same_rows(drop_duplicates_and_conflicts(df, ["key"]), [("copied", None)])


def test_count_distinct_ids_is_exact_over_full_bigint_range(spark):
    ids = [*range(-130, 130), 0, 63, 64, -1, 2**63 - 1, -(2**63)]
    df = create_literal_df(spark, [(n, n < 5) for n in ids], "id bigint, low boolean")
    expected_df = df.groupBy("low").agg(F.count("*"), F.count_distinct("id"))
    assert_same_rows(count_distinct_ids(df, "id", "low"), expected_df)


@pytest.mark.parametrize("items_per_block", [4, 60])
def test_frequent_pairs_match_brute_force_counts(shuffling_spark, items_per_block):
    rng = random.Random(2)
    baskets = [rng.sample(range(60), size) for size in [60, 25, 25, *[1, 2, 3, 5] * 30]]
    rows = [
        (f"b{n}", f"i{item:02}") for n, items in enumerate(baskets) for item in items
    ]
    item_counts = Counter(item for items in baskets for item in items)
    pair_counts = Counter(
        pair for items in baskets for pair in itertools.combinations(sorted(items), 2)
    )
    expected = [
        (
            f"i{a:02}",
            f"i{b:02}",
            pair_count,
            item_counts[a],
            item_counts[b],
            len(baskets),
        )
        for (a, b), pair_count in pair_counts.items()
        if pair_count > 1
    ]
    df = create_literal_df(shuffling_spark, rows, "basket string, item string")
    assert_same_rows(find_frequent_pairs(df, items_per_block), expected)


def test_single_large_basket_does_not_cause_pair_explosion(spark):
    large_df = spark.range(200_000).selectExpr("'all' AS basket", "string(id) AS item")
    small_df = create_literal_df(
        spark, [("few", "1"), ("few", "2")], "basket string, item string"
    )
    assert_same_rows(
        find_frequent_pairs(large_df.union(small_df)), [("1", "2", 2, 2, 2, 2)]
    )


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(3)
    nodes = [f"n{number:03}" for number in rng.sample(range(900), 900)]
    groups = [
        nodes[:400],
        nodes[400:700],
        *(nodes[n : n + 2] for n in range(700, 900, 2)),
    ]
    edges = [
        *itertools.pairwise(groups[0]),
        *((g[0], node) for g in groups[1:] for node in g),
    ]
    edges_df = create_literal_df(
        spark, edges + edges[:9], "source string, target string"
    )
    expected = [(node, min(group), len(group)) for group in groups for node in group]
    assert_same_rows(connected_components(edges_df, edges_per_task=60), expected)


def test_page_rank_matches_power_iteration(shuffling_spark):
    edges = [("hub", f"n{n}", 1 + n % 4) for n in range(120)] + [
        ("n1", "n2", 9),
        ("a", "b", 1),
    ]
    links = defaultdict(dict)
    for source, target, weight in edges:
        links[source][target] = links[target][source] = weight
    scores = dict.fromkeys(links, 1 / len(links))
    for _ in range(7):
        contribs = {node: scores[node] / sum(links[node].values()) for node in links}
        inflows = {
            node: sum(contribs[n] * w for n, w in links[node].items()) for node in links
        }
        scores = {
            node: 0.15 / len(links) + 0.85 * inflow for node, inflow in inflows.items()
        }
    edges_df = create_literal_df(
        shuffling_spark, edges, "source string, target string, weight bigint"
    )
    assert as_dict(page_rank(edges_df, iterations=7), "node", "score") == pytest.approx(
        scores
    )


def test_finds_frequent_values_in_high_cardinality_column(spark):
    df = spark.range(90_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 90 = 1 THEN 'warm'"
        " WHEN id % 5 > 0 THEN string(id) END AS key"
    )
    counts = as_dict(
        find_frequent_values(df, ["key"], 0.01), "key_value", "approx_rows"
    )
    assert counts == pytest.approx({"hot": 30_000, "warm": 1000}, abs=180)


def test_orphan_count_avoids_skew_on_unmatched_hot_key(skewed, monkeypatch):
    fact_df, dim_df = (df.withColumnRenamed("key", STORES.key) for df in skewed)
    joined_dfs = []

    def lookup_spy(*args, **kwargs):
        joined_dfs.append(lookup(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(keys, "lookup", lookup_spy)
    orphans_df = count_distinct_orphans(
        fact_df.union(fact_df), {STORES: dim_df.filter("store_code > 0")}, "id"
    )
    assert (
        as_dict(orphans_df, "key_value", "orphan_rows")[0]
        == fact_df.filter("store_code = 0").count()
    )
    assert max_partition_fraction(joined_dfs[0]) < 0.3
