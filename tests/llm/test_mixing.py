"""Tests for source mixing against hand-computed budgets and a reference epoch sampler."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import as_dict, assert_same_rows
from tests.llm.corpora import with_conflicting_columns
from tillstar.llm.mixing import MixtureConfig, compute_leaf_budgets, mix_sources
from tillstar.operators.frames import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
SIZES_SCHEMA = "lang string, source string, n_tokens long"
DOMAINS = {"web": ["a", "b", "c"], "books": ["d"]}


@pytest.mark.parametrize(
    ("available", "budgets"),
    [
        pytest.param([900, 900, 900, 900], [300, 100, 200, 400], id="no shortage"),
        pytest.param(
            [50, 900, 900, 900], [50, 350, 200, 400], id="a sibling source makes up"
        ),
        pytest.param(
            [50, 60, 900, 900], [50, 60, 490, 400], id="then a sibling language"
        ),
        pytest.param([50, 60, 70, 900], [50, 60, 70, 820], id="then another domain"),
        pytest.param([50, 60, 70, 80], [50, 60, 70, 80], id="everything runs out"),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(
    spark, available, budgets
):
    sizes_df = create_literal_df(
        spark, zip(["en", "en", "de", "en"], "abcd", available), SIZES_SCHEMA
    )
    config = MixtureConfig(
        DOMAINS, {"web": 0.6, "books": 0.4}, {"en": 2}, {"a": 3}, tokens=1000
    )
    assert as_dict(compute_leaf_budgets(sizes_df, config), "source", "budget") == dict(
        zip("abcd", budgets)
    )


def test_large_budgets_sum_exactly_and_zero_weight_gets_zero_budget(spark):
    sizes_df = create_literal_df(
        spark,
        [("en", source, 10**14) for source in ["a", "b", None, "x"]],
        SIZES_SCHEMA,
    )
    config = MixtureConfig(source_weights={"x": 0}, tokens=10**14)
    budgets = as_dict(compute_leaf_budgets(sizes_df, config), "source", "budget")
    assert budgets.pop("x") == 0
    assert sorted(budgets.values()) == [10**14 // 3, 10**14 // 3, 10**14 // 3 + 1]


def reference_epoch_sample(
    rows, budget: int, config: MixtureConfig
) -> list[tuple[int, int]]:
    def md5_hex(text: str) -> str:
        return hashlib.md5(text.encode()).hexdigest()

    sampled = []
    for epoch in range(config.most_epochs):
        rows_by_hash = {
            md5_hex(f"{config.seed}:{epoch}:{i}:{md5_hex(text)}"): (i, text)
            for i, text in rows
        }
        for _, (doc_id, text) in sorted(rows_by_hash.items()):
            if len(text.split()) > 2 * budget:
                return sampled
            sampled.append((doc_id, epoch))
            budget -= len(text.split())
    return sampled


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_each_leaf_samples_epoch_prefix_closest_to_budget(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    rows = [
        (doc_id, "w " * rng.randint(1, 60), rng.choice(["en", "de", None]), source)
        for doc_id, source in enumerate(
            rng.choices([*"abcd", None], [40, 1, 5, 3, 2], k=6000)
        )
    ]
    config = MixtureConfig(
        DOMAINS, {"web": 6}, {"en": 2}, {"a": 4}, most_epochs=3, seed=len(session)
    )
    sizes_df = create_literal_df(
        spark, [(*row[2:], len(row[1].split())) for row in rows], SIZES_SCHEMA
    )
    expected = []
    for leaf in compute_leaf_budgets(sizes_df, config).collect():
        leaf_rows = [row[:2] for row in rows if row[2:] == (leaf.lang, leaf.source)]
        expected += reference_epoch_sample(leaf_rows, leaf.budget, config)

    mixed_df = mix_sources(
        create_literal_df(spark, rows, DOCUMENTS_SCHEMA).repartition(5), config
    )
    assert_same_rows(mixed_df.select("doc_id", "epoch"), expected)
    assert {epoch for _, epoch in expected} == {0, 1, 2}
    plan = mixed_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas"))


def test_handles_edge_case_rows_conflicting_columns_and_custom_token_counts(spark):
    nonempty_rows = [
        (None, "a b", None, None),
        (1, "c", "en", "a"),
        (1, "c", "en", "a"),
    ]
    nonempty_rows.append((2, "long " * 400_000, "en", "d"))
    rows = [*nonempty_rows, (3, None, "en", "a"), (4, " \n", "fr", "b")]
    documents_df = with_conflicting_columns(
        create_literal_df(spark, rows, DOCUMENTS_SCHEMA)
    )
    mixed_df = mix_sources(
        documents_df, MixtureConfig(DOMAINS, corpus_share=5, most_epochs=2)
    )
    epoch_rows = [
        (None, "other", 2),
        (1, "web", 1),
        (1, "web", 1),
        (2, "books", 400_000),
    ]
    expected = [(*row, epoch, "my weight") for row in epoch_rows for epoch in (0, 1)]
    assert_same_rows(
        mixed_df.select("doc_id", "domain", "n_tokens", "epoch", "weight"), expected
    )
    assert mix_sources(documents_df, MixtureConfig(), tokens=F.lit(7)).count() == len(
        rows
    )


def test_empty_input_returns_empty_mixture(spark):
    assert (
        mix_sources(
            create_literal_df(spark, [], DOCUMENTS_SCHEMA), MixtureConfig(tokens=100)
        ).collect()
        == []
    )
