"""Tests for model quality on holdout data and for leakage of holdout data into training."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import builders as make
from tests.comparison import as_dict, assert_same_rows, run_duckdb_query
from tillstar.models.forecast import forecast_monthly_sales, forecast_year
from tillstar.models.recommendations import PRIOR_STRENGTH, recommend_products, suggest
from tillstar.models.repeat_purchase import predict_repeat_purchase
from tillstar.models.segments import segment_customers
from tillstar.models.weight_class import predict_weight_class
from tillstar.operators.frames import create_literal_df
from tillstar.schema import STAR_TABLES
from tillstar.sql import statement

MODELS = [
    forecast_monthly_sales,
    predict_repeat_purchase,
    predict_weight_class,
    recommend_products,
    segment_customers,
]


def raw_rows(input_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(input_dir) / f"{table_name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def without_last_year(sample_extracts, tmp_path_factory):
    """Write a copy of the sample extracts that excludes orders placed in 2024 or later."""
    _, sales = run_duckdb_query(sample_extracts, statement("dim_date_times"))
    holdout_keys = {key for key, timestamp, _ in sales if timestamp.year >= 2024}
    tables = {
        table.extract: raw_rows(sample_extracts, table.extract) for table in STAR_TABLES
    }
    orders = [
        row
        for row in tables["raw_orders"]
        if (row["date_uuid"] or "").lower() not in holdout_keys
    ]
    return make.write_extracts(
        tmp_path_factory.mktemp("early"), **tables | {"raw_orders": orders}
    )


def test_forecast_beats_baseline_without_leakage(
    spark, sample_extracts, without_last_year
):
    forecast_df = forecast_monthly_sales(spark, sample_extracts)
    forecast_pd = forecast_df.toPandas()
    errors = (
        forecast_pd[["forecast_orders", "baseline_orders"]]
        .sub(forecast_pd.actual_orders, axis=0)
        .abs()
    )
    assert errors.forecast_orders.sum() < errors.baseline_orders.sum()
    no_holdout_df = forecast_monthly_sales(spark, without_last_year)
    assert_same_rows(
        no_holdout_df.drop("actual_orders"), forecast_df.drop("actual_orders")
    )


def test_repeat_purchase_meets_auc_threshold_without_leakage(
    spark, sample_extracts, without_last_year, warehouse
):
    scores_df = predict_repeat_purchase(spark, sample_extracts, warehouse=warehouse)
    users_pd = scores_df.toPandas()
    positive_scores, negative_scores = (
        users_pd.score[users_pd.bought_again == label].to_numpy()
        for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.7
    reported_auc = warehouse.notes()["repeat_purchase_scores"]["area_under_roc"]
    assert reported_auc == pytest.approx(auc, abs=0.01)
    no_holdout_scores = as_dict(
        predict_repeat_purchase(spark, without_last_year), "user_uuid", "score"
    )
    assert no_holdout_scores == pytest.approx(as_dict(scores_df, "user_uuid", "score"))


def test_weight_classifier_beats_majority_class_without_leakage(
    spark, sample_extracts, extracts
):
    predictions_df = predict_weight_class(spark, sample_extracts)
    products_pd = predictions_df.toPandas()
    holdout_pd = products_pd[products_pd.data_role == "test"]
    majority_class = products_pd[products_pd.data_role == "train"].known_class.mode()[0]
    accuracy = (holdout_pd.predicted_class == holdout_pd.known_class).mean()
    assert accuracy >= (holdout_pd.known_class == majority_class).mean() + 0.1

    holdout_codes = set(holdout_pd.product_code)
    rows = raw_rows(sample_extracts, "raw_products")
    perturbed_rows = [
        row | {"weight": "999kg"} if row["product_code"] in holdout_codes else row
        for row in rows
    ]
    perturbed_df = predict_weight_class(spark, extracts(raw_products=perturbed_rows))
    assert_same_rows(
        perturbed_df.drop("known_class"), predictions_df.drop("known_class")
    )


def test_recommendations_beat_random_baseline_without_leakage(
    spark, sample_extracts, without_last_year
):
    past_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    available_products = set()
    for user, product, is_available, is_history in run_duckdb_query(
        sample_extracts, statement("purchases")
    )[1]:
        (past_purchases if is_history else holdout_purchases)[user].add(product)
        if is_history and is_available:
            available_products.add(product)
    candidates = {
        user: available_products - products for user, products in past_purchases.items()
    }
    expected_random_hits = sum(
        5 * len(holdout_purchases[user] & products) / len(products)
        for user, products in candidates.items()
    )

    recommendations_df = recommend_products(spark, sample_extracts)
    rows = recommendations_df.collect()
    assert Counter(row.user_uuid for row in rows) == dict.fromkeys(past_purchases, 5)
    assert all(row.product_code in candidates[row.user_uuid] for row in rows)
    assert all(
        row.bought_later == (row.product_code in holdout_purchases[row.user_uuid])
        for row in rows
    )
    assert sum(row.bought_later for row in rows) >= 2 * expected_random_hits
    no_holdout_df = recommend_products(spark, without_last_year)
    assert_same_rows(
        no_holdout_df.drop("bought_later"), recommendations_df.drop("bought_later")
    )


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(4)
    categories = {f"p{n:02}": [None, "a", "b"][n % 3] for n in range(30)}
    available = set(list(categories)[4:])
    history_sizes = [30, 28, 20, *[1, 2, 5, 9] * 6]
    purchases = {
        f"u{n}": set(rng.sample(list(categories), size))
        for n, size in enumerate(history_sizes)
    }
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    category_counts = Counter(
        categories[product] for product in buyer_counts.elements()
    )

    def compute_top_scores(products: set) -> list[float]:
        user_category_counts = Counter(categories[product] for product in products)
        affinity = {
            c: user_category_counts[c] / category_counts[c]
            + PRIOR_STRENGTH / buyer_counts.total()
            for c in category_counts
        }
        return sorted(
            buyer_counts[p] * affinity[categories[p]] for p in available - products
        )[::-1][:5]

    rows = [
        (u, p, categories[p], p in available)
        for u, products in purchases.items()
        for p in products
    ]
    schema = "user_uuid string, product_code string, category string, still_available boolean"
    result_df = suggest(create_literal_df(spark, rows, schema), top=5)
    expected = [
        (u, *pair)
        for u in purchases
        for pair in enumerate(compute_top_scores(purchases[u]), 1)
    ]
    assert_same_rows(
        result_df.select("user_uuid", "suggestion_rank", "score"), expected
    )


def test_segments_are_compact_and_match_nearest_centroid(spark, sample_extracts):
    customers_pd = segment_customers(spark, sample_extracts).toPandas()
    features, segments = (
        customers_pd[["recency", "frequency", "volume"]].to_numpy(),
        customers_pd.segment,
    )
    features = features / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (
        (features - features.mean(0)) ** 2
    ).sum()


@pytest.mark.parametrize("model", MODELS)
def test_models_return_no_rows_for_empty_input(spark, empty_extracts, model):
    assert model(spark, empty_extracts).isEmpty()


@pytest.mark.parametrize("model", MODELS)
def test_models_return_non_null_predictions_for_edge_cases(
    spark, awkward_extracts, model
):
    result_df = model(spark, awkward_extracts).drop("known_class")
    assert result_df.count() == result_df.dropna().count() > 0


def forecast_of(spark, monthly_orders: list[int]) -> list[float]:
    rows = [
        ("Local", index - len(monthly_orders), count)
        for index, count in enumerate(monthly_orders)
    ]
    history_df = create_literal_df(
        spark, rows, "store_type string, offset int, orders long"
    )
    return [
        row.forecast_orders
        for row in forecast_year(history_df).orderBy("offset").collect()
    ]


def test_forecast_preserves_tenfold_seasonal_peak(spark):
    monthly_orders = [100] * 11 + [1000]
    assert forecast_of(spark, monthly_orders * 5) == pytest.approx(
        monthly_orders, rel=0.03
    )


def test_forecast_is_consistent_across_history_lengths(spark):
    monthly_orders = [round(100 * 1.05**month) for month in range(13)]
    forecast_from_12 = forecast_of(spark, monthly_orders[1:])
    forecast_from_13 = forecast_of(spark, monthly_orders)
    assert (
        sum(monthly_orders[1:])
        < sum(forecast_from_12)
        < sum(forecast_from_13)
        < 1.05**12 * sum(monthly_orders[1:])
    )
    assert forecast_of(spark, [7]) == pytest.approx([7] * 12)


def test_actual_and_baseline_orders_match_hand_computed_values(spark, extracts):
    days = [
        "2023-09-30",
        "2023-12-31",
        "2023-12-01",
        "2024-02-29",
        "2024-02-01",
        "2025-01-01",
    ]
    sales = [make.sale(number, f"{day} 23:59:59") for number, day in enumerate(days)]
    orders = [
        make.order(number, date_uuid=make.uid(number)) for number in [*range(6), 3]
    ]
    input_dir = extracts(
        **make.valid_tables() | {"raw_sale_times": sales, "raw_orders": orders}
    )
    expected = [
        ("Local", month, 2 if month == 2 else 0, 0.75) for month in range(1, 13)
    ]
    assert_same_rows(
        forecast_monthly_sales(spark, input_dir).drop("forecast_orders"), expected
    )
