"""Repeat purchase prediction.

The model is trained on purchase history as of the start of the previous year, labelled by whether
the customer bought during that year. It then scores history as of the start of the target year, so
no data from the target year leaks into training.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.models.evaluation import (
    HOLDOUT_YEAR,
    QualityMetrics,
    publish_with_metrics,
)
from tillstar.plans.star import open_star
from tillstar.schema import USERS
from tillstar.storage.scratch import materialise
from tillstar.storage.warehouse import Warehouse


def _aggregate_purchase_history(year: int) -> Column:
    """Aggregate a customer's sales before ``year`` and flag whether they bought in that year."""
    sale_date = F.col("date_timestamp").cast("date")
    days_before_cutoff = F.datediff(
        F.make_date(F.lit(year), F.lit(1), F.lit(1)), sale_date
    )
    days_since_sale = F.when(days_before_cutoff > 0, days_before_cutoff)
    return F.struct(
        F.count(days_since_sale).alias("prior_sales"),
        F.count_if(F.year(sale_date) == year - 1).alias("recent_sales"),
        F.min(days_since_sale).alias("days_since_last"),
        F.max(days_since_sale).alias("days_since_first"),
        F.bool_or(F.year(sale_date) == year).alias("bought_again"),
    )


def _build_examples(customers: DataFrame, history_column: str) -> DataFrame:
    feature_columns = (
        "prior_sales",
        "recent_sales",
        "days_since_last",
        "days_since_first",
    )
    # Expected number of sales since the last one, at the customer's historical purchase rate.
    expected_sales = (
        F.col("days_since_last") * F.col("prior_sales") / F.col("days_since_first")
    )
    return (
        customers.select(USERS.key, f"{history_column}.*")
        .filter(F.col("prior_sales") > 0)
        .withColumn(
            "features",
            array_to_vector(F.array(*map(F.log1p, (*feature_columns, expected_sales)))),
        )
        .withColumn("label", F.col("bought_again").cast("double"))
    )


def _fit_and_score(train_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    num_examples, num_positives = train_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if num_positives in (0, num_examples):
        # With fewer than two classes to train on, fall back to the Laplace-smoothed base rate.
        return scoring_df.withColumn(
            "score", F.lit((num_positives + 1) / (num_examples + 2))
        )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(train_df)
    return model.transform(scoring_df).withColumn(
        "score", vector_to_array(F.col("probability"))[1]
    )


def _evaluate_scores(scores: DataFrame) -> QualityMetrics:
    labelled = scores.withColumn("label", F.col("bought_again").cast("double"))
    if labelled.select("label").distinct().count() < 2:
        return {"area_under_roc": None}
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
    return {"area_under_roc": evaluator.evaluate(labelled)}


def predict_repeat_purchase(
    spark: SparkSession,
    folder: str,
    *,
    year: int = HOLDOUT_YEAR,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Predict each prior buyer's probability of buying in ``year`` and publish with actuals."""
    star = open_star(spark, folder)
    customers = materialise(
        star.sales_of(USERS)
        .groupBy(USERS.key)
        .agg(
            _aggregate_purchase_history(year - 1).alias("past"),
            _aggregate_purchase_history(year).alias("present"),
        )
        .join(star.table(USERS).select(USERS.key), USERS.key)
    )
    scores = _fit_and_score(
        _build_examples(customers, "past"), _build_examples(customers, "present")
    ).select(USERS.key, "prior_sales", "days_since_last", "bought_again", "score")
    return publish_with_metrics(
        "repeat_purchase_scores", scores, _evaluate_scores, warehouse
    )
