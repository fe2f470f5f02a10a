"""Forecast next year's monthly order counts per store type.

A Poisson regression fits a separate intercept for each store type, while trend and seasonality are
shared across the chain: small store types have too few monthly orders to estimate their own
seasonality.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import month_index
from tillstar.models.evaluation import (
    HOLDOUT_YEAR,
    QualityMetrics,
    publish_with_metrics,
)
from tillstar.plans.star import open_star
from tillstar.schema import STORE_TYPES, STORES
from tillstar.storage.scratch import materialise
from tillstar.storage.warehouse import Warehouse

# ``offset`` counts months from January of the forecast year, so historical offsets are negative.
_TYPE_AND_MONTH = ["store_type", "offset"]


def _build_features(training_df: DataFrame) -> Column:
    """Build a feature vector of linear trend and one-hot encoded store type and month of year.

    Features that are constant in the training data are omitted. Regularisation handles any
    remaining collinearity, such as between trend and seasonality with a single year of data.
    """
    month_of_year = F.pmod("offset", F.lit(12))
    distinct_aggs = [
        F.sort_array(F.collect_set(c)) for c in ("offset", "store_type", month_of_year)
    ]
    offsets, store_types, months_of_year = training_df.agg(*distinct_aggs).first()
    features = [F.col("offset") / 12] if len(offsets) > 1 else []
    for column, levels in (
        (F.col("store_type"), store_types),
        (month_of_year, months_of_year),
    ):
        features += [
            (column == level).cast("double") for level in levels if len(levels) > 1
        ]
    return array_to_vector(F.array(*features).cast("array<double>"))


def _build_training_data(history_df: DataFrame) -> DataFrame:
    """Zero-fill the order history for months in which a store type had no orders.

    Months with no orders across the whole chain are excluded because they reflect closures rather
    than demand. Months before a store type's first order are also excluded.
    """
    type_window = Window.partitionBy("store_type")
    first_order_offset = F.min(F.when(F.isnotnull("orders"), F.col("offset"))).over(
        type_window
    )
    return (
        history_df.groupBy("offset")
        .pivot("store_type", list(STORE_TYPES))
        .sum("orders")
        .unpivot("offset", None, "store_type", "orders")
        .withColumn("opened", first_order_offset)
        .filter(F.col("offset") >= F.col("opened"))
        .fillna({"orders": 0})
    )


def forecast_year(history_df: DataFrame) -> DataFrame:
    """Return twelve months of ``forecast_orders`` and constant ``baseline_orders`` per store type.

    Args:
        history_df: Historical ``orders`` per ``store_type`` and negative month ``offset``.
    """
    horizon_df = (
        history_df.groupBy("store_type")
        .agg((F.sum("orders") / -F.min("offset")).alias("baseline_orders"))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(11))))
    )
    if history_df.isEmpty():
        return horizon_df.withColumn("forecast_orders", F.col("baseline_orders"))

    regression = GeneralizedLinearRegression(
        family="poisson",
        labelCol="orders",
        predictionCol="forecast_orders",
        regParam=1e-3,
        tol=1e-4,
    )
    training_df = materialise(_build_training_data(history_df))
    features = _build_features(training_df)
    model = regression.fit(training_df.withColumn("features", features))
    return model.transform(horizon_df.withColumn("features", features)).drop("features")


def _evaluate_forecast(months: DataFrame) -> QualityMetrics:
    mae_aggs = [
        F.avg(F.abs(F.col(f"{name}_orders") - F.col("actual_orders"))).alias(
            f"{name}_mean_error"
        )
        for name in ("forecast", "baseline")
    ]
    return months.agg(*mae_aggs).first().asDict()


def forecast_monthly_sales(
    spark: SparkSession,
    folder: str,
    *,
    year: int = HOLDOUT_YEAR,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Forecast a year's monthly orders per store type from prior years and join the actuals."""
    star = open_star(spark, folder)
    month_offset = (month_index("date_timestamp") - year * 12).alias("offset")
    monthly_orders_df = materialise(
        star.join(star.timed_orders("store_code"), STORES, "store_type")
        .groupBy("store_type", month_offset)
        .agg(F.count("*").alias("orders"))
    )
    result_df = (
        forecast_year(monthly_orders_df.filter(F.col("offset") < 0))
        .join(monthly_orders_df, _TYPE_AND_MONTH, "left")
        .select(
            "store_type",
            (F.col("offset") + 1).alias("month"),
            F.coalesce("orders", F.lit(0)).alias("actual_orders"),
            "baseline_orders",
            "forecast_orders",
        )
    )
    return publish_with_metrics(
        "monthly_sales_forecast", result_df, _evaluate_forecast, warehouse
    )
