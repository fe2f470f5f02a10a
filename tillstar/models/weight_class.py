"""Delivery class prediction for products with unknown weight."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.models.evaluation import QualityMetrics, publish_with_metrics
from tillstar.plans.star import open_star
from tillstar.schema import PRODUCTS
from tillstar.storage.scratch import materialise
from tillstar.storage.warehouse import Warehouse

# Products added on or before this day of the month (about 20%) form the test set.
LAST_TEST_DAY = 6
# Feature hashing needs no vocabulary limit, so no terms are dropped however large the catalogue.
NUM_HASH_FEATURES = 2**16


def _product_terms() -> Column:
    """Build an array of feature terms from a product's name, category and price bucket."""
    name = F.lower(F.coalesce("product_name", F.lit("")))
    words = F.regexp_extract_all(name, F.lit(r"\p{L}+"), 0)
    price_bucket = F.floor(F.log2(F.col("product_price") + 1))
    attribute_terms = [
        F.concat_ws(":", F.lit("category"), "category"),
        F.concat_ws(":", F.lit("price"), price_bucket),
        F.concat_ws(":", F.lit("both"), "category", price_bucket),
    ]
    return F.concat(words, F.array(*attribute_terms))


def with_predicted_class(products: DataFrame) -> DataFrame:
    """Add ``predicted_class`` using a classifier fitted on the training rows' ``known_class``."""
    terms_df = products.withColumn("terms", _product_terms())
    train_df = terms_df.filter(F.col("data_role") == "train")
    classes = sorted(
        row.known_class for row in train_df.select("known_class").distinct().collect()
    )
    if len(classes) < 2:
        only_class = F.lit(classes[0] if classes else None).cast("string")
        return products.withColumn("predicted_class", only_class)

    label = F.array_position(F.lit(classes), F.col("known_class")) - 1
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_HASH_FEATURES,
            binary=True,
        ),
        LogisticRegression(regParam=0.001, standardization=False, maxIter=30, tol=1e-4),
    ]
    model = Pipeline(stages=stages).fit(train_df.withColumn("label", label))
    predicted_class = F.lit(classes)[F.col("prediction").cast("int")].alias(
        "predicted_class"
    )
    return model.transform(terms_df).select(*products.columns, predicted_class)


def _evaluate_predictions(products: DataFrame) -> QualityMetrics:
    is_correct = (F.col("predicted_class") == F.col("known_class")).cast("int")
    test_df = products.filter(F.col("data_role") == "test")
    return test_df.agg(F.avg(is_correct).alias("test_accuracy")).first().asDict()


def predict_weight_class(
    spark: SparkSession, folder: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Predict each product's delivery class from its name, category and price.

    Cleaning defaults products with unknown weight to the truck class; this gives a better estimate.
    """
    data_role = (
        F.when(F.isnull("weight"), "unknown")
        .when(F.dayofmonth("date_added") <= LAST_TEST_DAY, "test")
        .otherwise("train")
    )
    known_class = F.when(F.isnotnull("weight"), F.col("weight_class"))
    products = open_star(spark, folder).table(PRODUCTS)
    products = materialise(
        products.withColumns({"data_role": data_role, "known_class": known_class})
    )
    predictions = with_predicted_class(products).select(
        PRODUCTS.key, "data_role", "known_class", "predicted_class"
    )
    return publish_with_metrics(
        "weight_class_predictions", predictions, _evaluate_predictions, warehouse
    )
