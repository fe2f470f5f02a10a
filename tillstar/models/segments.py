"""Customer segmentation."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans.star import open_star
from tillstar.reports.customers import aggregate_customer_activity


def with_segments(
    df: DataFrame, feature_columns: Sequence[str], segments: int
) -> DataFrame:
    """Add a k-means ``segment`` column, scaling each feature to unit standard deviation.

    Segment IDs follow the sort order of the cluster centres, so they are stable between runs.
    """
    stddevs = df.agg(
        *[F.stddev_pop(name).alias(name) for name in feature_columns]
    ).first()
    scaled_features = [
        F.col(name) / stddevs[name] for name in feature_columns if stddevs[name]
    ]
    if not scaled_features:
        return df.withColumn("segment", F.lit(0))

    features_df = df.withColumn("features", array_to_vector(F.array(*scaled_features)))
    model = KMeans(k=segments, seed=0, maxIter=60, tol=0.005).fit(features_df)
    centres = [tuple(centre) for centre in model.clusterCenters()]
    segment_ids = F.lit([sorted(centres).index(centre) for centre in centres])
    segment = segment_ids[F.col("prediction")].alias("segment")
    return model.transform(features_df).select(*df.columns, segment)


def segment_customers(
    spark: SparkSession, folder: str, *, segments: int = 5
) -> DataFrame:
    """Cluster buyers on log-transformed recency, frequency and units purchased."""
    features = {
        "recency": F.log1p("recency_days"),
        "frequency": F.log1p("n_sales"),
        "volume": F.log1p(F.greatest("units", F.lit(0))),
    }
    buyers = aggregate_customer_activity(open_star(spark, folder)).filter(
        F.col("n_sales") > 0
    )
    features_df = buyers.withColumns(features).select("user_uuid", *features)
    return with_segments(features_df, list(features), segments)
