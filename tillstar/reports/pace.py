"""Reports on the wall-clock time between consecutive sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import seconds_between
from tillstar.operators.measures import order_by_measure_desc
from tillstar.operators.ordering import with_next_row
from tillstar.plans.star import open_star
from tillstar.schema import SALE_TIMES, STORES
from tillstar.storage.scratch import materialise


def mean_gap_by_year(sale_times: DataFrame) -> DataFrame:
    """Compute the mean seconds to the next sale per ``year``, even if that sale is in a later year.

    Consecutive gaps sum to the overall time span, so each year's first sale, last sale and count
    are sufficient. Only the yearly aggregates need sorting.
    """
    next_year_first_sale = F.lead("first").over(Window.orderBy("year"))
    span_seconds = seconds_between(
        F.col("first"), F.coalesce(next_year_first_sale, "last")
    )
    n_gaps = F.col("n_sales") - next_year_first_sale.isNull().cast("int")
    return (
        sale_times.groupBy(F.year("date_timestamp").alias("year"))
        .agg(
            F.min("date_timestamp").alias("first"),
            F.max("date_timestamp").alias("last"),
            F.count("*").alias("n_sales"),
        )
        .select("year", F.try_divide(span_seconds, n_gaps).alias("actual_time_taken"))
    )


def sale_gap_by_year(spark: SparkSession, folder: str, *, top: int = 5) -> DataFrame:
    """Find the years with the longest mean time between sales, in seconds."""
    gaps = mean_gap_by_year(open_star(spark, folder).table(SALE_TIMES))
    return order_by_measure_desc(gaps, "actual_time_taken", "year").limit(top)


def gap_to_next_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the seconds from each sale to the next sale across all stores."""
    star = open_star(spark, folder)
    sort_by = ("date_timestamp", "date_uuid")
    sales = with_next_row(
        star.table(SALE_TIMES).select(*sort_by), sort_by, star.outline(SALE_TIMES)
    )
    gap = seconds_between(F.col("date_timestamp"), F.col("next.date_timestamp"))
    return sales.select(
        "date_uuid",
        "date_timestamp",
        F.col("next.date_uuid").alias("next_date_uuid"),
        gap.alias("gap_seconds"),
    )


def sale_gap_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, median and maximum time between sales for each store.

    To avoid skew, sales are evenly range-partitioned by store and time, so the web store can span
    multiple tasks. The exact median keeps one count per distinct gap, which bounds its memory use:
    the six centuries of valid dates fit fewer than 200,000 distinct whole-second gaps.
    """
    star = open_star(spark, folder)
    sort_by = (STORES.key, "date_timestamp", "date_uuid")
    sales = materialise(star.sales_of(STORES).select(*sort_by))

    gap = seconds_between(F.col("date_timestamp"), F.col("next.date_timestamp"))
    return (
        with_next_row(sales, sort_by)
        .withColumn("gap", F.when(F.col("next.store_code") == F.col("store_code"), gap))
        .groupBy(STORES.key)
        .agg(
            F.count("*").alias("n_sales"),
            F.avg("gap").alias("mean_gap_seconds"),
            F.median("gap").alias("median_gap_seconds"),
            F.max("gap").alias("max_gap_seconds"),
        )
        # Use an inner join because the optimiser would push a semi join below the aggregate.
        .join(star.table(STORES).select(STORES.key), STORES.key)
    )
