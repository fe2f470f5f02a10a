"""Publishing model output together with its evaluation metrics."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from tillstar.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Default year to hold out from training and use for evaluation.
HOLDOUT_YEAR = 2024

QualityMetrics = Mapping[str, float | None]


def publish_with_metrics(
    table_name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], QualityMetrics],
    warehouse: Warehouse | None,
) -> DataFrame:
    """Publish predictions as a table and store their metrics in a note of the same name."""
    warehouse = warehouse or Warehouse(predictions.sparkSession)
    staged = warehouse.stage(table_name, predictions)
    metrics = evaluate(warehouse.scan(staged))
    warehouse.publish({table_name: staged}, {table_name: metrics})
    log.info("%s: %s", table_name, metrics)
    return warehouse.read(table_name)
