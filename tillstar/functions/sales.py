"""Sales labels shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schema import WEB_STORE_TYPE


def sales_channel(store_type: Column) -> Column:
    """Return 'Web' for the web store and 'Offline' for any other store type, including null."""
    return F.when(store_type == WEB_STORE_TYPE, "Web").otherwise("Offline")
