"""Data sketches for approximate aggregation that can be stored and merged."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def distinct_sketch(column: Column) -> Column:
    """Aggregate a column of any type into a HyperLogLog sketch of its distinct non-null values."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), DISTINCT_SKETCH_BITS
    )
