"""Bounded-size sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, xxhash64

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14

# Spark falls back to sort-based aggregation at 128 groups per task. 4096 sketches use up to 64 MB.
SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def hll_sketch(value: Column | str) -> Column:
    """Aggregate values into a HyperLogLog sketch that can be stored and merged.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(xxhash64(value), _REGISTER_BITS)
