"""Detection of hot keys: skewed keys with too many rows for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.sinks.scratch import materialize

MAX_ROWS_PER_KEY = 50_000

# Expected number of sampled rows for a key at the hot key threshold.
SAMPLE_ROWS_AT_THRESHOLD = 50


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int, extra_aggs: Sequence[Column] = ()
) -> DataFrame | None:
    """Return the keys with more than about `max_rows` rows, or None if there are none.

    Each row includes the number of `slices` to split the key into, plus `extra_aggs`. All values
    are estimated from a sample, so use them only to choose an execution plan, never as results.
    """
    fraction = min(1.0, SAMPLE_ROWS_AT_THRESHOLD / max_rows)
    hot_keys = (
        df.sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.ceil(F.count("*") / fraction / max_rows).alias("slices"), *extra_aggs)
        .filter(F.col("slices") > 1)
    )
    return None if hot_keys.isEmpty() else materialize(hot_keys)
