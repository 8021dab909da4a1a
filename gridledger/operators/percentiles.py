"""Exact percentiles in bounded memory, for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task. A percentile depends only
on the two values around its rank, so clamping the data to a range that contains both leaves it
unchanged. For oversized groups, repeated histogram passes narrow this range (the bracket), and
`percentile` then runs on the clamped values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.sinks.scratch import materialize

MAX_VALUES_PER_TASK = 200_000
BINS_PER_PASS = 4_096


def aggregate_with_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    percentiles: Mapping[str, float],
    others: Sequence[Column] = (),
    max_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Group by `keys` and compute linearly interpolated percentiles of `value`.

    Args:
        df: input rows with non-null keys and values.
        weight: an integer column with the number of observations each row represents.
        percentiles: maps output column names to fractions from 0 to 1.
        others: additional aggregates to compute in the same pass.
        max_values: the maximum number of distinct values per group that a task may hold.
    """
    keys, df = list(keys), materialize(df)
    observations = df.select(
        *keys, F.col(value).alias("_value"), F.col(weight).alias("_weight")
    )
    ranges = observations.groupBy(*keys).agg(
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
        F.count("*").alias("_inside"),
    )
    too_wide = (F.col("_inside") > max_values) & (F.col("_low") < F.col("_high"))
    large_groups = ranges.filter(too_wide)

    clamped = dict.fromkeys(percentiles, F.col(value))
    if not large_groups.isEmpty():
        large_groups = materialize(large_groups)
        for name, fraction in percentiles.items():
            low_col = f"_low_{name}"
            high_col = f"_high_{name}"
            brackets = _refine_brackets(
                observations, keys, large_groups, fraction, too_wide
            )
            df = df.join(brackets.toDF(*keys, low_col, high_col), keys, "left")
            # Small groups have null bounds, which `least` and `greatest` skip.
            clamped[name] = F.least(F.greatest(value, low_col), high_col)

    percentile_aggs = (
        F.percentile(clamped[n], p, F.col(weight)).alias(n)
        for n, p in percentiles.items()
    )
    return df.groupBy(*keys).agg(*percentile_aggs, *others)


def _refine_brackets(
    observations: DataFrame,
    keys: list[str],
    brackets: DataFrame,
    fraction: float,
    too_wide: Column,
) -> DataFrame:
    """Narrow the brackets until none is too wide. Each pass shrinks every remaining bracket."""
    converged = brackets.limit(0)
    while not brackets.isEmpty():
        refined = materialize(
            _refine_brackets_once(observations, keys, brackets, fraction)
        )
        converged = converged.unionByName(refined.filter(~too_wide))
        brackets = refined.filter(too_wide)
    return converged.select(*keys, "_low", "_high")


def _refine_brackets_once(
    observations: DataFrame, keys: list[str], brackets: DataFrame, fraction: float
) -> DataFrame:
    """Split each bracket into equal-width bins and keep the one containing the percentile."""
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    bin_index = (
        F.when(value < low, -1)
        .when(value > high, BINS_PER_PASS + 1)
        .otherwise(F.floor((value - low) / (high - low) * BINS_PER_PASS))
    )
    bins = (
        observations.join(brackets, keys)
        .groupBy(*keys, bin_index.alias("_bin"))
        .agg(
            F.min(value).alias("_least"),
            F.max(value).alias("_greatest"),
            F.sum("_weight").alias("_weight"),
            F.count("*").alias("_rows"),
        )
    )
    group_window = Window.partitionBy(*keys)
    cumulative_bins = bins.withColumns(
        {
            "_through": F.sum("_weight").over(group_window.orderBy("_bin")),
            "_position": (F.sum("_weight").over(group_window) - 1) * fraction,
        }
    )
    target_bins = cumulative_bins.filter(
        (F.col("_through") > F.floor("_position"))
        & (F.col("_through") - F.col("_weight") <= F.ceil("_position"))
    )
    # If the rank falls between two bins, the lower bin's max and upper bin's min are exact bounds.
    bounds = F.min("_greatest"), F.max("_least")
    return target_bins.groupBy(*keys).agg(
        F.least(*bounds).alias("_low"),
        F.greatest(*bounds).alias("_high"),
        F.when(F.count("*") == 1, F.max("_rows")).otherwise(0).alias("_inside"),
    )
