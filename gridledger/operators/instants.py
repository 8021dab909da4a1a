"""Bitmap-based timestamp lookups that avoid shuffling a series' rows.

A series reports at the same minutes of every hour, so a day of timestamps fits in one 24-bit
bitmap, or four for 15-minute data. Rows are aggregated into bitmaps map-side, which makes the
shuffle up to 24 times smaller and removes any number of duplicates. Irregular timestamps get
their own bitmaps, so results are always exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.times import (
    HOURS_OF_DAY,
    add_hours,
    micros_past_hour,
    utc_day,
    utc_hour_of_day,
    utc_midnight,
)
from gridledger.operators.slices import SlicePartitioner, append_slice_key


def _bitmap_key(timestamp_col: str) -> dict[str, Column]:
    return {
        "_day": utc_day(timestamp_col),
        "_past_hour": micros_past_hour(timestamp_col),
    }


def _build_hour_bitmaps(
    df: DataFrame, keys: Sequence[str], timestamp_col: str
) -> DataFrame:
    hour_bit = F.call_function(
        "shiftleft", F.lit(1), utc_hour_of_day(timestamp_col).cast("int")
    )
    return (
        df.withColumns(_bitmap_key(timestamp_col))
        .groupBy("_day", "_past_hour", *keys)
        .agg(F.bit_or(hour_bit).alias("_hours"))
    )


def count_distinct_per_timestamp(
    df: DataFrame, keys: Sequence[str], timestamp_col: str, value_col: str
) -> DataFrame:
    """Return the `count` of distinct `value_col` values per key and timestamp."""
    counts = F.array(
        *(F.sum(F.bit_get("_hours", F.lit(hour))) for hour in HOURS_OF_DAY)
    )
    hour_start = add_hours(utc_midnight("_day"), F.col("_hour"))
    return (
        _build_hour_bitmaps(df, [*keys, value_col], timestamp_col)
        .groupBy("_day", "_past_hour", *keys)
        .agg(counts.alias("_counts"))
        .select("*", F.posexplode("_counts").alias("_hour", "count"))
        .filter(F.col("count") > 0)
        .withColumn(
            timestamp_col,
            F.timestamp_micros(F.unix_micros(hour_start) + F.col("_past_hour")),
        )
        .select(*keys, timestamp_col, "count")
    )


def anti_join_on_timestamp(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    slices: SlicePartitioner | None = None,
) -> DataFrame:
    """Return the rows of `left` whose non-null key and timestamp have no match in `right`.

    If `left` is partitioned by `slices`, that partitioning is preserved. The zone must then be
    the first key.
    """
    keyed_left = left.withColumns(_bitmap_key(timestamp_col)).alias("own")
    bitmaps = _build_hour_bitmaps(right, keys, timestamp_col)
    bitmaps = (
        slices.deal(bitmaps, utc_midnight("_day"), keys[0]) if slices else bitmaps
    ).alias("taken")
    join_keys = append_slice_key(bitmaps, ["_day", "_past_hour", *keys])
    key_conditions = [
        F.col(f"own.{name}") == F.col(f"taken.{name}") for name in join_keys
    ]
    has_hour = F.bit_get("_hours", utc_hour_of_day(timestamp_col).cast("int")) == 1
    return keyed_left.join(bitmaps, [*key_conditions, has_hour], "left_anti").select(
        *left.columns
    )
