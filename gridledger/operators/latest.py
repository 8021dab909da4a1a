"""Deterministic deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.numeric import zero_if_null
from gridledger.functions.times import MICROS_PER_HOUR, micros_past_hour, utc_hour_start
from gridledger.operators.slices import append_slice_key, is_sliced

QUARTER_HOUR_OFFSETS = [quarter * MICROS_PER_HOUR // 4 for quarter in range(4)]


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest `order_cols` values for each key, ranking nulls lowest.

    The remaining columns break ties, so the result is independent of input order. Using an
    aggregate instead of a window combines any number of duplicates map-side, before the shuffle.
    """
    keys = append_slice_key(df, keys)
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*df.columns)


def aggregate_latest_by_hour(
    raw: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the `count` and `mean` of each series' latest non-null values per `hour_start`.

    The latest value for a timestamp has the highest `ingested_at`, with ties broken by highest
    value. Deduplicating and then averaging would shuffle nearly all rows twice. Market intervals
    start on the quarter hour, so a single aggregate can deduplicate all four quarters at once.
    Only rows with an irregular `datetime` are deduplicated beforehand. Slice-partitioned input
    needs no shuffle, so it is simply deduplicated and then averaged.
    """
    order_cols = ["ingested_at", value_col]
    past_hour = F.col("past_hour")
    df = raw.select("datetime", *keys, *order_cols, *append_slice_key(raw))
    group_cols = [utc_hour_start("datetime").alias("hour_start"), *keys]
    if is_sliced(df):
        latest = get_latest_per_key(df, ["datetime", *keys], order_cols)
        by_hour = latest.filter(F.col(value_col).isNotNull()).groupBy(
            *append_slice_key(df, group_cols)
        )
        return by_hour.agg(F.count("*").alias("count"), F.avg(value_col).alias("mean"))

    is_regular = micros_past_hour("datetime").isin(QUARTER_HOUR_OFFSETS)
    irregular_rows = get_latest_per_key(
        df.filter(~is_regular), ["datetime", *keys], order_cols
    )

    quarter_values = [
        F.max(F.when(past_hour == q, F.struct(*order_cols)))[value_col]
        for q in QUARTER_HOUR_OFFSETS
    ]
    irregular_value = F.when(~past_hour.isin(QUARTER_HOUR_OFFSETS), F.col(value_col))
    count = F.count(irregular_value) + sum(
        value.isNotNull().cast("int") for value in quarter_values
    )
    total = sum(map(zero_if_null, [*quarter_values, F.sum(irregular_value)]))
    return (
        df.filter(is_regular)
        .union(irregular_rows)
        .withColumn("past_hour", micros_past_hour("datetime"))
        .groupBy(*group_cols)
        .agg(count.alias("count"), F.try_divide(total, count).alias("mean"))
        .filter(F.col("count") > 0)
    )
