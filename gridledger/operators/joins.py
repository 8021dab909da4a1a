"""Joins between two large inputs that both grow with the data.

Spark estimates input sizes in compressed bytes, and market data compresses very well. By default
it would broadcast millions of readings and miss skewed partitions with millions of duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.operators.hot_keys import MAX_ROWS_PER_KEY, find_hot_keys
from gridledger.operators.slices import (
    SLICE_COLUMN,
    SlicePartitioner,
    append_slice_key,
    is_sliced,
)
from gridledger.sinks.scratch import materialize

MAX_BROADCAST_ROWS = 1_000_000


def materialize_lookup(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize a narrow lookup, hinting a broadcast join if small and sort-merge otherwise."""
    materialized = materialize(df)
    return materialized.hint(
        "broadcast" if materialized.count() <= max_rows else "merge"
    )


def join_large(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two inputs with few rows per key, never broadcasting either side.

    If both sides are slice-partitioned, they must share the same slices, which the result keeps.
    """
    if not (is_sliced(left) and is_sliced(right)):
        left = left.drop(SLICE_COLUMN)
        right = right.drop(SLICE_COLUMN)
    return left.join(right.hint("merge"), append_slice_key(left, keys), how)


def join_repeated(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    on_both_sides: bool = False,
    max_rows: int = MAX_ROWS_PER_KEY,
    slices: SlicePartitioner | None = None,
) -> DataFrame:
    """Inner join two inputs, handling key skew in `left` or, optionally, on both sides.

    Keys with more than about `max_rows` rows are salted across several tasks, and the other side's
    matching rows are replicated to each. If there are no hot keys and `slices` is given, it
    co-partitions both sides. The first two keys must then be the timestamp and the zone.
    """
    keys, salt_cols = list(keys), []
    left_hot_keys = find_hot_keys(left, keys, max_rows)
    right_hot_keys = find_hot_keys(right, keys, max_rows) if on_both_sides else None
    if left_hot_keys is not None:
        salt_cols.append("_left_salt")
        left, right = _salt_join_inputs(left, right, left_hot_keys, keys, salt_cols[-1])
    if right_hot_keys is not None:
        salt_cols.append("_right_salt")
        right, left = _salt_join_inputs(
            right, left, right_hot_keys, keys, salt_cols[-1]
        )
    if slices and not salt_cols:
        left, right = (slices.deal(side, *keys[:2]) for side in (left, right))
    return join_large(left, right, [*keys, *salt_cols]).drop(*salt_cols)


def _salt_join_inputs(
    skewed: DataFrame,
    replicated: DataFrame,
    hot_keys: DataFrame,
    keys: list[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    num_salts = F.coalesce("slices", F.lit(1))
    # Sort first so salt assignment is deterministic across task retries.
    skewed = (
        skewed.join(hot_keys, keys, "left")
        .sortWithinPartitions(*skewed.columns)
        .withColumn(salt_col, F.monotonically_increasing_id() % num_salts)
    )
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    replicated = replicated.join(hot_keys, keys, "left").withColumn(salt_col, all_salts)
    return skewed.drop("slices"), replicated.drop("slices")
