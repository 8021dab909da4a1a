"""Change detection for keyed time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.operators.hot_keys import MAX_ROWS_PER_KEY, find_hot_keys
from gridledger.operators.ordered import rows_before, with_previous
from gridledger.operators.slices import append_slice_key, is_sliced
from gridledger.sinks.scratch import materialize


def detect_value_changes(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    value_col: str,
    max_rows: int = MAX_ROWS_PER_KEY,
) -> DataFrame:
    """Return a row for each key's first value and for each subsequent change in value.

    Timestamp ties keep the highest value, and values are compared with null-safe equality. Keys
    and timestamps must not be null. The result has the key, timestamp and value columns, plus:

    - `change_no`: the 1-based sequence number within the key.
    - `previous`: a struct of the preceding observation's time and value, null for the first.
    - `next_change`: the timestamp of the next change, null for the last.

    Most keys have few rows and need one shuffle. Hot keys with more than about `max_rows` rows
    are split into time slices instead. Sampling affects only the execution plan, not the result.
    Slice-partitioned input is already well distributed and needs no shuffle.
    """
    keys = append_slice_key(df, keys)
    observations = df.select(
        *keys, F.col(timestamp_col).alias("time"), F.col(value_col).alias("value")
    )
    quartiles = F.percentile_approx(F.unix_micros("time"), [0.25, 0.75])
    time_iqr = (quartiles[1] - quartiles[0]).alias("span")
    hot_keys = (
        None
        if is_sliced(df)
        else find_hot_keys(observations, keys, max_rows, [time_iqr])
    )
    if hot_keys is None:
        changes = _detect_changes_by_key(observations, keys)
    else:
        unskewed = _detect_changes_by_key(
            observations.join(hot_keys, keys, "left_anti"), keys
        )
        changes = unskewed.unionByName(
            _detect_changes_by_slice(observations.join(hot_keys, keys), keys)
        )
    return changes.withColumnsRenamed({"time": timestamp_col, "value": value_col})


def _drop_unchanged(observations: DataFrame) -> DataFrame:
    unchanged = F.col("previous").isNotNull() & F.col("previous.value").eqNullSafe(
        F.col("value")
    )
    return observations.filter(~unchanged)


def _number_changes(changes: DataFrame, keys: list[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("time")
    return changes.withColumns(
        {
            "change_no": F.row_number().over(window),
            "next_change": F.lead("time").over(window),
        }
    )


def _detect_changes_by_key(observations: DataFrame, keys: list[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("time", "value")
    deduped = (
        observations.withColumn(
            "outdone", F.lead("time").over(window).eqNullSafe(F.col("time"))
        )
        .filter(~F.col("outdone"))
        .drop("outdone")
    )
    lagged = deduped.withColumn(
        "previous", F.lag(F.struct("time", "value")).over(window)
    )
    return _number_changes(_drop_unchanged(lagged), keys)


def _detect_changes_by_slice(observations: DataFrame, keys: list[str]) -> DataFrame:
    """Detect changes for hot keys by splitting each key into time slices.

    The slice width is `span`, the interquartile range of the key's timestamps, divided by `slices`.
    """
    slice_keys = [*keys, "slice"]
    slice_micros = F.greatest(F.col("span") / F.col("slices"), F.lit(1.0))
    deduped = (
        observations.withColumn("slice", F.floor(F.unix_micros("time") / slice_micros))
        .groupBy(*slice_keys, "time")
        .agg(F.max("value").alias("value"))
    )
    lagged = with_previous(
        materialize(deduped).withColumn("point", F.struct("time", "value")),
        "previous",
        "point",
        keys=keys,
        order=["time"],
        time_slice=F.col("slice"),
    )
    changes = materialize(
        _number_changes(_drop_unchanged(lagged.drop("point")), slice_keys)
    )
    slice_stats = changes.groupBy(*slice_keys).agg(
        F.count("*").alias("n"), F.min("time").alias("first")
    )
    slice_offsets = slice_stats.select(
        *slice_keys,
        F.zeroifnull(F.sum("n").over(rows_before(keys, ["slice"])))
        .cast("int")
        .alias("earlier"),
        F.lead("first")
        .over(Window.partitionBy(*keys).orderBy("slice"))
        .alias("next_slice"),
    )
    return (
        changes.join(slice_offsets, slice_keys, "left")
        .withColumn("change_no", F.col("earlier") + F.col("change_no"))
        .withColumn("next_change", F.coalesce("next_change", "next_slice"))
        .drop("slice", "earlier", "next_slice")
    )
