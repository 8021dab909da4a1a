"""Rolling statistics whose cost is independent of the window size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridledger.functions.numeric import zero_if_null


def with_rolling_stats(
    df: DataFrame,
    keys: Sequence[str],
    time_step: Column,
    value_col: str,
    window_size: int,
) -> DataFrame:
    """Add `count`, `mean` and sample `stddev` per key over the preceding `window_size` steps.

    A sliding frame would re-aggregate the whole window for every row, in a single task per key.
    Instead, time is split into blocks of `window_size` steps, so each window is the tail of one
    block plus the head of the next. Both are running aggregates, merged without subtracting large
    sums to avoid catastrophic cancellation. A task processes two blocks of a key at a time.
    """
    replicated = df.withColumn("_is_own", F.explode(F.lit([True, False]))).withColumns(
        {
            "_block": F.floor(time_step / window_size)
            + (~F.col("_is_own")).cast("int"),
            "_offset": F.pmod(time_step, F.lit(window_size)),
        }
    )
    block_window = Window.partitionBy("_block", *keys)
    frame_start = Window.unboundedPreceding
    head_moments = _window_moments(
        "_head",
        F.when(F.col("_is_own"), F.col(value_col)),
        block_window.orderBy("_offset").rangeBetween(frame_start, -1),
    )
    tail_moments = _window_moments(
        "_tail",
        F.when(~F.col("_is_own"), F.col(value_col)),
        block_window.orderBy(F.desc("_offset")).rangeBetween(frame_start, 0),
    )
    (n1, mean1, variance1), (n2, mean2, variance2) = map(F.col, head_moments), map(
        F.col, tail_moments
    )

    count = n1 + n2
    delta = zero_if_null(mean2 - mean1)
    tail_weight = F.try_divide(n2, count)
    within_sum_squares = zero_if_null(variance1) * n1 + zero_if_null(variance2) * n2
    total_sum_squares = within_sum_squares + delta * delta * n1 * tail_weight
    return (
        replicated.withColumns(head_moments | tail_moments)
        .filter("_is_own")
        .select(
            *df.columns,
            count.alias("count"),
            (F.coalesce(mean1, mean2) + delta * tail_weight).alias("mean"),
            F.sqrt(F.try_divide(total_sum_squares, count - 1)).alias("stddev"),
        )
    )


def _window_moments(prefix: str, value: Column, frame: WindowSpec) -> dict[str, Column]:
    return {
        f"{prefix}_count": F.count(value).over(frame),
        f"{prefix}_mean": F.avg(value).over(frame),
        f"{prefix}_variance": F.var_pop(value).over(frame),
    }
