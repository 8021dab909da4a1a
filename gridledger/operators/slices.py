"""Partition data once for all steps that operate within a zone and month.

Deduplicating readings, joining prices and writing monthly partitions would each shuffle every row
on a different key. Market data also compresses so well that Spark, which sizes tasks by bytes,
would give each task more rows than it can sort in memory. So rows are counted first and then
repartitioned into slices: roughly equal partitions made up of whole zone-months. Steps that include
`SLICE_COLUMN` in their keys need no further shuffle, and each slice spans few months, so it writes
few files.

Slicing affects only the execution plan, never the result.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.times import utc_month

SLICE_COLUMN = "_slice"

# The upper bound is about 128 MB of readings in memory.
MIN_SLICE_ROWS, MAX_SLICE_ROWS = 10_000, 1_250_000


def _month_key(timestamp_col: Column | str) -> Column:
    return F.zeroifnull(F.unix_date(utc_month(timestamp_col)))


class SlicePartitioner:
    """Assigns zone-months to slices, sized by row count or by the sum of the `weight` column.

    An oversized zone-month may exceed the slice size and spill to disk when sorted, without
    affecting other slices. Slicing is disabled if most rows belong to oversized zone-months, or if
    one of them exceeds a core's share of the rows and would become a straggler. The input is then
    left unchanged, and each step shuffles on its own finer-grained key.
    """

    def __init__(
        self,
        df: DataFrame,
        timestamp_col: Column | str = "datetime",
        zone_col: str = "bidding_zone",
        weight: str | None = None,
        max_rows: int = MAX_SLICE_ROWS,
    ):
        zone_month_counts = df.groupBy(
            _month_key(timestamp_col).alias("month"), zone_col
        ).agg((F.sum(weight) if weight else F.count("*")).alias("rows"))
        oversized_rows = F.when(F.col("rows") > max_rows, F.col("rows")).otherwise(0)
        month_stats_df = zone_month_counts.groupBy("month").agg(
            F.sum("rows").alias("rows"),
            F.sum(oversized_rows).alias("overfull"),
            F.max(oversized_rows).alias("largest"),
        )
        # Safe to collect: there is only one row per month.
        month_stats = sorted(month_stats_df.collect())
        self._sizes = {stats.month: max(stats.rows, 1) for stats in month_stats}
        total_rows = sum(self._sizes.values())
        cores = df.sparkSession.sparkContext.defaultParallelism
        self._width = min(max(-(-total_rows // cores), MIN_SLICE_ROWS), max_rows)
        most_rows_fit = 2 * sum(stats.overfull for stats in month_stats) <= total_rows
        is_balanced = all(stats.largest * cores <= total_rows for stats in month_stats)
        self.count = (
            -(-total_rows // self._width) if most_rows_fit and is_balanced else 0
        )

    def deal(
        self,
        df: DataFrame,
        timestamp_col: Column | str = "datetime",
        zone_col: str = "bidding_zone",
    ) -> DataFrame:
        """Add `SLICE_COLUMN` and repartition by it.

        If `df` already has the column, it must have been assigned by this partitioner.
        """
        if not self.count or is_sliced(df):
            return df
        month_ranges = zip(
            self._sizes.items(), accumulate(self._sizes.values(), initial=0)
        )
        map_entries = ", ".join(
            f"{month}, array({start}L, {size}L)"
            for (month, size), start in month_ranges
        )
        month_range = F.try_element_at(
            F.expr(f"map({map_entries})"), _month_key(timestamp_col)
        )
        offset = month_range[0] + F.pmod(F.xxhash64(zone_col), month_range[1])
        sliced_df = df.withColumn(
            SLICE_COLUMN, F.zeroifnull((offset / self._width).cast("int"))
        )
        return sliced_df.repartitionById(self.count, SLICE_COLUMN)


def repartition_by_slice(
    df: DataFrame,
    timestamp_col: Column | str = "datetime",
    zone_col: str = "bidding_zone",
) -> DataFrame:
    """Repartition `df` into slices sized from its own row counts. Scans the input twice."""
    return SlicePartitioner(df, timestamp_col, zone_col).deal(
        df, timestamp_col, zone_col
    )


def is_sliced(df: DataFrame) -> bool:
    return SLICE_COLUMN in df.columns


def append_slice_key(
    df: DataFrame, columns: Sequence[Column | str] = ()
) -> list[Column | str]:
    """Add `SLICE_COLUMN` to `columns` if `df` has it. It goes second, as leading slows sorts."""
    return [*columns[:1], *[SLICE_COLUMN] * is_sliced(df), *columns[1:]]
