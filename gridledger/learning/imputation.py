"""Imputation of missing generation values, which staging would otherwise fill with zero."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions.times import (
    SECONDS_PER_DAY,
    utc_day,
    utc_hour_of_day,
    utc_month,
)
from gridledger.models.views import Views
from gridledger.operators.joins import join_large
from gridledger.operators.ordered import rows_before
from gridledger.sinks.scratch import materialize
from gridledger.sinks.store import Store
from gridledger.sources.schemas import READING_KEY, SERIES_KEY

log = logging.getLogger(__name__)

# To measure imputation error, this range of UTC hours is masked on every fifth day of the month.
HOLDOUT_HOURS = (10, 12)
HOLDOUT_DAY_STEP = 5

SERIES_MONTH = ("month", *SERIES_KEY)


def _interpolate(field: str) -> Column:
    """Linearly interpolate a field between `before` and `after`, or use whichever is non-null."""
    before, after = F.col("before"), F.col("after")
    fraction = (F.unix_micros("datetime") - before["at"]) / (after["at"] - before["at"])
    interpolated = before[field] + (after[field] - before[field]) * fraction
    return F.coalesce(interpolated, before[field], after[field])


def _with_baseline_value(readings: DataFrame, value: Column) -> DataFrame:
    """Add the baseline `usual`: the series mean at that time of day on the month's other days."""
    time_of_day_window = Window.partitionBy(*SERIES_MONTH, "time_of_day")
    baseline = F.try_divide(
        F.sum(value).over(time_of_day_window) - F.zeroifnull(value),
        F.count(value).over(time_of_day_window) - value.isNotNull().cast("int"),
    )
    time_of_day = F.pmod(F.unix_seconds("datetime"), F.lit(SECONDS_PER_DAY))
    return readings.withColumn("time_of_day", time_of_day).withColumn("usual", baseline)


def _select_gaps_and_boundaries(readings: DataFrame, value: Column) -> DataFrame:
    """Keep the missing readings, their neighbours, and each month's first and last reading.

    On the last reading, `totals` holds the sum and count of the month's non-null values.
    """
    window = Window.partitionBy(*SERIES_MONTH).orderBy("datetime")
    aggs = F.sum(value).over(window).alias("mw"), F.count(value).over(window).alias(
        "readings"
    )
    totals = F.when(F.lead("datetime").over(window).isNull(), F.struct(*aggs))
    is_boundary = (
        F.lag(value).over(window).isNull() | F.lead(value).over(window).isNull()
    )
    flagged = readings.withColumns({"totals": totals, "is_edge": is_boundary})
    return flagged.filter(value.isNull() | F.col("is_edge"))


def _with_neighbour_readings(readings: DataFrame, value: Column) -> DataFrame:
    """Return gap and boundary rows with their baseline and nearest non-null readings.

    The baseline is in `usual` and the neighbours are in `before` and `after`. `anchor` holds a
    non-null reading's own timestamp, value and deviation from the baseline. This needs one shuffle,
    by series and month, and neighbours are only searched within that month.
    """
    partitioned = readings.withColumn("month", utc_month("datetime")).repartition(
        *SERIES_MONTH
    )
    anchor = F.when(
        value.isNotNull(),
        F.struct(
            F.unix_micros("datetime").alias("at"),
            value.alias("mw"),
            (value - F.col("usual")).alias("shift"),
        ),
    )
    before, after = (
        F.last(anchor, ignorenulls=True).over(
            rows_before(SERIES_MONTH, [direction("datetime")])
        )
        for direction in (F.asc, F.desc)
    )
    filtered = _select_gaps_and_boundaries(
        _with_baseline_value(partitioned, value), value
    )
    return filtered.withColumns({"anchor": anchor, "before": before, "after": after})


def _get_cross_month_context(with_neighbours: DataFrame) -> DataFrame:
    """Return the series mean and nearest non-null readings in other months, per series month."""
    monthly_summary = with_neighbours.groupBy(*SERIES_MONTH).agg(
        F.min("anchor").alias("first"),
        F.max("anchor").alias("last"),
        F.max("totals").alias("totals"),
    )
    earlier, later = (
        F.last(anchor_col, ignorenulls=True).over(
            rows_before(SERIES_KEY, [direction("month")])
        )
        for anchor_col, direction in (("last", F.asc), ("first", F.desc))
    )
    window = Window.partitionBy(*SERIES_KEY)
    mean = F.try_divide(
        F.sum("totals.mw").over(window), F.sum("totals.readings").over(window)
    )
    return monthly_summary.select(
        *SERIES_MONTH,
        earlier.alias("earlier"),
        later.alias("later"),
        mean.alias("series_mean_mw"),
    )


def estimate_missing(readings: DataFrame, value_col: str) -> DataFrame:
    """Return the readings where `value_col` is null, adding `estimated_mw` and `series_mean_mw`.

    The estimate is the baseline (the series mean at that time on the month's other days) plus the
    interpolated deviation of the nearest non-null readings from their own baselines. It falls back
    to linear interpolation between those readings, then the series mean, then 0.
    """
    with_neighbours = materialize(_with_neighbour_readings(readings, F.col(value_col)))
    gaps = join_large(
        with_neighbours.filter(F.col(value_col).isNull()),
        _get_cross_month_context(with_neighbours),
        SERIES_MONTH,
    )
    nearest = {
        "before": F.coalesce("before", "earlier"),
        "after": F.coalesce("after", "later"),
    }
    estimate = F.coalesce(
        F.col("usual") + _interpolate("shift"),
        _interpolate("mw"),
        "series_mean_mw",
        F.lit(0.0),
    )
    return gaps.withColumns(nearest).select(
        *readings.columns, estimate.alias("estimated_mw"), "series_mean_mw"
    )


def generation_imputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute null readings, along with a masked holdout set used to measure the error."""
    actual = F.col("actual_generation_mw")
    is_holdout = (
        actual.isNotNull()
        & utc_hour_of_day("datetime").between(*HOLDOUT_HOURS)
        & (F.dayofmonth(utc_day("datetime")) % HOLDOUT_DAY_STEP == 0)
    )
    readings = (
        Views(spark, data_dir)
        .current_readings()
        .select(
            *READING_KEY,
            is_holdout.alias("is_hidden"),
            F.when(is_holdout, actual).alias("actual_mw"),
            F.when(~is_holdout, actual).alias("visible_mw"),
        )
    )
    store = Store(spark, out_dir)
    estimates = estimate_missing(readings, "visible_mw").drop("visible_mw")
    estimates = store.publish("models", "generation_estimates", estimates)
    errors = estimates.filter(
        F.col("is_hidden") & F.col("series_mean_mw").isNotNull()
    ).agg(
        F.count("*").alias("hidden_readings"),
        F.avg(F.abs(F.col("estimated_mw") - F.col("actual_mw"))).alias(
            "model_error_mw"
        ),
        F.avg(F.abs(F.col("series_mean_mw") - F.col("actual_mw"))).alias(
            "series_mean_error_mw"
        ),
    )
    metrics = store.publish("models", "generation_imputation_scores", errors)
    log.info("imputation on hidden readings: %s", metrics.first().asDict())
    return estimates.drop("series_mean_mw")
