"""Reconcile the production index with its feed and check its internal consistency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions.numeric import percent
from gridledger.functions.times import month_number
from gridledger.models.current import COMPARISON_DECIMALS
from gridledger.models.views import Views
from gridledger.operators.changes import detect_value_changes
from gridledger.sinks.scratch import materialize
from gridledger.sources.ipi_feed import index_rows, parse_bodies
from gridledger.sources.schemas import INDEX_KEY
from gridledger.sources.tables import deduplicate_responses, read_table

# Published growth figures are rounded, so they may be off by this many percentage points.
GROWTH_TOLERANCE = 0.5


def read_published_index_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return index_rows(
        parse_bodies(deduplicate_responses(read_table(spark, data_dir, "ipi_feed")))
    )


def ipi_unloaded_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each published period is in the raw table for all, some or no sectors."""
    published = (
        read_published_index_rows(spark, data_dir)
        .dropna(subset=list(INDEX_KEY))
        .select(*INDEX_KEY, "published_at", F.lit(False).alias("is_stored"))
    )
    stored = read_table(spark, data_dir, "ipi_raw").select(
        *INDEX_KEY, F.lit(None), F.lit(True)
    )
    sector_periods = (
        published.union(stored)
        .groupBy(*INDEX_KEY)
        .agg(
            F.min("published_at").alias("published_at"),
            F.bool_or("is_stored").alias("is_stored"),
        )
    )
    missing_count = F.count_if(~F.col("is_stored"))
    status = F.when(~F.bool_or("is_stored"), "new").when(
        missing_count > 0, "incomplete"
    )
    periods = sector_periods.groupBy("period").agg(
        F.count("published_at").alias("offered_sectors"),
        missing_count.alias("missing_sectors"),
        F.min("published_at").alias("first_published_at"),
        status.otherwise("loaded").alias("status"),
    )
    return periods.filter(F.col("offered_sectors") > 0)


def ipi_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index's revision history, which is hidden when loads overwrite periods."""
    published = read_published_index_rows(spark, data_dir).select(
        *INDEX_KEY, "published_at", "calendar_adj"
    )
    non_null_rows = materialize(published).dropna()
    changes = detect_value_changes(
        non_null_rows, INDEX_KEY, "published_at", "calendar_adj"
    )
    return changes.filter(F.col("change_no") > 1).select(
        *INDEX_KEY,
        "published_at",
        F.col("previous.time").alias("previous_published_at"),
        F.col("previous.value").alias("previous_value"),
        F.col("calendar_adj").alias("revised_value"),
        (F.col("change_no") - 1).alias("revision_no"),
    )


def _build_growth_comparison(
    measure: str, reported_col: str, level_col: str, lag_months: int
) -> Column:
    sector_window = Window.partitionBy("nace_code").orderBy("month_no")
    lagged_level = F.max(level_col).over(
        sector_window.rangeBetween(-lag_months, -lag_months)
    )
    return F.struct(
        F.lit(measure).alias("measure"),
        F.col(reported_col).alias("reported_pct"),
        percent(F.col(level_col) - lagged_level, lagged_level).alias("computed_pct"),
    )


def ipi_growth_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute MoM and YoY growth from index levels and flag mismatches with reported values."""
    index = (
        Views(spark, data_dir)
        .current_index()
        .withColumn("month_no", month_number("month"))
    )
    growth = F.array(
        _build_growth_comparison("mom", "mom_pct", "season_adj", 1),
        _build_growth_comparison("yoy", "yoy_pct", "calendar_adj", 12),
    )
    abs_error = F.round(
        F.abs(F.col("reported_pct") - F.col("computed_pct")), COMPARISON_DECIMALS
    )
    status = F.when(abs_error.isNull(), "unchecked").when(
        abs_error > GROWTH_TOLERANCE, "mismatch"
    )
    return (
        index.withColumn("growth", growth)
        .select(*INDEX_KEY, F.inline("growth"))
        .withColumn("status", status.otherwise("ok"))
    )
