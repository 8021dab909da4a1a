"""Identify data to backfill: days with gaps and rows lost when a load overwrites a window."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions.times import date_range, is_on_utc_days, local_day
from gridledger.ingest.market import GENERATION, PRICES, Dataset, replace_windows
from gridledger.ingest.raw_tables import raw_table
from gridledger.operators.slices import append_slice_key, repartition_by_slice
from gridledger.quality.completeness import (
    find_gaps,
    price_day_completeness,
    normalize_name,
)
from gridledger.session import run_concurrently
from gridledger.sinks.store import Store
from gridledger.sources.tables import read_table


def merge_date_ranges(days: DataFrame) -> DataFrame:
    """Merge distinct `day`s into contiguous ranges per dataset and zone (`end_date` exclusive)."""
    keys = ["dataset", "bidding_zone"]
    # Gaps and islands: consecutive days share `day - row_number`. The calendar caps partition size.
    island_id = F.date_sub(
        "day", F.row_number().over(Window.partitionBy(*keys).orderBy("day"))
    )
    return (
        days.withColumn("stretch", island_id)
        .groupBy(*keys, "stretch")
        .agg(
            F.min("day").alias("start_date"),
            F.date_add(F.max("day"), 1).alias("end_date"),
            F.count("*").alias("day_count"),
        )
        .drop("stretch")
    )


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal backfill date ranges that cover each zone's gaps.

    Production type names are normalized, so spelling variants count as the same series.
    """
    readings = read_table(spark, data_dir, GENERATION.table)
    gaps = find_gaps(
        readings.withColumn("production_type", normalize_name("production_type"))
    )
    first_missing, last_missing = (
        F.timestamp_seconds(
            F.unix_seconds("last_before") + F.col("step_seconds") * steps
        )
        for steps in (1, F.col("missing_readings"))
    )
    gap_days = date_range(local_day(first_missing), local_day(last_missing))
    generation_gap_days = gaps.select(
        F.lit(GENERATION.name).alias("dataset"),
        "bidding_zone",
        F.explode(gap_days).alias("day"),
    )
    price_gap_days = (
        price_day_completeness(spark, data_dir)
        .filter(F.col("status") != "complete")
        .select(F.lit(PRICES.name), "bidding_zone", "local_day")
    )
    return merge_date_ranges(generation_gap_days.distinct().union(price_gap_days))


def _find_lost_keys(dataset: Dataset, trial: Store, data_dir: str) -> DataFrame:
    table = raw_table(trial, data_dir, dataset.table)
    stored = table.read()
    responses = read_table(trial.spark, data_dir, dataset.feed)
    replace_windows(dataset, table, responses)

    changed_days = table.days_changed_since(0)
    existing_keys = stored.filter(is_on_utc_days("datetime", changed_days)).select(
        *dataset.key
    )
    expected_keys = existing_keys.union(dataset.decode(responses).select(*dataset.key))
    remaining_keys = table.read(changed_days).select(
        *dataset.key, F.lit(True).alias("remains")
    )
    all_keys = repartition_by_slice(
        remaining_keys.union(expected_keys.withColumn("remains", F.lit(False)))
    )
    return (
        all_keys.groupBy(*append_slice_key(all_keys, dataset.key))
        .agg(F.bool_or("remains").alias("remains"))
        .filter(~F.col("remains"))
        .groupBy("bidding_zone", local_day("datetime").alias("local_day"))
        .agg(F.count("*").alias("lost_keys"))
        .select(F.lit(dataset.name).alias("dataset"), "*")
    )


def reload_losses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the readings and prices that the loads would delete without replacement.

    A run overwrites its window for all zones, so a zone that returns no data loses its rows. The
    loads run against copies in a new directory, and losses are counted per zone and local day.
    """
    trial = Store(spark, Store(spark, out_dir).new_folder("scenarios", "losses"))
    generation_losses, price_losses = run_concurrently(
        spark,
        [
            partial(_find_lost_keys, dataset, trial, data_dir)
            for dataset in (GENERATION, PRICES)
        ],
    )
    return generation_losses.union(price_losses)
