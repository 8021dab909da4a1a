"""Checks for missing and late-arriving data in the raw tables."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions.text import HEADER_SEPARATOR
from gridledger.functions.times import (
    date_range,
    epoch_hour,
    hours_between,
    local_day,
    local_day_hours,
    utc_day,
    utc_month,
)
from gridledger.operators.joins import materialize_lookup
from gridledger.operators.percentiles import aggregate_with_percentiles
from gridledger.operators.slices import append_slice_key, repartition_by_slice
from gridledger.sinks.scratch import materialize
from gridledger.sources.schemas import READING_KEY, SERIES_KEY
from gridledger.sources.tables import read_table

# A reading delayed longer than this has missed every daily run that requested it.
LATE_AFTER_HOURS = 72

LOOKUP_BY_FIELD = {
    "bidding_zone": "bidding_zones",
    "production_type": "production_types",
}


def collect_daily_timestamps(generation_raw: DataFrame) -> DataFrame:
    """Collect sorted, distinct epoch `seconds` per series and day (at most 86,400 per row)."""
    epoch_seconds = F.unix_seconds("datetime")
    return generation_raw.groupBy(utc_day("datetime").alias("day"), *SERIES_KEY).agg(
        F.sort_array(F.collect_set(epoch_seconds)).alias("seconds"),
        F.min(epoch_seconds).alias("first"),
        F.max(epoch_seconds).alias("last"),
    )


def pair_consecutive_timestamps(
    daily_df: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Pair consecutive timestamps in each series, as the epoch seconds `before` and `after`.

    Only each day's first and last timestamps go through the window that pairs them across days.
    """
    intraday_pairs = daily_df.select(
        "*", F.posexplode("seconds").alias("position", "after")
    ).select(
        *SERIES_KEY,
        *passthrough_cols,
        F.get("seconds", F.col("position") - 1).alias("before"),
        "after",
    )
    previous_timestamp = F.lag("last").over(
        Window.partitionBy(*SERIES_KEY).orderBy("day")
    )
    cross_day_pairs = daily_df.select(
        *SERIES_KEY, *passthrough_cols, previous_timestamp, "first"
    )
    return (
        intraday_pairs.union(cross_day_pairs)
        .filter(F.col("before").isNotNull())
        .withColumn("distance", F.col("after") - F.col("before"))
    )


def generation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each series that exceed its most common interval between readings."""
    return find_gaps(read_table(spark, data_dir, "generation_raw"))


def find_gaps(generation_raw: DataFrame) -> DataFrame:
    daily_df = materialize(collect_daily_timestamps(generation_raw))
    expected_intervals = materialize_lookup(
        pair_consecutive_timestamps(daily_df)
        .groupBy(*SERIES_KEY, "distance")
        .count()
        .groupBy(*SERIES_KEY)
        .agg(
            F.min_by("distance", F.struct(-F.col("count"), "distance")).alias(
                "step_seconds"
            )
        )
    )
    return (
        pair_consecutive_timestamps(
            daily_df.join(expected_intervals, list(SERIES_KEY)), "step_seconds"
        )
        .filter(F.col("distance") > F.col("step_seconds"))
        .select(
            *SERIES_KEY,
            F.timestamp_seconds("before").alias("last_before"),
            F.timestamp_seconds("after").alias("first_after"),
            "step_seconds",
            (F.ceil(F.col("distance") / F.col("step_seconds")) - 1).alias(
                "missing_readings"
            ),
        )
    )


def price_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each zone has a price for every hour of each local day (23 to 25, due to DST)."""
    # Each hour of a day maps to a different bit, so the bit count is the number of distinct hours.
    hour_bit = F.pow(2, F.pmod(epoch_hour("datetime"), F.lit(32))).cast("long")
    priced_bitmask = F.bit_or(
        F.when(F.col("price_eur_mwh").isNotNull(), hour_bit).otherwise(0)
    )
    observed_days = (
        read_table(spark, data_dir, "prices_raw")
        .groupBy("bidding_zone", local_day("datetime").alias("seen_day"))
        .agg(F.bit_count(priced_bitmask).alias("hours"))
    )
    next_observed_day = F.lead("seen_day").over(
        Window.partitionBy("bidding_zone").orderBy("seen_day")
    )
    all_days = observed_days.withColumn(
        "until", F.coalesce(F.date_sub(next_observed_day, 1), "seen_day")
    ).withColumn("local_day", F.explode(date_range("seen_day", "until")))

    expected_hours = local_day_hours("local_day")
    priced_hours = F.when(
        F.col("local_day") == F.col("seen_day"), F.col("hours")
    ).otherwise(0)
    status = F.when(priced_hours == 0, "empty").when(
        priced_hours == expected_hours, "complete"
    )
    return all_days.select(
        "bidding_zone",
        "local_day",
        expected_hours.alias("expected_hours"),
        priced_hours.alias("priced_hours"),
        status.otherwise("incomplete").alias("status"),
    )


def ingest_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion delay in hours and the number of late readings, per zone and month."""
    raw = repartition_by_slice(read_table(spark, data_dir, "generation_raw"))
    readings = raw.groupBy(*append_slice_key(raw, READING_KEY)).agg(
        F.min("ingested_at").alias("first_load"),
        F.max("ingested_at").alias("last_load"),
    )
    delay_counts = readings.groupBy(
        *append_slice_key(raw, ["bidding_zone"]),
        utc_month("datetime").alias("month"),
        hours_between("datetime", "first_load").alias("delay"),
    ).agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("first_load") < F.col("last_load")).alias("reloaded"),
    )
    late_count = F.when(F.col("delay") > LATE_AFTER_HOURS, F.col("readings")).otherwise(
        0
    )
    month_stats = aggregate_with_percentiles(
        delay_counts,
        keys=["bidding_zone", "month"],
        value="delay",
        weight="readings",
        percentiles={"median_delay_hours": 0.5, "p95_delay_hours": 0.95},
        others=[
            F.sum("readings").alias("reading_count"),
            F.max("delay").alias("max_delay_hours"),
            F.sum(late_count).alias("late_readings"),
            F.sum("reloaded").alias("reloaded_readings"),
        ],
    )
    return month_stats.select(
        "bidding_zone",
        "month",
        "reading_count",
        "median_delay_hours",
        "p95_delay_hours",
        "max_delay_hours",
        "late_readings",
        "reloaded_readings",
    )


def normalize_name(name: Column | str) -> Column:
    """Strip the measure suffix, trim and lowercase a name so that spelling variants match."""
    return F.lower(F.trim(F.substring_index(name, HEADER_SEPARATOR, 1)))


def find_unmatched_values(
    series_stats: DataFrame, field: str, lookup: DataFrame
) -> DataFrame:
    """Return the values of `field` missing from the lookup, with a suggested match if any."""
    value_stats = series_stats.groupBy(field).agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    suggestions = lookup.groupBy(F.lower(field).alias("folded")).agg(
        F.min(field).alias("suggestion")
    )
    return (
        value_stats.join(lookup, field, "left_anti")
        .join(suggestions, normalize_name(field) == F.col("folded"), "left")
        .withColumnRenamed(field, "raw_value")
        .select(F.lit(field).alias("field_name"), "*")
        .drop("folded")
    )


def lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the zones and production types missing from the lookups, with suggested matches."""
    series_stats = (
        read_table(spark, data_dir, "generation_raw")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.min("datetime").alias("first_seen"),
            F.max("datetime").alias("last_seen"),
        )
    )
    series_stats = materialize(series_stats)
    unmatched_zones, unmatched_types = (
        find_unmatched_values(
            series_stats, field, read_table(spark, data_dir, lookup_name)
        )
        for field, lookup_name in LOOKUP_BY_FIELD.items()
    )
    return unmatched_zones.union(unmatched_types)
