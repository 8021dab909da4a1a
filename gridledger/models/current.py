"""Current-state models: the latest version of each raw record, and hourly aggregates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.text import is_period, period_start
from gridledger.functions.times import HOURS_OF_DAY, utc_day, utc_hour_of_day
from gridledger.operators.latest import aggregate_latest_by_hour, get_latest_per_key
from gridledger.operators.slices import append_slice_key
from gridledger.sources.schemas import (
    INDEX_KEY,
    INDEX_MEASURES,
    PRICE_KEY,
    RATE_KEY,
    SERIES_KEY,
)

# Round means to this many decimals before comparing them, so that floating-point summation
# order can't affect ties.
COMPARISON_DECIMALS = 6


def current_readings(generation_raw: DataFrame) -> DataFrame:
    """Return the latest version of each reading, breaking ingestion-time ties by highest value."""
    # Lead with the price key so the output is already sorted for a join to prices.
    key = [*PRICE_KEY, "production_type"]
    return get_latest_per_key(
        generation_raw, key, ["ingested_at", "actual_generation_mw"]
    )


def current_prices(prices_raw: DataFrame) -> DataFrame:
    """Return the latest version of each price, treating a latest value of null as a deletion."""
    latest = get_latest_per_key(prices_raw, PRICE_KEY, ["ingested_at", "price_eur_mwh"])
    return latest.filter(F.col("price_eur_mwh").isNotNull())


def get_latest_rates(fx_rates_raw: DataFrame) -> DataFrame:
    """Return the latest ingested rate for each currency pair and day."""
    return get_latest_per_key(fx_rates_raw, RATE_KEY, ["ingested_at", "rate"])


def current_index(ipi_raw: DataFrame) -> DataFrame:
    """Return the latest index row per sector and valid period, adding the period's `month`."""
    valid_rows = ipi_raw.filter(
        F.col("nace_code").isNotNull() & is_period(F.col("period"))
    )
    latest = get_latest_per_key(valid_rows, INDEX_KEY, ["ingested_at", *INDEX_MEASURES])
    return latest.withColumn("month", period_start(F.col("period")))


def hourly_prices(prices_raw: DataFrame) -> DataFrame:
    """Return the mean current price per zone and UTC hour.

    At this grain, the date range bounds a zone's row count regardless of reporting frequency.
    """
    return aggregate_latest_by_hour(
        prices_raw, ["bidding_zone"], "price_eur_mwh"
    ).select(
        *append_slice_key(prices_raw, ["hour_start", "bidding_zone"]),
        F.round("mean", COMPARISON_DECIMALS).alias("price_eur_mwh"),
    )


def build_daily_price_curves(hourly: DataFrame) -> DataFrame:
    """Build an array of 24 hourly `prices` per zone and UTC day, with null for missing hours."""
    prices = (
        F.max(F.when(F.col("hour") == hour, F.col("price_eur_mwh")))
        for hour in HOURS_OF_DAY
    )
    return (
        hourly.withColumn("hour", utc_hour_of_day("hour_start"))
        .groupBy("bidding_zone", utc_day("hour_start").alias("utc_day"))
        .agg(
            F.array(*prices).alias("prices"),
            (F.count("*") == len(HOURS_OF_DAY)).alias("is_complete"),
        )
    )


def aggregate_hourly_energy(generation_raw: DataFrame) -> DataFrame:
    """Compute MWh per zone, production type and UTC hour as the mean of current MW readings."""
    return aggregate_latest_by_hour(
        generation_raw, SERIES_KEY, "actual_generation_mw"
    ).select(
        *append_slice_key(generation_raw, ["hour_start", *SERIES_KEY]),
        F.col("count").alias("reading_count"),
        F.round("mean", COMPARISON_DECIMALS).alias("energy_mwh"),
    )
