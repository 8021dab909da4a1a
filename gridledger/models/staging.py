"""Staging layer: map raw tables to the warehouse's column names and types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.numeric import zero_if_null
from gridledger.functions.text import (
    after_first_word,
    before_first_space,
    is_period,
    period_start,
)
from gridledger.functions.times import utc_hour_of_day, utc_midnight
from gridledger.models.current import current_readings
from gridledger.operators.slices import append_slice_key

# Maps raw index measure columns to their warehouse names.
MEASURE_NAMES = {
    "calendar_adj": "calendar_adjusted_ipi",
    "not_adj": "not_calendar_adjusted_ipi",
    "season_adj": "seasonally_adjusted_ipi",
    "trend": "trend_ipi",
    "mom_pct": "monthly_development_percentage",
    "yoy_pct": "annual_development_percentage",
}


def stage_generation(generation_raw: DataFrame) -> DataFrame:
    """Deduplicate readings by timestamp, type and zone, then fill null generation with 0."""
    return current_readings(generation_raw).select(
        F.col("datetime").alias("generation_datetime_utc"),
        utc_hour_of_day("datetime").alias("generation_hour"),
        "production_type",
        zero_if_null("actual_generation_mw").alias("actual_generation_mw"),
        F.col("bidding_zone").alias("bidding_zone_id"),
        F.col("ingested_at").alias("generation_ingested_at"),
        *append_slice_key(generation_raw),
    )


def stage_prices(prices_raw: DataFrame) -> DataFrame:
    """Stage all price rows, keeping duplicates and filling null prices with 0."""
    return prices_raw.select(
        F.col("datetime").alias("prices_datetime_utc"),
        zero_if_null("price_eur_mwh").alias("price_eur_mwh"),
        F.col("bidding_zone").alias("bidding_zone_id"),
        F.col("ingested_at").alias("price_ingested_at"),
        *append_slice_key(prices_raw),
    )


def stage_rates(fx_rates_raw: DataFrame) -> DataFrame:
    """Stage all exchange rates for all currency pairs, converting each date to UTC midnight."""
    return fx_rates_raw.select(
        utc_midnight("rate_date").alias("fx_rates_date"),
        F.col("base").alias("base_currency"),
        F.col("quote").alias("target_currency"),
        F.col("rate").alias("eur_sek_rates"),
        F.col("ingested_at").alias("price_ingested_at"),
    )


def stage_index(ipi_raw: DataFrame) -> DataFrame:
    """Stage all index rows with a valid period, parsing the period as a date."""
    return ipi_raw.filter(is_period(F.col("period"))).select(
        "nace_code",
        F.col("period").alias("period_code"),
        period_start(F.col("period")).alias("period_ipi"),
        *(
            F.col(raw_name).alias(staged_name)
            for raw_name, staged_name in MEASURE_NAMES.items()
        ),
        F.col("ingested_at").alias("ipi_ingested_at"),
    )


def rejected_index_rows(ipi_raw: DataFrame) -> DataFrame:
    """Return the rows that `stage_index` rejects for having an invalid period."""
    return ipi_raw.filter(~is_period(F.col("period")))


def stage_sectors(nace_descriptions: DataFrame) -> DataFrame:
    """Split each distinct sector label into its code and description."""
    label = F.col("nace_label")
    return (
        nace_descriptions.select(label)
        .distinct()
        .select(
            before_first_space(label).alias("nace_code"),
            after_first_word(label).alias("nace_description"),
        )
    )
