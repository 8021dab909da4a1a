"""Fact tables: staged rows joined to lookup tables, exchange rates and each other.

No join here forces a broadcast. Spark broadcasts lookups and rates if their files are below the
session's threshold, and otherwise shuffles them. Readings and prices are always shuffled, but
only once: a slice-partitioned fact keeps its slice key so `StoredTable.gather` can detect it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.times import utc_clock_text, utc_day
from gridledger.operators.joins import join_repeated
from gridledger.operators.slices import SlicePartitioner, append_slice_key

# The trading currency, the reporting currency, and the default exchange rate for days with a
# missing rate.
MARKET_CURRENCY = "EUR"
REPORT_CURRENCY = "SEK"
FALLBACK_RATE = 10.8


def generation_fact(
    generation: DataFrame, zones: DataFrame, types: DataFrame
) -> DataFrame:
    """Enrich staged readings with zone and fuel attributes, leaving nulls for unmatched lookups."""
    zone_names = zones.select(
        F.col("bidding_zone").alias("bidding_zone_id"), "zone_name"
    )
    return (
        generation.join(zone_names, "bidding_zone_id", "left")
        .join(types, "production_type", "left")
        .select(*generation.columns, "zone_name", "display_name", "is_renewable")
    )


def get_conversion_rates(rates: DataFrame) -> DataFrame:
    """Return the staged EUR/SEK rates by `rate_date`, including duplicates."""
    is_eur_sek = (F.col("base_currency") == MARKET_CURRENCY) & (
        F.col("target_currency") == REPORT_CURRENCY
    )
    return rates.filter(is_eur_sek).select(
        utc_day("fx_rates_date").alias("rate_date"),
        "eur_sek_rates",
        F.col("price_ingested_at").alias("rate_ingested_at"),
    )


def rate_or_fallback(rate: Column | str) -> Column:
    return F.coalesce(rate, F.lit(FALLBACK_RATE))


def convert_prices(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Join staged prices to every rate for their UTC day and add `price_sek_mwh`."""
    same_day = utc_day("prices_datetime_utc") == F.col("rate_date")
    return (
        prices.join(get_conversion_rates(rates), same_day, "left")
        .withColumn(
            "price_sek_mwh", F.col("price_eur_mwh") * rate_or_fallback("eur_sek_rates")
        )
        .drop("rate_date")
    )


def price_fact(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert prices to SEK. Duplicates on either side fan out; rates are not forward-filled."""
    return convert_prices(prices, rates).drop("rate_ingested_at")


def market_fact(
    generation: DataFrame, prices: DataFrame, slices: SlicePartitioner | None = None
) -> DataFrame:
    """Join readings to every SEK price with the same zone and timestamp, and estimate revenue.

    If the readings are already slice-partitioned, their partitioner must be passed as `slices`.
    """
    timestamp_col = "generation_datetime_utc"
    keys = [timestamp_col, "bidding_zone_id"]
    sek_prices = prices.select(
        F.col("prices_datetime_utc").alias(timestamp_col),
        "bidding_zone_id",
        F.col("price_sek_mwh").alias("price_sek_per_mwh"),
    )
    slices = slices or SlicePartitioner(
        generation.select(*keys).union(sek_prices.select(*keys)), *keys
    )
    joined = join_repeated(sek_prices, generation, keys, slices=slices)
    return joined.select(
        timestamp_col,
        utc_day(timestamp_col).cast("string").alias("date_day"),
        utc_clock_text(timestamp_col).alias("hourly_timestamp"),
        "bidding_zone_id",
        "production_type",
        "actual_generation_mw",
        "price_sek_per_mwh",
        (F.col("actual_generation_mw") * F.col("price_sek_per_mwh")).alias(
            "estimated_revenue_sek"
        ),
        *append_slice_key(joined),
    )
