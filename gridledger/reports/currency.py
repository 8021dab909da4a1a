"""Convert prices at the last known exchange rate and measure the fixed fallback rate's impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.times import date_range, utc_day, utc_month
from gridledger.models.facts import (
    FALLBACK_RATE,
    get_conversion_rates,
    rate_or_fallback,
)
from gridledger.models.views import Views
from gridledger.operators.latest import get_latest_per_key


def with_last_known_rate(prices: DataFrame, staged_rates: DataFrame) -> DataFrame:
    """Add `rate` and `rate_date` as of each price's UTC day, or null before the first known rate.

    Rates are forward-filled to one row per calendar day, which turns the as-of join into an
    equi-join and avoids sorting the prices.
    """
    valid_rates = (
        get_conversion_rates(staged_rates)
        .withColumnRenamed("eur_sek_rates", "rate")
        .dropna()
    )
    daily_rates = get_latest_per_key(
        valid_rates, ["rate_date"], ["rate_ingested_at", "rate"]
    )
    rate_history = daily_rates.agg(
        F.sort_array(F.collect_list(F.struct("rate_date", "rate"))).alias("rates")
    )
    next_rate_date = F.get("rates", F.col("position") + 1)["rate_date"]
    valid_to = F.coalesce(F.date_sub(next_rate_date, 1), "quote.rate_date")
    filled_rates = rate_history.select(
        "rates", F.posexplode("rates").alias("position", "quote")
    ).select("quote.*", F.explode(date_range("quote.rate_date", valid_to)).alias("day"))
    latest_rate_date = valid_rates.agg(F.max("rate_date")).scalar()
    prices_with_day = prices.withColumn(
        "day", F.least(utc_day("datetime"), latest_rate_date)
    )
    return prices_with_day.join(filled_rates, "day", "left").drop("day")


def prices_last_known_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert current prices to SEK, forward-filling rates over weekends and holidays."""
    views = Views(spark, data_dir)
    return with_last_known_rate(views.current_prices(), views.staged_rates()).select(
        "bidding_zone",
        "datetime",
        "price_eur_mwh",
        rate_or_fallback("rate").alias("rate"),
        "rate_date",
        F.datediff(utc_day("datetime"), "rate_date").alias("rate_age_days"),
        (F.col("price_eur_mwh") * rate_or_fallback("rate")).alias("price_sek_mwh"),
    )


def fx_fallback_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly SEK prices at the fallback rate with those at the last known rate."""
    uses_fallback = ~F.col("rate_age_days").eqNullSafe(0)
    fallback_price = F.when(uses_fallback, F.col("price_eur_mwh") * FALLBACK_RATE)
    return (
        prices_last_known_rate(spark, data_dir)
        .groupBy("bidding_zone", utc_month("datetime").alias("month"))
        .agg(
            F.count("*").alias("price_count"),
            F.count_if(uses_fallback).alias("fallback_count"),
            F.avg("price_sek_mwh").alias("avg_sek_last_known"),
            F.avg(fallback_price.otherwise(F.col("price_sek_mwh"))).alias(
                "avg_sek_fallback"
            ),
        )
    )
