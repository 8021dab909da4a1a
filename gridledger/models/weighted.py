"""Weighted rows for computing market aggregates without building the full market fact.

The fact has one row per reading-price pair, so duplicates fan out. Each weighted row represents
several fact rows: it has a `month`, a `bidding_zone_id`, a `price_sek`, and the `market_rows`
count as its weight. Where present, `generation_mw` is the total generation of those fact rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.times import utc_month
from gridledger.operators.instants import count_distinct_per_timestamp
from gridledger.operators.joins import join_large, join_repeated

JOIN_KEY = ["instant", "bidding_zone_id"]


def weighted_prices(
    generation_raw: DataFrame, prices: DataFrame, may_repeat: bool = True
) -> DataFrame:
    """Weight each SEK price by the number of readings for its zone and timestamp.

    The weight doesn't depend on which version of a reading is latest, so a distinct count is
    enough. If prices are unique per key, set `may_repeat` to False to skip hot key detection.
    """
    reading_counts = count_distinct_per_timestamp(
        generation_raw, ["bidding_zone"], "datetime", "production_type"
    ).toDF("bidding_zone_id", "instant", "market_rows")
    sek_prices = prices.select(
        "prices_datetime_utc", "bidding_zone_id", "price_sek_mwh"
    )
    join_fn = join_repeated if may_repeat else join_large
    return join_fn(
        sek_prices.toDF(*JOIN_KEY, "price_sek"), reading_counts, JOIN_KEY
    ).select(
        utc_month("instant").alias("month"),
        "bidding_zone_id",
        "price_sek",
        "market_rows",
    )


def weighted_readings(generation: DataFrame, prices: DataFrame) -> DataFrame:
    """Join staged readings to the mean SEK price per zone and timestamp, weighted by price count."""
    avg_prices = prices.groupBy(
        F.col("prices_datetime_utc").alias("instant"), "bidding_zone_id"
    ).agg(F.avg("price_sek_mwh").alias("price_sek"), F.count("*").alias("market_rows"))
    readings = generation.withColumnRenamed("generation_datetime_utc", "instant")
    return join_large(readings, avg_prices, JOIN_KEY).select(
        *avg_prices.columns,
        utc_month("instant").alias("month"),
        (F.col("actual_generation_mw") * F.col("market_rows")).alias("generation_mw"),
    )


def get_weighted_readings(market: DataFrame) -> DataFrame:
    """Convert a stored market fact to weighted rows, each with a weight of 1."""
    return market.select(
        utc_month("generation_datetime_utc").alias("month"),
        "bidding_zone_id",
        F.col("price_sek_per_mwh").alias("price_sek"),
        F.lit(1).alias("market_rows"),
        F.col("actual_generation_mw").alias("generation_mw"),
    )


def get_weighted_prices(market: DataFrame) -> DataFrame:
    """Return a stored market fact's distinct prices per month and zone, weighted by frequency."""
    prices = get_weighted_readings(market).groupBy(
        "month", "bidding_zone_id", "price_sek"
    )
    return prices.agg(F.count("*").alias("market_rows"))


def mean_price() -> Column:
    """Return an aggregate expression for the mean SEK price, weighted by `market_rows`."""
    return F.sum(F.col("price_sek") * F.col("market_rows")) / F.sum("market_rows")


def total_revenue() -> Column:
    """Return an aggregate expression for total revenue in SEK."""
    return F.sum(F.col("price_sek") * F.col("generation_mw"))
