"""Reports on intraday, weekly and yearly price patterns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.times import (
    epoch_hour,
    is_weekend,
    local_day,
    local_hour_of_day,
    season,
    utc_day,
)
from gridledger.models.views import Views
from gridledger.operators.rolling import with_rolling_stats

HISTORY_HOURS = 168
MIN_HISTORY_HOURS = 24
SPIKE_STDDEV_THRESHOLD = 3
SPIKE_MARGIN_EUR = 1e-6

CURVE_PERCENTILES = (1, 5, 10, 30, 50, 70, 90, 95, 99)
# Each point on the curve has a relative rank error of at most 1 / CURVE_ACCURACY.
CURVE_ACCURACY = 2_000


def intraday_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and percentile prices by zone, season, weekend flag and local hour."""
    day = local_day("hour_start")
    # Each group grows by at most one price per day, so exact percentiles need little memory.
    percentiles = F.percentile("price_eur_mwh", [0.3, 0.9])
    return (
        Views(spark, data_dir)
        .hourly_prices()
        .groupBy(
            "bidding_zone",
            season(day).alias("season"),
            is_weekend(day).alias("is_weekend"),
            local_hour_of_day("hour_start").cast("int").alias("local_hour"),
        )
        .agg(
            F.count("*").alias("hour_count"),
            F.avg("price_eur_mwh").alias("avg_price_eur"),
            percentiles[0].alias("p30_price_eur"),
            percentiles[1].alias("p90_price_eur"),
        )
    )


def negative_price_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each zone's consecutive negative-price hours into episodes."""
    return (
        Views(spark, data_dir)
        .hourly_prices()
        .filter(F.col("price_eur_mwh") < 0)
        .groupBy("bidding_zone", F.session_window("hour_start", "1 hour"))
        .agg(
            F.count("*").alias("hour_count"),
            F.min("price_eur_mwh").alias("min_price_eur"),
            F.avg("price_eur_mwh").alias("avg_price_eur"),
        )
        .select(
            "bidding_zone",
            F.col("session_window.start").alias("episode_start"),
            F.col("session_window.end").alias("episode_end"),
            "hour_count",
            "min_price_eur",
            "avg_price_eur",
        )
    )


def rolling_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hourly price spikes against the preceding week's mean and standard deviation."""
    hourly_df = Views(spark, data_dir).hourly_prices()
    rolling_stats_df = with_rolling_stats(
        hourly_df,
        ["bidding_zone"],
        epoch_hour("hour_start"),
        "price_eur_mwh",
        HISTORY_HOURS,
    )
    has_enough_history = F.col("count") >= MIN_HISTORY_HOURS
    excess = F.col("price_eur_mwh") - (
        F.col("mean") + SPIKE_STDDEV_THRESHOLD * F.col("stddev")
    )
    return rolling_stats_df.select(
        "bidding_zone",
        "hour_start",
        "price_eur_mwh",
        F.col("count").alias("history_hours"),
        F.when(has_enough_history, F.col("mean")).alias("avg_price_eur"),
        F.when(has_enough_history, F.col("stddev")).alias("stddev_price_eur"),
        (has_enough_history & (excess > SPIKE_MARGIN_EUR)).alias("is_spike"),
    )


def approx_price_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly price percentiles for each zone and the whole market using sketches."""
    quantiles = [percentile / 100 for percentile in CURVE_PERCENTILES]
    curves_df = (
        Views(spark, data_dir)
        .current_prices()
        .withColumn("year_number", F.year(utc_day("datetime")))
        .groupingSets(
            [["bidding_zone", "year_number"], ["year_number"]],
            "bidding_zone",
            "year_number",
        )
        .agg(
            F.count("*").alias("price_count"),
            F.percentile_approx("price_eur_mwh", quantiles, CURVE_ACCURACY).alias(
                "curve"
            ),
        )
    )
    points = F.explode(F.map_from_arrays(F.lit(list(CURVE_PERCENTILES)), "curve"))
    return curves_df.select("*", points.alias("percentile_no", "price_eur_mwh")).select(
        F.when(F.col("bidding_zone").isNull(), "market")
        .otherwise("zone")
        .alias("scope"),
        "bidding_zone",
        "year_number",
        "percentile_no",
        "price_count",
        "price_eur_mwh",
    )
