"""Energy and revenue reports at hourly grain, so zones with finer resolution are comparable."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions.numeric import percent
from gridledger.functions.times import utc_day, utc_month
from gridledger.models.current import COMPARISON_DECIMALS, current_readings
from gridledger.models.views import Views
from gridledger.operators.joins import join_large
from gridledger.operators.slices import append_slice_key
from gridledger.sinks.scratch import materialize
from gridledger.sources.schemas import PRICE_KEY, SERIES_KEY

HOUR_KEY = ["hour_start", "bidding_zone"]
PEAKS_PER_YEAR = 10
SHARE_BAND_PCT = 10

# Ratios with an energy denominator below this threshold are dominated by noise.
MIN_ENERGY_MWH = 0.001


def market_hourly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly energy per series, with price and revenue where a price is available."""
    return (
        join_large(*Views(spark, data_dir).hourly_market(), HOUR_KEY, "left")
        .select(
            *SERIES_KEY, "hour_start", "reading_count", "energy_mwh", "price_eur_mwh"
        )
        .withColumn("revenue_eur", F.col("energy_mwh") * F.col("price_eur_mwh"))
    )


def capture_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each production type's monthly revenue per MWh with its zone's mean price."""
    hourly_energy, prices = Views(spark, data_dir).hourly_market()
    prices = prices.withColumn("month", utc_month("hour_start"))
    zone_month_window = Window.partitionBy(
        *append_slice_key(prices, ["bidding_zone", "month"])
    )
    baseload_price = F.avg("price_eur_mwh").over(zone_month_window)
    energy = F.sum("energy_mwh")
    revenue = F.sum(F.col("energy_mwh") * F.col("price_eur_mwh"))
    return (
        join_large(
            hourly_energy, prices.withColumn("baseload", baseload_price), HOUR_KEY
        )
        .groupBy(*SERIES_KEY, "month")
        .agg(
            energy.alias("energy_mwh"),
            revenue.alias("revenue_eur"),
            F.when(energy > MIN_ENERGY_MWH, revenue / energy).alias(
                "capture_price_eur"
            ),
            F.max("baseload").alias("baseload_price_eur"),
        )
        .withColumn(
            "value_factor", F.try_divide("capture_price_eur", "baseload_price_eur")
        )
    )


def renewable_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily renewable energy share and mean price for each zone."""
    views = Views(spark, data_dir)
    hourly_energy, hourly_prices = views.hourly_market()
    day = utc_day("hour_start").alias("utc_day")
    is_renewable = F.col("is_renewable")

    def sum_energy_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("energy_mwh")).otherwise(0.0))

    daily_energy = (
        hourly_energy.join(views.table("production_types"), "production_type", "left")
        .groupBy("bidding_zone", day)
        .agg(
            sum_energy_if(is_renewable).alias("renewable_mwh"),
            sum_energy_if(~is_renewable).alias("other_mwh"),
            sum_energy_if(is_renewable.isNull()).alias("unknown_mwh"),
        )
    )
    total_mwh = F.col("renewable_mwh") + F.col("other_mwh") + F.col("unknown_mwh")
    share = F.when(
        total_mwh > MIN_ENERGY_MWH, percent(F.col("renewable_mwh"), total_mwh)
    )
    daily_prices = hourly_prices.groupBy("bidding_zone", day).agg(
        F.avg("price_eur_mwh").alias("avg_price_eur")
    )
    daily_shares = daily_energy.withColumn("renewable_pct", share)
    return join_large(daily_shares, daily_prices, ["bidding_zone", "utc_day"], "left")


def price_by_renewable_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's mean price and number of negative-price hours by renewable share.

    Hours are binned into bands by renewable share. Storage consumption can push the share outside
    0-100%; those hours are clamped to the nearest band.
    """
    views = Views(spark, data_dir)
    energy = F.col("energy_mwh")
    price = F.col("price_eur_mwh")
    hourly_energy, hourly_prices = views.hourly_market()
    hourly_totals = (
        hourly_energy.join(views.table("production_types"), "production_type", "left")
        .groupBy(*append_slice_key(hourly_energy, HOUR_KEY))
        .agg(
            F.sum(F.when(F.col("is_renewable"), energy).otherwise(0.0)).alias(
                "renewable_mwh"
            ),
            F.sum(energy).alias("energy_mwh"),
        )
        .filter(energy > MIN_ENERGY_MWH)
    )
    share = F.round(percent(F.col("renewable_mwh"), energy), COMPARISON_DECIMALS)
    clamped_share = F.greatest(F.lit(0), F.least(share, F.lit(100 - SHARE_BAND_PCT)))
    band = (F.floor(clamped_share / SHARE_BAND_PCT) * SHARE_BAND_PCT).cast("int")
    return (
        join_large(hourly_totals, hourly_prices, HOUR_KEY)
        .groupBy("bidding_zone", band.alias("renewable_pct_from"))
        .agg(
            F.count("*").alias("hour_count"),
            F.count_if(price < 0).alias("negative_hours"),
            F.avg(price).alias("avg_price_eur"),
        )
    )


def peak_price_moments(
    spark: SparkSession, data_dir: str, peaks: int = PEAKS_PER_YEAR
) -> DataFrame:
    """Return the highest prices per zone and year, with the generation at those timestamps."""
    views = Views(spark, data_dir)
    price_rank_window = Window.partitionBy("bidding_zone", "year_number").orderBy(
        F.desc("price_eur_mwh"), "datetime"
    )
    # Spark also applies the rank limit before the shuffle, so each task sends only its local top N.
    peak_prices = materialize(
        views.current_prices()
        .withColumn("year_number", F.year(utc_day("datetime")))
        .withColumn("price_rank", F.row_number().over(price_rank_window))
        .filter(F.col("price_rank") <= peaks)
        .select(
            "bidding_zone", "year_number", "price_rank", "datetime", "price_eur_mwh"
        )
    )
    readings_at_peaks = views.table("generation_raw").join(
        peak_prices, list(PRICE_KEY), "left_semi"
    )
    generation_mw = F.col("actual_generation_mw")
    top_production_type = F.min_by(
        "production_type", F.struct(-generation_mw, "production_type")
    )
    generation = (
        current_readings(readings_at_peaks)
        .filter(generation_mw.isNotNull())
        .groupBy(*PRICE_KEY)
        .agg(
            F.sum(generation_mw).alias("total_generation_mw"),
            top_production_type.alias("top_production_type"),
        )
    )
    return peak_prices.join(generation, list(PRICE_KEY), "left").select(
        *peak_prices.columns, "total_generation_mw", "top_production_type"
    )
