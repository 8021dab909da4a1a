"""Market overview reports: price levels, price spreads between zones, and the generation mix."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions.numeric import percent
from gridledger.functions.times import month_number, utc_day, utc_midnight, utc_month
from gridledger.models.current import COMPARISON_DECIMALS
from gridledger.models.dates import calendar_spanning
from gridledger.models.marts import REPORT_START_DATE
from gridledger.models.views import Views
from gridledger.models.weighted import mean_price, total_revenue
from gridledger.operators.ordered import with_rank
from gridledger.sinks.scratch import materialize

# Rollup levels from finest to coarsest, ordered by grouping ID.
DRILL_LEVELS = ("quarter", "year", "zone", "country", "total")


def get_reported_prices(views: Views) -> DataFrame:
    """Return the price fact rows on or after the report start date."""
    start = utc_midnight(F.lit(REPORT_START_DATE))
    return views.sek_prices().filter(F.col("prices_datetime_utc") >= start)


def _aggregate_mean_prices(views: Views, *group_keys: Column | str) -> DataFrame:
    return (
        get_reported_prices(views)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("price_count"),
            F.avg("price_sek_mwh").alias("avg_price_sek"),
        )
    )


def _get_zones(views: Views) -> DataFrame:
    return views.table("bidding_zones").withColumnRenamed(
        "bidding_zone", "bidding_zone_id"
    )


def price_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum, mean, minimum and volatility of SEK prices across all zones."""
    price = F.col("price_sek_mwh")
    return get_reported_prices(Views(spark, data_dir)).agg(
        F.count("*").alias("price_count"),
        F.max(price).alias("max_price_sek"),
        F.avg(price).alias("avg_price_sek"),
        F.min(price).alias("min_price_sek"),
        F.stddev_samp(price).alias("stddev_price_sek"),
        percent(F.stddev_samp(price), F.avg(price)).alias("volatility_pct"),
    )


def avg_price_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by their long-run mean SEK price, highest first."""
    views = Views(spark, data_dir)
    mean_prices_df = materialize(_aggregate_mean_prices(views, "bidding_zone_id"))
    return (
        with_rank(
            mean_prices_df, "price_rank", F.round("avg_price_sek", COMPARISON_DECIMALS)
        )
        .join(_get_zones(views), "bidding_zone_id", "left")
        .select(
            "bidding_zone_id", "zone_name", "price_count", "avg_price_sek", "price_rank"
        )
    )


def price_trend_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's monthly mean SEK price with its 1-month and 12-month lags."""
    month_window = Window.partitionBy("bidding_zone_id").orderBy("month_no")

    def get_lagged_price(months: int) -> Column:
        return F.max("avg_price_sek").over(month_window.rangeBetween(-months, -months))

    month = utc_month("prices_datetime_utc").alias("month")
    return (
        _aggregate_mean_prices(Views(spark, data_dir), "bidding_zone_id", month)
        .withColumn("month_no", month_number("month"))
        .withColumns(
            {
                "previous_month_sek": get_lagged_price(1),
                "previous_year_sek": get_lagged_price(12),
            }
        )
        .drop("month_no")
    )


def zone_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price spread between each country's most and least expensive zones."""
    views = Views(spark, data_dir)
    rounded_price = F.round("avg_price_sek", COMPARISON_DECIMALS)
    cheapest = F.min(F.struct(rounded_price, "bidding_zone_id", "avg_price_sek"))
    most_expensive = F.min(F.struct(-rounded_price, "bidding_zone_id", "avg_price_sek"))
    min_price = cheapest["avg_price_sek"]
    max_price = most_expensive["avg_price_sek"]
    return (
        _aggregate_mean_prices(views, "bidding_zone_id")
        .join(_get_zones(views), "bidding_zone_id")
        .groupBy("country")
        .agg(
            F.count("*").alias("zone_count"),
            cheapest["bidding_zone_id"].alias("cheapest_zone"),
            most_expensive["bidding_zone_id"].alias("dearest_zone"),
            min_price.alias("cheapest_avg_sek"),
            max_price.alias("dearest_avg_sek"),
            percent(max_price - min_price, min_price).alias("spread_pct"),
        )
    )


def generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fuel's share of generation. Unmapped production types are separate fuels."""
    views = Views(spark, data_dir)
    type_totals_df = (
        views.staged_generation()
        .groupBy("production_type")
        .agg(F.count("*").alias("readings"), F.sum("actual_generation_mw").alias("mw"))
    )
    fuel_totals_df = materialize(
        type_totals_df.join(views.table("production_types"), "production_type", "left")
        .groupBy(F.coalesce("display_name", "production_type").alias("fuel"))
        .agg(
            F.sum("readings").alias("reading_count"),
            F.sum("mw").alias("total_generation_mw"),
        )
    )
    total_mw = fuel_totals_df.agg(F.sum("total_generation_mw")).scalar()
    return fuel_totals_df.withColumn(
        "share_pct", percent(F.col("total_generation_mw"), total_mw)
    )


def market_star_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up generation and revenue by country, zone, year and quarter, with a grand total."""
    views = Views(spark, data_dir)
    measures = ("market_rows", "total_generation_mw", "total_revenue_sek")
    quarterly_df = (
        views.weighted_readings()
        .groupBy(
            "bidding_zone_id",
            F.year("month").alias("year_number"),
            F.quarter("month").alias("quarter_of_year"),
        )
        .agg(
            F.sum("market_rows").alias("market_rows"),
            F.sum("generation_mw").alias("total_generation_mw"),
            total_revenue().alias("total_revenue_sek"),
        )
    )
    rollup_keys = ("country", "bidding_zone_id", "year_number", "quarter_of_year")
    level = F.get(F.lit(list(DRILL_LEVELS)), F.bit_count(F.grouping_id()))
    return (
        quarterly_df.join(_get_zones(views), "bidding_zone_id", "left")
        .fillna("unknown", ["country"])
        .rollup(*rollup_keys)
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in measures))
        .select("level", *rollup_keys, *measures)
    )


def weekly_market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate generation, revenue and SEK price by zone, ISO week and weekend flag."""
    daily_df = materialize(
        Views(spark, data_dir)
        .weighted_readings()
        .groupBy("bidding_zone_id", utc_day("instant").alias("date_day"))
        .agg(
            F.sum("market_rows").alias("market_rows"),
            F.sum("generation_mw").alias("generation_mw"),
            total_revenue().alias("revenue_sek"),
            mean_price().alias("price_sek"),
        )
    )
    week_columns = ("iso_year", "iso_week_of_year", "iso_week_start_date")
    return (
        daily_df.join(F.broadcast(calendar_spanning(daily_df, "date_day")), "date_day")
        .groupBy("bidding_zone_id", *week_columns, "is_weekend")
        .agg(
            F.count("*").alias("day_count"),
            F.sum("generation_mw").alias("total_generation_mw"),
            F.sum("revenue_sek").alias("total_revenue_sek"),
            mean_price().alias("avg_price_sek"),
        )
    )
