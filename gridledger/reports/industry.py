"""Reports on the relationship between industrial output and electricity prices.

Prices are joined to the index as monthly means. With one row per month, they are small enough to
broadcast.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.numeric import RELATIVE_TOLERANCE, pearson, has_variance
from gridledger.functions.times import month_number, utc_month
from gridledger.models.marts import join_production_index
from gridledger.models.views import Views
from gridledger.sinks.scratch import materialize
from gridledger.sources.schemas import INDEX_KEY, INDEX_MEASURES

# Machinery, motor vehicles and all transport equipment, tracked over three years.
TRACKED_SECTORS = ("28", "29", "29-30")
TRACKED_MONTHS = 36

# The index is 100 in its base year.
INDEX_BASE = 100
INDEX_BASE_MONTH = date(2021, 1, 1)

MAX_LAG_MONTHS = 6
MIN_MONTHS_TO_CORRELATE = 3
MIN_MONTHS_TO_FIT = 4


def ipi_latest_months(
    spark: SparkSession,
    data_dir: str,
    months: int = TRACKED_MONTHS,
    sectors: Sequence[str] = TRACKED_SECTORS,
) -> DataFrame:
    """Return the given sectors' index rows for the latest months available in any sector."""
    index = Views(spark, data_dir).current_index()
    # The collected set stays small: one entry per calendar month.
    periods_desc = index.agg(
        F.sort_array(F.collect_set("period"), asc=False).alias("periods")
    )
    latest_periods = periods_desc.select(
        F.posexplode(F.slice("periods", 1, months)).alias("position", "period")
    )
    return (
        index.filter(F.col("nace_code").isin(*sectors))
        .join(F.broadcast(latest_periods), "period")
        .select(*INDEX_KEY, (F.col("position") + 1).alias("recency"), *INDEX_MEASURES)
    )


def _get_index_with_prices(views: Views) -> DataFrame:
    """Return the industry mart without its generation and revenue columns."""
    return join_production_index(views.monthly_price(), views.staged_index())


def price_vs_ipi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly price with the mean index per tracked sector and across all sectors."""
    nace_code = F.col("nace_code")

    def avg_index_if(condition: Column) -> Column:
        return F.avg(F.when(condition, F.col("ipi_index")))

    return (
        _get_index_with_prices(Views(spark, data_dir))
        .groupBy("observation_month")
        .agg(
            F.max("avg_price_sek").alias("avg_price_sek"),
            *(
                avg_index_if(nace_code == sector).alias(
                    f"ipi_{sector.replace('-', '_')}"
                )
                for sector in TRACKED_SECTORS
            ),
            avg_index_if(nace_code.isNotNull()).alias("ipi_all"),
            F.count_distinct(nace_code).alias("sector_count"),
        )
    )


def sector_price_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a labelled scatter point per sector and month, flagging high output at low prices."""
    views = Views(spark, data_dir)
    mart = materialize(_get_index_with_prices(views))
    # A price is at or below the lower median if and only if fewer than half the months are cheaper.
    monthly_prices = mart.select("observation_month", "avg_price_sek").distinct()
    median = F.expr("percentile_disc(0.5) within group (order by avg_price_sek)")
    is_low_price = F.col("avg_price_sek") <= monthly_prices.agg(median).scalar()

    points = (
        mart.dropna(subset=["nace_code", "ipi_index"])
        .groupBy("nace_code", "observation_month")
        .agg(
            F.max("ipi_index").alias("ipi_index"),
            F.max("avg_price_sek").alias("avg_price_sek"),
        )
    )
    min_description = F.min("nace_description").alias("nace_description")
    labels = views.sectors().groupBy("nace_code").agg(min_description)
    return points.join(labels, "nace_code", "left").select(
        "nace_code",
        "observation_month",
        "nace_description",
        "ipi_index",
        "avg_price_sek",
        ((F.col("ipi_index") >= INDEX_BASE) & is_low_price).alias("is_favourable"),
    )


def ipi_price_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each sector's index with same-month and lagged prices."""
    views = Views(spark, data_dir)
    lagged_prices = (
        views.monthly_price()
        .withColumn(
            "lag_months", F.explode(F.sequence(F.lit(0), F.lit(MAX_LAG_MONTHS)))
        )
        .withColumn("month", F.add_months("observation_month", "lag_months"))
    )
    return (
        views.current_index()
        .filter(F.col("calendar_adj").isNotNull())
        .join(F.broadcast(lagged_prices), "month")
        .groupBy("nace_code", "lag_months")
        .agg(
            F.count("*").alias("month_count"),
            pearson("calendar_adj", "avg_price_sek").alias("correlation"),
        )
        .filter(F.col("month_count") >= MIN_MONTHS_TO_CORRELATE)
    )


def fit_two_predictor_ols(y: str, a: str, b: str) -> Column:
    """Return an aggregate expression for the OLS fit `y = intercept + slope_a * a + slope_b * b`.

    The fit is solved from covariances, which Spark computes in a single pass. The result is null
    if `a` and `b` are collinear or either is constant.
    """
    var_a = F.var_pop(a)
    var_b = F.var_pop(b)
    cov_ab = F.covar_pop(a, b)
    cov_ay = F.covar_pop(a, y)
    cov_by = F.covar_pop(b, y)
    determinant = var_a * var_b - cov_ab * cov_ab
    slope_a = F.try_divide(cov_ay * var_b - cov_by * cov_ab, determinant)
    slope_b = F.try_divide(cov_by * var_a - cov_ay * cov_ab, determinant)
    r_squared = F.try_divide(slope_a * cov_ay + slope_b * cov_by, F.var_pop(y))
    fit = F.struct(
        (F.avg(y) - slope_a * F.avg(a) - slope_b * F.avg(b)).alias("intercept"),
        slope_a.alias("slope_a"),
        slope_b.alias("slope_b"),
        F.when(has_variance(y), r_squared).alias("r_squared"),
    )
    return F.when(
        has_variance(a)
        & has_variance(b)
        & (determinant > RELATIVE_TOLERANCE * var_a * var_b),
        fit,
    )


def ipi_price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each sector's seasonally adjusted output on price, controlling for a linear trend."""
    views = Views(spark, data_dir)
    monthly_prices = (
        views.sek_prices()
        .groupBy(utc_month("prices_datetime_utc").alias("month"))
        .agg(F.avg("price_sek_mwh").alias("price"))
    )
    fits = (
        views.current_index()
        .filter(F.col("season_adj").isNotNull())
        .join(F.broadcast(monthly_prices), "month")
        .withColumn(
            "time", month_number("month") - month_number(F.lit(INDEX_BASE_MONTH))
        )
        .groupBy("nace_code")
        .agg(
            F.count("*").alias("month_count"),
            fit_two_predictor_ols("season_adj", "price", "time").alias("fit"),
        )
    )
    return fits.filter(F.col("month_count") >= MIN_MONTHS_TO_FIT).select(
        "nace_code",
        "month_count",
        "fit.intercept",
        F.col("fit.slope_a").alias("price_slope"),
        F.col("fit.slope_b").alias("trend_slope"),
        "fit.r_squared",
    )
