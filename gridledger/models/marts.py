"""The cost and industry marts. Both read the market fact as weighted rows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.numeric import percent
from gridledger.models.weighted import mean_price, total_revenue
from gridledger.operators.percentiles import aggregate_with_percentiles

# The first reporting date, the monthly price quantile used as the off-peak price, and the number
# of priced rows a month must exceed to be reported.
REPORT_START_DATE = date(2019, 1, 1)
OFF_PEAK_SHARE = 0.3
MIN_MARKET_ROWS = 100

MWH_PER_GWH = 1_000


def has_usable_price() -> Column:
    """Return the row filter for cost metrics. Excludes 0, which may represent a missing price."""
    return (F.col("month") >= REPORT_START_DATE) & (F.col("price_sek") != 0)


def cost_mart(prices: DataFrame, min_rows: int = MIN_MARKET_ROWS) -> DataFrame:
    """Compute the cost per GWh by month and zone at the mean and off-peak prices."""
    monthly_stats = aggregate_with_percentiles(
        prices.filter(has_usable_price()),
        keys=["month", "bidding_zone_id"],
        value="price_sek",
        weight="market_rows",
        percentiles={"off_peak": OFF_PEAK_SHARE},
        others=[mean_price().alias("mean"), F.sum("market_rows").alias("row_count")],
    )
    mean, off_peak = F.col("mean"), F.col("off_peak")
    return monthly_stats.filter(F.col("row_count") > min_rows).select(
        "month",
        "bidding_zone_id",
        F.round(mean * MWH_PER_GWH, 2).alias("avg_cost_per_gwh"),
        F.round(off_peak * MWH_PER_GWH, 2).alias("optimized_cost_per_gwh"),
        F.round(percent(mean - off_peak, mean), 1).alias("cost_saving_percentage"),
    )


def aggregate_monthly_market(readings: DataFrame) -> DataFrame:
    """Aggregate monthly generation, mean price and revenue across all zones."""
    return readings.groupBy(F.col("month").alias("observation_month")).agg(
        F.sum("generation_mw").alias("total_generation_mw"),
        mean_price().alias("avg_price_sek"),
        total_revenue().alias("total_revenue_sek"),
    )


def monthly_price(prices: DataFrame) -> DataFrame:
    """Compute only the monthly mean price. Much cheaper than `aggregate_monthly_market`."""
    by_month = prices.groupBy(F.col("month").alias("observation_month"))
    return by_month.agg(mean_price().alias("avg_price_sek"))


def join_production_index(
    monthly_metrics: DataFrame, production_index: DataFrame
) -> DataFrame:
    """Join the production index to `monthly_metrics`, which has one row per calendar month."""
    sector_index = production_index.select(
        F.col("period_ipi").alias("observation_month"),
        "nace_code",
        F.col("calendar_adjusted_ipi").alias("ipi_index"),
    )
    return sector_index.join(F.broadcast(monthly_metrics), "observation_month")


def industry_mart(readings: DataFrame, production_index: DataFrame) -> DataFrame:
    """Join each production index row to the market metrics for its month."""
    return join_production_index(aggregate_monthly_market(readings), production_index)
