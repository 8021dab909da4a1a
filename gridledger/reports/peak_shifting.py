"""Peak-shifting reports: a factory's savings from moving flexible load to cheaper hours."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions.numeric import percent, zero_if_null
from gridledger.functions.times import add_hours, local_day, utc_hour_start, utc_month
from gridledger.models.current import COMPARISON_DECIMALS
from gridledger.models.marts import (
    MIN_MARKET_ROWS,
    MWH_PER_GWH,
    OFF_PEAK_SHARE,
    cost_mart,
    has_usable_price,
)
from gridledger.models.views import Views
from gridledger.models.weighted import weighted_prices
from gridledger.operators.ordered import rows_before
from gridledger.reports.overview import get_reported_prices

FLEXIBLE_PERCENTAGES = (10, 20, 30, 40, 50)
BATCH_PROCESS_HOURS = 4
STORAGE_CAPACITY_MWH = 4

# The approximate off-peak price has a relative rank error of at most 1 / OFF_PEAK_ACCURACY.
OFF_PEAK_ACCURACY = 1_000


def saving_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's peak-shifting saving, both as a monthly mean and pooled over months."""
    standard_cost = F.sum("avg_cost_per_gwh")
    shifted_cost = F.sum("optimized_cost_per_gwh")
    return (
        Views(spark, data_dir)
        .cost_mart()
        .groupBy("bidding_zone_id")
        .agg(
            F.count("*").alias("month_count"),
            F.avg("cost_saving_percentage").alias("avg_saving_pct"),
            percent(standard_cost - shifted_cost, standard_cost).alias(
                "pooled_saving_pct"
            ),
        )
    )


def cost_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build waterfall chart bars from each zone's running total of monthly savings per GWh."""
    saving = F.col("avg_cost_per_gwh") - F.col("optimized_cost_per_gwh")
    direction = F.when(saving > 0, "saving").when(saving < 0, "loss").otherwise("flat")
    prior_total = zero_if_null(
        F.sum(saving).over(rows_before(["bidding_zone_id"], ["month"]))
    )
    return (
        Views(spark, data_dir)
        .cost_mart()
        .select(
            "month",
            "bidding_zone_id",
            saving.alias("saving_per_gwh"),
            direction.alias("direction"),
            prior_total.alias("bar_start"),
        )
        .withColumn("bar_end", F.col("bar_start") + F.col("saving_per_gwh"))
    )


def cost_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the standard and shifted monthly costs into two chart series per zone."""
    scenarios = {"avg_cost_per_gwh": "standard", "optimized_cost_per_gwh": "shifted"}
    return (
        Views(spark, data_dir)
        .cost_mart()
        .withColumnsRenamed(scenarios)
        .unpivot(
            ["month", "bidding_zone_id"],
            list(scenarios.values()),
            "scenario",
            "cost_per_gwh",
        )
    )


def corrected_cost_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cost mart from the latest load of each price and rate to avoid double counting."""
    views = Views(spark, data_dir)
    readings_df = views.table("generation_raw")
    prices_df = views.current_sek_prices()
    return cost_mart(weighted_prices(readings_df, prices_df, may_repeat=False))


def approx_cost_simulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cost mart in one pass, estimating the off-peak price with a fixed-size sketch."""
    off_peak_price = F.percentile_approx("price_sek", OFF_PEAK_SHARE, OFF_PEAK_ACCURACY)
    return (
        Views(spark, data_dir)
        .weighted_prices()
        .filter(has_usable_price())
        # percentile_approx doesn't support weights, so repeat each price once per reading.
        .withColumn("reading_no", F.explode(F.sequence(F.lit(1), "market_rows")))
        .groupBy("month", "bidding_zone_id")
        .agg(
            F.count("*").alias("row_count"),
            (F.avg("price_sek") * MWH_PER_GWH).alias("avg_cost_per_gwh"),
            (off_peak_price * MWH_PER_GWH).alias("optimized_cost_per_gwh"),
        )
        .filter(F.col("row_count") > MIN_MARKET_ROWS)
    )


def load_shift_scenarios(
    spark: SparkSession,
    data_dir: str,
    flexible_percentages: Sequence[int] = FLEXIBLE_PERCENTAGES,
) -> DataFrame:
    """Compute monthly cost per GWh by share of load moved off-peak, weighting hours equally."""
    hourly_df = (
        get_reported_prices(Views(spark, data_dir))
        .filter(F.col("price_sek_mwh") != 0)
        .groupBy(
            "bidding_zone_id", utc_hour_start("prices_datetime_utc").alias("hour_start")
        )
        .agg(F.avg("price_sek_mwh").alias("price"))
    )
    # A month has at most 744 hours, so the exact percentile needs little memory.
    monthly_df = hourly_df.groupBy(
        F.col("bidding_zone_id").alias("bidding_zone"),
        utc_month("hour_start").alias("month"),
    ).agg(
        F.count("*").alias("hour_count"),
        F.avg("price").alias("mean"),
        F.percentile("price", OFF_PEAK_SHARE).alias("off_peak"),
    )
    share = F.col("flexible_pct") / 100
    standard_cost = MWH_PER_GWH * F.col("mean")
    shifted_cost = MWH_PER_GWH * (
        (1 - share) * F.col("mean") + share * F.col("off_peak")
    )
    return monthly_df.withColumn(
        "flexible_pct", F.explode(F.lit(list(flexible_percentages)))
    ).select(
        "bidding_zone",
        "month",
        "flexible_pct",
        "hour_count",
        standard_cost.alias("standard_cost_per_gwh"),
        shifted_cost.alias("shifted_cost_per_gwh"),
        F.try_divide(shifted_cost, standard_cost).alias("cost_ratio"),
    )


def cheapest_run_window(
    spark: SparkSession, data_dir: str, hours: int = BATCH_PROCESS_HOURS
) -> DataFrame:
    """Find the cheapest consecutive hours to run a batch process, per zone and local day."""
    day_keys = ["bidding_zone", "local_day"]
    window = Window.partitionBy(*day_keys).orderBy("hour_start")
    is_contiguous = F.lead("hour_start", hours - 1).over(window) == add_hours(
        "hour_start", hours - 1
    )
    mean = (
        sum(F.lead("price_eur_mwh", offset).over(window) for offset in range(hours))
        / hours
    )
    candidate = F.struct(
        F.round("window_price", COMPARISON_DECIMALS), "hour_start", "window_price"
    )
    cheapest = F.min(F.when(F.col("window_price").isNotNull(), candidate))
    return (
        Views(spark, data_dir)
        .hourly_prices()
        .withColumn("local_day", local_day("hour_start"))
        .withColumn("window_price", F.when(is_contiguous, mean))
        .groupBy(*day_keys)
        .agg(
            cheapest["hour_start"].alias("window_start"),
            cheapest["window_price"].alias("window_price_eur"),
            F.avg("price_eur_mwh").alias("day_price_eur"),
            F.count("*").cast("int").alias("priced_hours"),
        )
        .filter(F.col("window_start").isNotNull())
    )


def max_arbitrage_profit(ordered_prices: Column, capacity: int) -> Column:
    """Compute the maximum storage arbitrage profit for a time-ordered array of prices.

    Storage starts and ends empty. Uses dynamic programming over charge levels: each level's best
    balance after an hour comes from idling, buying at the level below, or selling at the level
    above.
    """

    def update_balances(balances: Column, price: Column) -> Column:
        def get_candidate_balances(level: int) -> list[Column]:
            buy = [balances[level - 1] - price] if level > 0 else []
            sell = [balances[level + 1] + price] if level < capacity else []
            return [balances[level], *buy, *sell]

        return F.array(
            *(
                F.greatest(*get_candidate_balances(level))
                for level in range(capacity + 1)
            )
        )

    return F.aggregate(
        ordered_prices, F.lit([0.0] + [-math.inf] * capacity), update_balances
    )[0]


def storage_shift_value(
    spark: SparkSession, data_dir: str, capacity_mwh: int = STORAGE_CAPACITY_MWH
) -> DataFrame:
    """Compute the maximum profit per zone and month for lossless storage moving 1 MWh per hour."""
    sorted_hours = F.sort_array(F.collect_list(F.struct("hour_start", "price_eur_mwh")))
    return (
        Views(spark, data_dir)
        .hourly_prices()
        .groupBy("bidding_zone", utc_month("hour_start").alias("month"))
        .agg(
            F.count("*").alias("hour_count"),
            max_arbitrage_profit(sorted_hours["price_eur_mwh"], capacity_mwh).alias(
                "best_value_eur"
            ),
        )
    )
