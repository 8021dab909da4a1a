"""Incremental updates of the facts and cost mart, recomputing only what new raw rows affect."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.times import (
    expand_to_full_months,
    is_in_date_keys,
    is_on_utc_days,
    utc_day,
)
from gridledger.ingest.loads import REPLACING_LOADS
from gridledger.models import facts, marts, staging, weighted
from gridledger.models.views import Views
from gridledger.operators.instants import anti_join_on_timestamp
from gridledger.operators.slices import repartition_by_slice
from gridledger.plans.batches import Arrival, arrivals, batch_number
from gridledger.session import run_concurrently
from gridledger.sinks.store import Store
from gridledger.sinks.table import StoredTable, collect_date_keys
from gridledger.sources.schemas import READING_KEY

COST_MART_KEY = ("month", "bidding_zone_id")


def merge_generation(
    fact: StoredTable, batch: Arrival, views: Views, cuts: Sequence[datetime]
) -> None:
    """Upsert a batch of readings into the generation fact.

    Files can arrive out of order, so the batch is deduplicated against all known rows for the same
    days that were ingested at or after its earliest load time. When files arrive in order, these
    are just the batch's own rows.
    """
    days = collect_date_keys(batch.new["generation_raw"], utc_day("datetime"))
    candidates = batch.known["generation_raw"].filter(
        (F.col("ingested_at") >= batch.first_load) & is_on_utc_days("datetime", days)
    )
    lookups = map(views.table, ("bidding_zones", "production_types"))
    updates = facts.generation_fact(
        staging.stage_generation(repartition_by_slice(candidates)), *lookups
    )
    updates = updates.withColumn(
        "last_batch", batch_number(F.col("generation_ingested_at"), cuts)
    )
    timestamp_col = "generation_datetime_utc"
    series_cols = ["production_type", "bidding_zone_id"]
    merge_keys = candidates.select(*READING_KEY).toDF(timestamp_col, *series_cols)

    def upsert(existing: DataFrame) -> DataFrame:
        return fact.gather(updates).unionByName(
            anti_join_on_timestamp(existing, merge_keys, series_cols, timestamp_col)
        )

    fact.rewrite(days, upsert, journal=batch.progress)


def fct_generation_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cuts: Sequence[datetime] = (),
) -> DataFrame:
    """Merge the raw files that have landed since the last run into the generation fact.

    Files are split into batches at the load times in `cuts`. Each batch is committed separately.
    """
    views = Views(spark, data_dir)
    raw, zones, types = map(
        views.table, ("generation_raw", "bidding_zones", "production_types")
    )
    schema = facts.generation_fact(views.staged_generation(), zones, types).schema
    fact = Store(spark, out_dir).table(
        "intermediate",
        "fct_generation_incremental",
        schema=schema.add("last_batch", "integer"),
    )
    for batch in arrivals(fact, {"generation_raw": raw}, cuts):
        merge_generation(fact, batch, views, cuts)
    fact.create_if_absent()
    return fact.read()


def restate_prices(fact: StoredTable, batch: Arrival, cuts: Sequence[datetime]) -> None:
    """Recompute SEK prices for the days that have a new price or exchange rate in the batch."""
    new_rates = facts.get_conversion_rates(
        staging.stage_rates(batch.new["fx_rates_raw"])
    )
    new_price_days = batch.new["prices_raw"].select(utc_day("datetime"))
    days = collect_date_keys(
        new_rates.select("rate_date").union(new_price_days), "rate_date"
    )

    is_affected = is_on_utc_days("prices_datetime_utc", days)
    prices = staging.stage_prices(batch.known["prices_raw"]).filter(is_affected)
    last_ingested_at = F.greatest("price_ingested_at", "rate_ingested_at")
    restated = (
        facts.convert_prices(prices, staging.stage_rates(batch.known["fx_rates_raw"]))
        .withColumn("last_batch", batch_number(last_ingested_at, cuts))
        .drop("rate_ingested_at")
    )
    fact.rewrite(
        days,
        lambda existing: existing.filter(~is_affected).unionByName(restated),
        journal=batch.progress,
    )


def fct_prices_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cuts: Sequence[datetime] = (),
) -> DataFrame:
    """Merge new prices and rates into the price fact, restating days with late-arriving rates.

    New files are split into batches at the load times in `cuts`.
    """
    views = Views(spark, data_dir)
    schema = views.sek_prices().schema.add("last_batch", "integer")
    fact = Store(spark, out_dir).table(
        "intermediate", "fct_prices_incremental", schema=schema
    )
    sources = {name: views.table(name) for name in ("prices_raw", "fx_rates_raw")}
    for batch in arrivals(fact, sources, cuts):
        restate_prices(fact, batch, cuts)
    fact.create_if_absent()
    return fact.read()


def refresh_cost_mart(
    mart: StoredTable, generation: StoredTable, prices: StoredTable, rates: StoredTable
) -> None:
    """Rebuild the months whose raw rows have changed since the mart's last refresh."""
    sources = (generation, prices, rates)
    processed_versions = mart.notes.get("source_versions", [0] * len(sources))
    changed_days = (
        table.days_changed_since(version)
        for table, version in zip(sources, processed_versions)
    )
    days = expand_to_full_months(set().union(*changed_days))
    if not days:
        return

    sek_prices = facts.price_fact(
        staging.stage_prices(prices.read(days)), staging.stage_rates(rates.read(days))
    )
    month_starts = [day for day in days if day % 100 == 1]
    is_affected = is_in_date_keys("month", month_starts)
    market = weighted.weighted_prices(generation.read(days), sek_prices)
    rebuilt = marts.cost_mart(market.filter(is_affected))
    mart.rewrite(
        month_starts,
        lambda existing: existing.filter(~is_affected).unionByName(rebuilt),
        source_versions=[table.version for table in sources],
    )


def compare_cost_marts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Full outer join the new mart to the old average cost, flagging added and removed groups."""
    previous_costs = old_df.select(
        *COST_MART_KEY, F.col("avg_cost_per_gwh").alias("previous_avg_cost_per_gwh")
    )
    presence = (
        F.when(F.col("previous_avg_cost_per_gwh").isNull(), "added")
        .when(F.col("avg_cost_per_gwh").isNull(), "removed")
        .otherwise("both")
    )
    return new_df.join(previous_costs, list(COST_MART_KEY), "full").withColumn(
        "presence", presence
    )


def cost_mart_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the feeds, refresh the cost mart, and compare it with its baseline before any load."""
    store = Store(spark, out_dir)
    baseline = store.table("mart", "cost_mart_before_loads")

    def write_baseline() -> None:
        if not baseline.version:
            baseline.overwrite(Views(spark, data_dir).cost_mart())

    load_tasks = [
        partial(REPLACING_LOADS[job].run, store, data_dir)
        for job in ("ingest_generation", "ingest_prices", "fx_daily_ingest")
    ]
    *raw_tables, _ = run_concurrently(spark, [*load_tasks, write_baseline])

    baseline_df = baseline.read()
    mart = store.table(
        "mart",
        "cost_mart_incremental",
        schema=baseline_df.schema,
        day=F.col("month"),
        grain="year",
        initial=baseline_df,
    )
    refresh_cost_mart(mart, *raw_tables)
    mart.create_if_absent()
    return compare_cost_marts(baseline_df, mart.read())
