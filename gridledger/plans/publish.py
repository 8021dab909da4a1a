"""Publish the star schema and the marts as plain Parquet, for dashboards and other tools."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.times import utc_month
from gridledger.models import marts, weighted
from gridledger.models.dates import date_dimension
from gridledger.models.views import Views
from gridledger.operators.slices import SLICE_COLUMN, is_sliced
from gridledger.session import run_concurrently
from gridledger.sinks.files import Location
from gridledger.sinks.store import Store
from gridledger.sinks.table import COMPRESSION
from gridledger.sources.schemas import LOOKUP_SCHEMAS, RAW_TABLE_SCHEMAS
from gridledger.sources.tables import check_schemas

MARKET_FACT = "fct_energy_market_hourly"
MARKET_INSTANT = "generation_datetime_utc"

# Maps each published model to the month and measure columns used in its summary.
PUBLISHED_MODELS = {
    MARKET_FACT: ("month", "estimated_revenue_sek"),
    "fct_ipi": ("period_ipi", "calendar_adjusted_ipi"),
    "mart_energy_cost_simulation": ("month", "avg_cost_per_gwh"),
    "mart_industrial_energy_correlation": ("observation_month", "ipi_index"),
    "dim_date": None,
    "dim_nace_codes": None,
}


def _write_market_fact(market: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by UTC `month`, sorted by time within files, and read it back."""
    spark = market.sparkSession
    df = market.withColumn("month", utc_month(MARKET_INSTANT))
    df = df.drop(SLICE_COLUMN) if is_sliced(df) else df.hint("rebalance", "month")
    sorted_df = df.sortWithinPartitions("month", MARKET_INSTANT)
    sorted_df.write.parquet(path, partitionBy="month", compression=COMPRESSION)
    if not any(name.startswith("month=") for name in Location(spark, path).children()):
        # Readers need at least one file to infer the schema.
        df.limit(0).write.parquet(path, mode="append")
    return spark.read.schema(df.schema).parquet(path)


def write_snapshot(views: Views, snapshot_dir: str) -> None:
    """Write each published model to a new subdirectory named after it."""
    market = _write_market_fact(views.market(), f"{snapshot_dir}/{MARKET_FACT}")
    index = views.staged_index()
    readings = weighted.get_weighted_readings(market)
    other_models = {
        "fct_ipi": index,
        "mart_energy_cost_simulation": marts.cost_mart(
            weighted.get_weighted_prices(market)
        ),
        "mart_industrial_energy_correlation": marts.industry_mart(readings, index),
        "dim_date": date_dimension(views.spark),
        "dim_nace_codes": views.sectors(),
    }
    write_tasks = [
        partial(df.write.parquet, f"{snapshot_dir}/{name}")
        for name, df in other_models.items()
    ]
    run_concurrently(views.spark, write_tasks)


def publish_snapshot(store: Store, views: Views) -> None:
    """Replace the `published/<model>` directories with a new snapshot.

    The snapshot is written in full to a temporary location and then moved into place one directory
    at a time, so an interruption never leaves a table partially written or duplicated. Replaced
    directories are archived under `retired`.
    """
    temp_dir = store.new_folder("drafts", "edition")
    archive_dir = store.new_folder("retired", "edition")
    write_snapshot(views, temp_dir)
    for name in PUBLISHED_MODELS:
        target = Location(store.spark, store.path("published", name))
        if target.exists():
            target.move_to(f"{archive_dir}/{name}")
        Location(store.spark, f"{temp_dir}/{name}").move_to(target.path)


def _summarize_model(store: Store, name: str) -> DataFrame:
    df = store.spark.read.parquet(store.path("published", name))
    if PUBLISHED_MODELS[name] is None:
        totals = df.select(
            F.lit(None).cast("date"), F.count("*"), F.lit(None).cast("double")
        )
    else:
        month_col, measure_col = PUBLISHED_MODELS[name]
        totals = df.groupBy(F.col(month_col).cast("date")).agg(
            F.count("*"), F.sum(measure_col)
        )
    summary = totals.toDF("month", "row_count", "measure_total")
    return summary.select(F.lit(name).alias("model"), "*")


def warehouse_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cuts: Sequence[datetime] = (),
) -> DataFrame:
    """Publish the star schema and both marts as plain Parquet directories that any tool can read.

    Each snapshot replaces the previous one under `<out_dir>/published`. One snapshot is published
    per cutoff in `cuts`, from the raw rows loaded before it, followed by the current snapshot.
    Returns the row count and measure total per model and month, read from the published files.
    """
    check_schemas(spark, data_dir, [*RAW_TABLE_SCHEMAS, *LOOKUP_SCHEMAS])
    store = Store(spark, out_dir)
    for loaded_before in [*sorted(cuts), None]:
        publish_snapshot(store, Views(spark, data_dir, loaded_before))
    return reduce(
        DataFrame.union, (_summarize_model(store, name) for name in PUBLISHED_MODELS)
    )
