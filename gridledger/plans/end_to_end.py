"""The end-to-end pipeline as a single job."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridledger.ingest.fx import append_history, replace_yesterdays
from gridledger.ingest.loads import REPLACING_LOADS
from gridledger.ingest.raw_tables import copy_lookups, raw_table
from gridledger.plans.single_models import publish_cost_mart
from gridledger.plans.warehouse import Warehouse
from gridledger.quality.gates import source_freshness
from gridledger.session import run_concurrently
from gridledger.sinks.store import Store
from gridledger.sources.tables import read_table


def load_all_sources(store: Store, data_dir: str) -> None:
    """Load the feeds and lookups in `data_dir` into the store's raw layer."""
    spark = store.spark

    def load_rates() -> None:
        table = raw_table(store, data_dir, "fx_rates_raw")
        responses = read_table(spark, data_dir, "fx_feed")
        append_history(table, responses)
        replace_yesterdays(table, responses)

    run_concurrently(
        spark,
        [
            lambda: REPLACING_LOADS["ingest_generation"].run(store, data_dir),
            lambda: REPLACING_LOADS["ingest_prices"].run(store, data_dir),
            lambda: REPLACING_LOADS["ipi_ingest"].run(store, data_dir),
            load_rates,
            lambda: copy_lookups(store, data_dir),
        ],
    )


def feeds_to_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checked_at: datetime | None = None,
) -> DataFrame:
    """Load all four feeds, rebuild and test the warehouse, and publish both marts.

    Empty runs, malformed responses, failed tests and sources that are stale at `checked_at`
    (default: now) are reported without failing the pipeline. Returns the industry mart.
    """
    store = Store(spark, out_dir)
    load_all_sources(store, data_dir)

    raw_dir = store.path("raw")
    warehouse = Warehouse(spark, raw_dir, store.root)
    warehouse.build()
    run_concurrently(
        spark,
        [
            lambda: publish_cost_mart(store, warehouse["mart_energy_cost_simulation"]),
            lambda: source_freshness(spark, raw_dir, store.root, checked_at),
            warehouse.test,
        ],
    )
    return warehouse["mart_industrial_energy_correlation"]
