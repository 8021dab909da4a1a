"""The layered warehouse: raw tables to staging, intermediate, core and mart."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.times import expand_to_full_months, is_in_date_keys
from gridledger.models import facts, marts, staging, weighted
from gridledger.models.dates import date_dimension
from gridledger.operators.slices import repartition_by_slice
from gridledger.quality.gates import check_sector_codes, record_results
from gridledger.session import run_concurrently
from gridledger.sinks.store import Store
from gridledger.sinks.table import StoredTable
from gridledger.sources.schemas import LOOKUP_SCHEMAS, RAW_TABLE_SCHEMAS
from gridledger.sources.tables import check_schemas, read_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """A model definition. Tables are materialized by the build; views are recomputed on each read.

    Each day of a model depends only on the same day of its dated `inputs`, or on the same month if
    `is_monthly` is set. This allows an incremental refresh to recompute individual days.
    """

    layer: str
    stored_as: str
    inputs: tuple[str, ...]
    derive: Callable[..., DataFrame]
    is_monthly: bool = False


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _build_cost_mart(market: DataFrame) -> DataFrame:
    return marts.cost_mart(weighted.get_weighted_prices(market))


def _build_industry_mart(market: DataFrame, index: DataFrame) -> DataFrame:
    return marts.industry_mart(weighted.get_weighted_readings(market), index)


LAYERS = ("staging", "intermediate", "core", "mart")

# Models depend only on input tables and earlier layers. Those without inputs take the SparkSession.
MODELS = {
    "stg_generation": Model(
        "staging", "view", ("generation_raw",), staging.stage_generation
    ),
    "stg_prices": Model("staging", "view", ("prices_raw",), staging.stage_prices),
    "stg_fx_rates": Model("staging", "view", ("fx_rates_raw",), staging.stage_rates),
    "stg_ipi": Model("staging", "view", ("ipi_raw",), staging.stage_index),
    "stg_nace_codes": Model(
        "staging", "view", ("nace_descriptions",), staging.stage_sectors
    ),
    "dim_nace_codes": Model("intermediate", "table", ("stg_nace_codes",), _identity),
    "fct_generation": Model(
        "intermediate",
        "table",
        ("stg_generation", "bidding_zones", "production_types"),
        facts.generation_fact,
    ),
    "fct_prices": Model(
        "intermediate", "table", ("stg_prices", "stg_fx_rates"), facts.price_fact
    ),
    "fct_energy_market_hourly": Model(
        "core", "table", ("fct_generation", "fct_prices"), facts.market_fact
    ),
    "fct_ipi": Model("core", "view", ("stg_ipi",), _identity),
    "dim_date": Model("core", "view", (), date_dimension),
    "mart_energy_cost_simulation": Model(
        "mart", "view", ("fct_energy_market_hourly",), _build_cost_mart
    ),
    "mart_industrial_energy_correlation": Model(
        "mart",
        "table",
        ("fct_energy_market_hourly", "fct_ipi"),
        _build_industry_mart,
        is_monthly=True,
    ),
}

# Rows rejected in staging are refreshed like a model, but are excluded from the model inventory.
QUARANTINE_TABLE = "ipi_invalid_periods"
ALL_MODELS = MODELS | {
    QUARANTINE_TABLE: Model(
        "quarantine", "table", ("ipi_raw",), staging.rejected_index_rows
    )
}

# Lookup keys are unique, so the view has the same row count as the table, which is cheap to count.
ROW_COUNT_SOURCES = {"stg_generation": "fct_generation"}

# These inputs are repartitioned by slice when a table is built from them.
SLICED_TABLES = ("generation_raw", "prices_raw")

TESTED_MODELS = ("fct_ipi", "dim_nace_codes")


class Warehouse:
    """The models built from the inputs in `data_dir`. `warehouse[name]` reads any of them."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.store = Store(spark, out_dir)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def read(self, name: str, days: Collection[int] | None = None) -> DataFrame:
        """Read a model or input table, pruning partitions by the date keys in `days` if given."""
        if name not in ALL_MODELS:
            return read_table(self.spark, self.data_dir, name, days)
        if ALL_MODELS[name].stored_as == "view":
            return self._derive(name, days)
        table = self.stored(name)
        return table.read(None if table.day is None else days)

    def stored(self, name: str) -> StoredTable:
        """Return the stored table for a model or input. Plain-file inputs are unversioned."""
        if name in ALL_MODELS:
            return self.store.table(ALL_MODELS[name].layer, name)
        return StoredTable(self.spark, f"{self.data_dir}/{name}")

    def build(self) -> None:
        """Rebuild the tables layer by layer. Each table is replaced atomically."""
        self._for_each_table(self._rebuild)

    def refresh(self) -> None:
        """Recompute the days of each table whose source data has changed since its last write.

        Only sources written by the load jobs track changes. Any other source forces a full rebuild.
        """
        self._for_each_table(self._refresh)

    def test(self) -> DataFrame:
        """Run the data tests on the built models and store the results."""
        results = check_sector_codes(*map(self.read, TESTED_MODELS))
        return record_results(
            self.store, "model_tests", results, sources=self._versions(TESTED_MODELS)
        )

    def test_if_changed(self) -> None:
        if self.store.table("audit", "model_tests").notes.get(
            "sources"
        ) != self._versions(TESTED_MODELS):
            self.test()

    def inventory(self) -> DataFrame:
        """Return one row per model with its layer, materialization and row count."""
        counts = (
            self[ROW_COUNT_SOURCES.get(name, name)].select(
                F.lit(name).alias("model"),
                F.lit(model.layer).alias("layer"),
                F.lit(model.stored_as).alias("stored_as"),
                F.count("*").alias("row_count"),
            )
            for name, model in MODELS.items()
        )
        return reduce(DataFrame.unionByName, counts)

    def register_views(self) -> None:
        """Register every model as a temporary view for use in `spark.sql`."""
        for name in MODELS:
            self[name].createOrReplaceTempView(name)

    def _for_each_table(self, write_table: Callable[[str], None]) -> None:
        check_schemas(self.spark, self.data_dir, [*RAW_TABLE_SCHEMAS, *LOOKUP_SCHEMAS])
        write_table(QUARANTINE_TABLE)
        for layer in LAYERS:
            tables = [
                n
                for n, m in MODELS.items()
                if (m.layer, m.stored_as) == (layer, "table")
            ]
            run_concurrently(
                self.spark, [partial(write_table, name) for name in tables]
            )

    def _derive(self, name: str, days: Collection[int] | None = None) -> DataFrame:
        model = ALL_MODELS[name]
        return model.derive(
            *[self.read(source, days) for source in model.inputs] or [self.spark]
        )

    def _to_store(self, name: str, days: Collection[int] | None = None) -> DataFrame:
        """Compute a model for writing, repartitioning its large inputs by slice."""

        def read_source(name: str) -> DataFrame:
            if name in ALL_MODELS and ALL_MODELS[name].stored_as == "view":
                return self._to_store(name, days)
            return (
                repartition_by_slice(self.read(name, days))
                if name in SLICED_TABLES
                else self.read(name, days)
            )

        return ALL_MODELS[name].derive(
            *[*map(read_source, ALL_MODELS[name].inputs)] or [self.spark]
        )

    def _versions(self, names: Collection[str]) -> dict[str, int]:
        """Return the version of each named table, resolving views to their underlying tables."""
        versions = {}
        for name in names:
            if name in ALL_MODELS and ALL_MODELS[name].stored_as == "view":
                versions |= self._versions(ALL_MODELS[name].inputs)
            else:
                versions[name] = self.stored(name).version
        return versions

    def _rebuild(self, name: str) -> None:
        table = self.stored(name)
        versions = self._versions(ALL_MODELS[name].inputs)
        table.overwrite(
            table.gather(self._to_store(name)), **self._notes(table, versions)
        )
        log.info("built %s.%s", ALL_MODELS[name].layer, name)

    def _notes(self, table: StoredTable, versions: dict[str, int]) -> dict[str, object]:
        """Return lineage metadata for the next table version. Other jobs' writes invalidate it."""
        return {"sources": versions, "made_as": [self.data_dir, table.version + 1]}

    def _stale_days(
        self, table: StoredTable, versions: dict[str, int]
    ) -> set[int] | None:
        """Return the days whose source data has changed, or None if they can't be determined."""
        if (
            table.notes.get("made_as") != [self.data_dir, table.version]
            or 0 in versions.values()
        ):
            return None
        processed_versions = [
            (self.stored(name), table.notes["sources"][name]) for name in versions
        ]
        if any(
            not version or source.is_replaced_since(version)
            for source, version in processed_versions
        ):
            return None
        return {
            day
            for source, version in processed_versions
            for day in source.days_changed_since(version)
        }

    def _refresh(self, name: str) -> None:
        model, table = ALL_MODELS[name], self.stored(name)
        versions = self._versions(model.inputs)
        days = self._stale_days(table, versions)
        if days is None or days and table.day is None:
            self._rebuild(name)
        elif days:
            days = expand_to_full_months(days) if model.is_monthly else days
            is_stale = is_in_date_keys(table.day, days)
            updates = table.gather(self._to_store(name, days).filter(is_stale))
            lineage = self._notes(table, versions)
            table.rewrite(
                days,
                lambda existing: existing.filter(~is_stale).unionByName(updates),
                **lineage,
            )
            log.info("refreshed %d days of %s.%s", len(days), model.layer, name)


def warehouse_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build all models without testing them, and return their row counts."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    warehouse.build()
    return warehouse.inventory()


def warehouse_test(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Run the data tests on an existing warehouse."""
    return Warehouse(spark, data_dir, out_dir).test()


def warehouse_build(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and test all models, and return their row counts. Failed tests only warn."""
    warehouse = Warehouse(spark, data_dir, out_dir)
    warehouse.build()
    warehouse.test()
    return warehouse.inventory()
