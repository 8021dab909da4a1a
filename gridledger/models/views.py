"""Models over a data directory, exposed as lazy DataFrames that Spark optimizes end to end."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.models import current, facts, marts, staging, weighted
from gridledger.operators.slices import SlicePartitioner
from gridledger.sources.schemas import PRICE_KEY, RAW_TABLE_SCHEMAS
from gridledger.sources.tables import read_table


@dataclass(frozen=True)
class Views:
    """Input DataFrames for reports, available without building the warehouse.

    If `loaded_before` is set, raw tables are filtered to rows ingested before that time.
    """

    spark: SparkSession
    data_dir: str
    loaded_before: datetime | None = None

    def table(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.data_dir, name)
        if self.loaded_before and name in RAW_TABLE_SCHEMAS:
            return df.filter(F.col("ingested_at") < F.lit(self.loaded_before))
        return df

    def current_readings(self) -> DataFrame:
        return current.current_readings(self.table("generation_raw"))

    def current_prices(self) -> DataFrame:
        return current.current_prices(self.table("prices_raw"))

    def current_index(self) -> DataFrame:
        return current.current_index(self.table("ipi_raw"))

    def hourly_prices(self) -> DataFrame:
        return current.hourly_prices(self.table("prices_raw"))

    def hourly_energy(self) -> DataFrame:
        return current.aggregate_hourly_energy(self.table("generation_raw"))

    def market_slices(self) -> SlicePartitioner:
        """Build a slice partitioner sized for readings and prices combined."""
        readings = self.table("generation_raw")
        prices = self.table("prices_raw")
        return SlicePartitioner(
            readings.select(*PRICE_KEY).union(prices.select(*PRICE_KEY))
        )

    def hourly_market(self) -> tuple[DataFrame, DataFrame]:
        """Return hourly energy and hourly prices, co-partitioned by slice."""
        slices = self.market_slices()
        energy = current.aggregate_hourly_energy(
            slices.deal(self.table("generation_raw"))
        )
        return energy, current.hourly_prices(slices.deal(self.table("prices_raw")))

    def staged_generation(self) -> DataFrame:
        return staging.stage_generation(self.table("generation_raw"))

    def staged_prices(self) -> DataFrame:
        return staging.stage_prices(self.table("prices_raw"))

    def staged_rates(self) -> DataFrame:
        return staging.stage_rates(self.table("fx_rates_raw"))

    def staged_index(self) -> DataFrame:
        return staging.stage_index(self.table("ipi_raw"))

    def sectors(self) -> DataFrame:
        return staging.stage_sectors(self.table("nace_descriptions"))

    def sek_prices(self) -> DataFrame:
        return facts.price_fact(self.staged_prices(), self.staged_rates())

    def current_sek_prices(self) -> DataFrame:
        rates = staging.stage_rates(
            current.get_latest_rates(self.table("fx_rates_raw"))
        )
        return facts.price_fact(staging.stage_prices(self.current_prices()), rates)

    def market(self) -> DataFrame:
        """Return the market fact, slice-partitioned for writing."""
        slices = self.market_slices()
        generation = staging.stage_generation(slices.deal(self.table("generation_raw")))
        return facts.market_fact(generation, self.sek_prices(), slices)

    def weighted_prices(self) -> DataFrame:
        return weighted.weighted_prices(self.table("generation_raw"), self.sek_prices())

    def weighted_readings(self) -> DataFrame:
        return weighted.weighted_readings(self.staged_generation(), self.sek_prices())

    def monthly_price(self) -> DataFrame:
        return marts.monthly_price(self.weighted_prices())

    def cost_mart(self) -> DataFrame:
        return marts.cost_mart(self.weighted_prices())

    def industry_mart(self) -> DataFrame:
        return marts.industry_mart(self.weighted_readings(), self.staged_index())
