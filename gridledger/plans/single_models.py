"""Build a single model directly from the raw tables, without materializing upstream models."""

from pyspark.sql import DataFrame, SparkSession

from gridledger.models.facts import generation_fact
from gridledger.models.staging import rejected_index_rows, stage_generation
from gridledger.models.views import Views
from gridledger.operators.slices import repartition_by_slice
from gridledger.sinks.store import Store
from gridledger.sources.tables import InvalidInputError


def stg_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage generation: deduplicate by timestamp, type and zone, and fill missing output with 0."""
    return Views(spark, data_dir).staged_generation()


def stg_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage prices: keep all raw rows, rename columns, and fill missing prices with 0."""
    return Views(spark, data_dir).staged_prices()


def stg_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage exchange rates: keep all raw rows, and rename and cast columns."""
    return Views(spark, data_dir).staged_rates()


def stg_ipi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the production index: keep raw rows with a valid period and parse it as a date."""
    return Views(spark, data_dir).staged_index()


def stg_nace_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage sectors: split each distinct label into a code and a description."""
    return Views(spark, data_dir).sectors()


def dim_nace_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sector dimension: each distinct label's code and description."""
    sectors = Views(spark, data_dir).sectors()
    return Store(spark, out_dir).publish("intermediate", "dim_nace_codes", sectors)


def fct_generation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the generation fact: latest readings with zone name, fuel name and renewable flag."""
    views = Views(spark, data_dir)
    staged = stage_generation(repartition_by_slice(views.table("generation_raw")))
    fact = generation_fact(
        staged, views.table("bidding_zones"), views.table("production_types")
    )
    return Store(spark, out_dir).publish("intermediate", "fct_generation", fact)


def fct_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the price fact: prices converted to SEK at the daily rate or the fallback rate."""
    fact = Views(spark, data_dir).sek_prices()
    return Store(spark, out_dir).publish("intermediate", "fct_prices", fact)


def fct_energy_market_hourly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the market fact: each reading with its zone's SEK price and estimated revenue."""
    fact = Views(spark, data_dir).market()
    return Store(spark, out_dir).publish("core", "fct_energy_market_hourly", fact)


def fct_ipi(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Return the production index fact and quarantine rows with an invalid period.

    With `strict`, any such row raises `InvalidInputError`.
    """
    views = Views(spark, data_dir)
    store = Store(spark, out_dir)
    invalid_df = rejected_index_rows(views.table("ipi_raw"))
    quarantined_df = store.publish("quarantine", "ipi_invalid_periods", invalid_df)
    if strict and (example := quarantined_df.first()):
        raise InvalidInputError(
            f"ipi_raw has invalid periods, such as {example.period!r}"
        )
    return views.staged_index()


def mart_energy_cost_simulation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each zone's monthly cost per GWh and the savings from shifting load off-peak."""
    return publish_cost_mart(Store(spark, out_dir), Views(spark, data_dir).cost_mart())


def publish_cost_mart(store: Store, mart: DataFrame) -> DataFrame:
    sort_cols = ["month", "bidding_zone_id"]
    return store.publish(
        "mart", "mart_energy_cost_simulation", mart.orderBy(sort_cols)
    ).orderBy(sort_cols)


def mart_industrial_energy_correlation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each sector's monthly index joined with that month's output, price and revenue."""
    mart = Views(spark, data_dir).industry_mart()
    return Store(spark, out_dir).publish(
        "mart", "mart_industrial_energy_correlation", mart
    )
