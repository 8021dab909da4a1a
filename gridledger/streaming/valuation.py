"""Estimate generation revenue by joining the generation and price streams."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.numeric import zero_if_null
from gridledger.functions.times import (
    epoch_hour,
    hours_between,
    is_on_utc_days,
    utc_day,
)
from gridledger.models.facts import convert_prices
from gridledger.models.views import Views
from gridledger.operators.joins import join_repeated
from gridledger.operators.slices import SlicePartitioner
from gridledger.sinks.store import Store
from gridledger.sinks.table import StoredTable
from gridledger.sources.schemas import INSTANT, NUMBER, PRICE_KEY, TEXT, make_schema
from gridledger.sources.tables import stream_table
from gridledger.streaming.runner import TriggerConfig, run_batches

# A reading matches a price only if their load times are at most this far apart.
MAX_LOAD_GAP_HOURS = 48

# Per-side limit. The join is many-to-many, so a task's work is this number squared.
MAX_VERSIONS_PER_TASK = 2_000

MATCH_SCHEMA = make_schema(
    datetime=INSTANT,
    bidding_zone=TEXT,
    production_type=TEXT,
    actual_generation_mw=NUMBER,
    price_sek_per_mwh=NUMBER,
    estimated_revenue_sek=NUMBER,
    generation_ingested_at=INSTANT,
    price_ingested_at=INSTANT,
)


def _load_bucket(timestamp_col: str) -> Column:
    return F.floor(epoch_hour(timestamp_col) / MAX_LOAD_GAP_HOURS)


def find_batch_matches(batch_id: int, inputs: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the reading-price pairs whose later row arrived in the given batch.

    The join key prunes most other pairs up front: a reading joins only to prices in its own or an
    adjacent 48-hour bucket, and readings from earlier batches join only to new prices.

    Args:
        inputs: raw readings and prices, tagged with `is_price` and the `batch` they arrived in.
    """
    prices = inputs.filter("is_price").select(
        "bidding_zone",
        F.col("datetime").alias("prices_datetime_utc"),
        zero_if_null("price_eur_mwh").alias("price_eur_mwh"),
        F.col("ingested_at").alias("price_ingested_at"),
        F.col("batch").alias("price_batch"),
    )
    prices_sek = convert_prices(prices, rates).withColumnRenamed(
        "prices_datetime_utc", "datetime"
    )
    readings = inputs.filter(~F.col("is_price")).drop("price_eur_mwh")
    price_bucket = _load_bucket("price_ingested_at")
    joins_old_readings = (F.col("price_batch") == batch_id) & F.lit(batch_id > 0)
    is_new_values = F.when(joins_old_readings, F.lit([True, False])).otherwise(
        F.lit([True])
    )
    pairs = join_repeated(
        readings.withColumns(
            {
                "bucket": _load_bucket("ingested_at"),
                "is_new": F.col("batch") == batch_id,
            }
        ),
        prices_sek.withColumn("is_new", F.explode(is_new_values)).withColumn(
            "bucket", F.explode(F.sequence(price_bucket - 1, price_bucket + 1))
        ),
        [*PRICE_KEY, "bucket", "is_new"],
        on_both_sides=True,
        max_rows=MAX_VERSIONS_PER_TASK,
        slices=SlicePartitioner(inputs),
    )
    generation_mw = zero_if_null("actual_generation_mw")
    return (
        pairs.filter(
            F.abs(hours_between("ingested_at", "price_ingested_at"))
            <= MAX_LOAD_GAP_HOURS
        )
        .withColumns(
            {
                "actual_generation_mw": generation_mw,
                "price_sek_per_mwh": F.col("price_sek_mwh"),
                "estimated_revenue_sek": generation_mw * F.col("price_sek_mwh"),
                "generation_ingested_at": F.col("ingested_at"),
            }
        )
        .select(*MATCH_SCHEMA.names)
    )


def join_batch(
    output: StoredTable,
    history: StoredTable,
    rates: DataFrame,
    batch_df: DataFrame,
    batch_id: int,
) -> None:
    """Append a batch's matches to `output`, then append its input rows to `history`.

    With this order, a failure between the two commits leaves the history as the join read it.
    """
    batch_df = batch_df.withColumn("batch", F.lit(batch_id).cast("long"))
    if not output.has_batch(batch_id):
        inputs = batch_df
        if history.version:
            days = history.days_of(batch_df)
            inputs = batch_df.unionByName(
                history.read(days).filter(is_on_utc_days("datetime", days))
            )
        output.append(find_batch_matches(batch_id, inputs, rates), batch=batch_id)
    if not history.has_batch(batch_id):
        history.append(batch_df, batch=batch_id)


def stream_market_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Append each reading's revenue in SEK as soon as both the reading and its price have arrived."""
    readings, prices = (
        stream_table(spark, data_dir, name, pace.files_per_batch).withColumn(
            "is_price", F.lit(name == "prices_raw")
        )
        for name in ("generation_raw", "prices_raw")
    )
    inputs = readings.unionByName(prices, allowMissingColumns=True)
    views = Views(spark, data_dir)
    store = Store(spark, out_dir)
    history = store.table("live", "market_inputs", day=utc_day("datetime"))
    output = store.table("live", "market", schema=MATCH_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        join_batch(output, history, views.staged_rates(), batch_df, batch_id)

    return run_batches(inputs, output, process_batch, pace)
