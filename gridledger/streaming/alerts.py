"""Alerts for zones whose generation loads have stopped."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridledger.functions.times import add_hours, utc_day
from gridledger.sinks.store import Store
from gridledger.sources.schemas import INSTANT, TEXT, make_schema
from gridledger.sources.tables import stream_table
from gridledger.streaming.runner import TriggerConfig, merge_batch, run_batches

# Longer than a day, so a stale period always falls between one day's last load and another's first.
STALE_AFTER_HOURS = 48

ACTIVITY_KEY = ("bidding_zone", "load_day")
ALERT_SCHEMA = make_schema(
    bidding_zone=TEXT, last_loaded_at=INSTANT, stale_from=INSTANT, resumed_at=INSTANT
)


def combine_activity(activity: DataFrame) -> DataFrame:
    """Return the first and last load time per zone and day."""
    return activity.groupBy(*ACTIVITY_KEY).agg(
        F.min("first_load").alias("first_load"), F.max("last_load").alias("last_load")
    )


def find_stale_periods(activity: DataFrame) -> DataFrame:
    """Find load gaps over `STALE_AFTER_HOURS`, using the latest load of any zone as the current time."""
    zone_window = Window.partitionBy("bidding_zone").orderBy("load_day")
    now = activity.agg(F.max("last_load")).scalar()
    return activity.select(
        "bidding_zone",
        F.col("last_load").alias("last_loaded_at"),
        add_hours("last_load", STALE_AFTER_HOURS).alias("stale_from"),
        F.lead("first_load").over(zone_window).alias("resumed_at"),
    ).filter(F.coalesce("resumed_at", now) > F.col("stale_from"))


def stream_stale_zone_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Alert when a zone's loads stop for over two days. Late-arriving rows can retract an alert."""
    loads = stream_table(
        spark, data_dir, "generation_raw", pace.files_per_batch
    ).select(
        "bidding_zone",
        utc_day("ingested_at").alias("load_day"),
        F.col("ingested_at").alias("first_load"),
        F.col("ingested_at").alias("last_load"),
    )
    store = Store(spark, out_dir)
    activity_table = store.table(
        "live",
        "zone_activity",
        schema=loads.schema,
        day=F.col("load_day"),
        grain="year",
    )
    alerts_table = store.table("live", "stale_zone_alerts", schema=ALERT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_batch(activity_table, ACTIVITY_KEY, combine_activity, batch_df, batch_id)
        alerts_table.overwrite(find_stale_periods(activity_table.read()))

    return run_batches(loads, alerts_table, process_batch, pace)
