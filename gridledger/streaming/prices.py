"""Tables maintained incrementally from the stream of prices and their corrections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.times import local_day, utc_day
from gridledger.sinks.store import Store
from gridledger.sources.schemas import PRICE_KEY
from gridledger.sources.tables import stream_table
from gridledger.streaming.runner import TriggerConfig, merge_batch, run_batches

DAY_KEY = ("bidding_zone", "local_day")


def combine_deliveries(deliveries: DataFrame) -> DataFrame:
    """Reduce to one row per zone and timestamp. The aggregation is associative and commutative."""
    latest = F.max(F.struct("ingested_at", "price_eur_mwh"))
    return deliveries.groupBy(*PRICE_KEY).agg(
        latest["price_eur_mwh"].alias("price_eur_mwh"),
        latest["ingested_at"].alias("ingested_at"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.sum("delivery_count").alias("delivery_count"),
    )


def stream_price_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the current price per zone and timestamp. Out-of-order rows never overwrite newer ones."""
    deliveries = stream_table(
        spark, data_dir, "prices_raw", pace.files_per_batch
    ).select(
        "bidding_zone",
        "datetime",
        "price_eur_mwh",
        "ingested_at",
        F.col("ingested_at").alias("first_ingested_at"),
        F.lit(1).cast("long").alias("delivery_count"),
    )
    table = Store(spark, out_dir).table(
        "live",
        "current_prices",
        schema=deliveries.schema,
        day=utc_day("datetime"),
        grain="day",
    )
    upsert_batch = partial(merge_batch, table, PRICE_KEY, combine_deliveries)
    return run_batches(deliveries, table, upsert_batch, pace)


def combine_days(days: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per zone and local day."""
    non_null_count = F.col("row_count") - F.col("null_count")
    return days.groupBy(*DAY_KEY).agg(
        *(
            F.sum(name).alias(name)
            for name in ("row_count", "null_count", "negative_count")
        ),
        F.min("min_price_eur").alias("min_price_eur"),
        F.try_divide(
            F.sum(F.col("avg_price_eur") * non_null_count), F.sum(non_null_count)
        ).alias("avg_price_eur"),
        F.max("max_price_eur").alias("max_price_eur"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )


def stream_daily_price_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain daily price statistics per zone, no matter how late a price arrives."""
    price = F.col("price_eur_mwh")
    partial_stats = stream_table(
        spark, data_dir, "prices_raw", pace.files_per_batch
    ).select(
        "bidding_zone",
        local_day("datetime").alias("local_day"),
        F.lit(1).cast("long").alias("row_count"),
        price.isNull().cast("long").alias("null_count"),
        F.zeroifnull((price < 0).cast("long")).alias("negative_count"),
        price.alias("min_price_eur"),
        price.alias("avg_price_eur"),
        price.alias("max_price_eur"),
        F.col("ingested_at").alias("last_ingested_at"),
    )
    table = Store(spark, out_dir).table(
        "live",
        "daily_price_stats",
        schema=partial_stats.schema,
        day=F.col("local_day"),
        grain="year",
    )
    return run_batches(
        partial_stats, table, partial(merge_batch, table, DAY_KEY, combine_days), pace
    )
