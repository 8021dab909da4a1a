"""Profile row counts, duplicates and join cardinality."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.times import utc_day, utc_month
from gridledger.models.facts import get_conversion_rates
from gridledger.models.views import Views
from gridledger.operators.instants import count_distinct_per_timestamp
from gridledger.operators.slices import append_slice_key, repartition_by_slice
from gridledger.sources.schemas import INDEX_KEY, PRICE_KEY, RATE_KEY, READING_KEY
from gridledger.sources.tables import read_table

KEYS_AND_MEASURES = {
    "generation_raw": (READING_KEY, "actual_generation_mw"),
    "prices_raw": (PRICE_KEY, "price_eur_mwh"),
    "fx_rates_raw": (RATE_KEY, "rate"),
    "ipi_raw": (INDEX_KEY, "calendar_adj"),
}

# HyperLogLog (HLL) sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_PRECISION = 14


def profile_table(
    df: DataFrame, key_cols: Sequence[str], measure_col: str
) -> DataFrame:
    """Return a one-row profile with exact row, distinct, duplicate, conflict and null counts."""
    df = repartition_by_slice(df) if set(PRICE_KEY) <= set(key_cols) else df
    distinct_rows = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    key_stats = distinct_rows.groupBy(*append_slice_key(df, key_cols)).agg(
        F.sum("copies").alias("rows"),
        F.count("*").alias("variants"),
        F.sum(F.when(F.col(measure_col).isNull(), F.col("copies")).otherwise(0)).alias(
            "nulls"
        ),
        (F.min(measure_col) < F.max(measure_col)).alias("numbers_differ"),
    )
    is_partly_null = (F.col("nulls") > 0) & (F.col("nulls") < F.col("rows"))
    return key_stats.agg(
        F.zeroifnull(F.sum("rows")).alias("row_count"),
        F.zeroifnull(F.sum("variants")).alias("distinct_rows"),
        F.count("*").alias("distinct_keys"),
        F.count_if(F.col("rows") > 1).alias("repeated_keys"),
        F.count_if(F.col("numbers_differ") | is_partly_null).alias("conflicting_keys"),
        F.zeroifnull(F.sum("nulls")).alias("null_measures"),
    )


def raw_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw table's rows, duplicate keys, conflicting values and null measures."""
    profiles = (
        profile_table(
            read_table(spark, data_dir, table_name), key_cols, measure_col
        ).select(F.lit(table_name).alias("source_name"), "*")
        for table_name, (key_cols, measure_col) in KEYS_AND_MEASURES.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct readings and series per month and overall, shuffling only HLL sketches."""
    keys_by_metric = {
        "distinct_readings": READING_KEY,
        "distinct_series": ("production_type", "bidding_zone"),
    }
    monthly_sketches = (
        read_table(spark, data_dir, "generation_raw")
        .groupBy(utc_month("datetime").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(F.xxhash64(*key_cols), SKETCH_PRECISION).alias(metric)
                for metric, key_cols in keys_by_metric.items()
            ),
        )
    )
    overall_sketches = monthly_sketches.agg(
        F.lit(None).cast("date").alias("month"),
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        *(F.hll_union_agg(metric).alias(metric) for metric in keys_by_metric),
    )
    return monthly_sketches.unionByName(overall_sketches).select(
        F.when(F.col("month").isNull(), "all").otherwise("month").alias("scope"),
        "month",
        "row_count",
        *(F.hll_sketch_estimate(metric).alias(metric) for metric in keys_by_metric),
    )


def market_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by the market fact join and the fan-out caused by duplicate keys.

    Join cardinality is computed from per-timestamp counts, without materializing the joined rows.
    """
    views = Views(spark, data_dir)
    reading_counts = count_distinct_per_timestamp(
        views.table("generation_raw"), ["bidding_zone"], "datetime", "production_type"
    )
    prices = views.table("prices_raw").select(*PRICE_KEY, F.lit(1).alias("prices"))
    join_key_counts = (
        reading_counts.withColumnRenamed("count", "readings")
        .unionByName(prices, allowMissingColumns=True)
        .groupBy(*PRICE_KEY)
        .agg(
            *(F.zeroifnull(F.sum(side)).alias(side) for side in ("readings", "prices"))
        )
    )
    rates_per_day = (
        get_conversion_rates(views.staged_rates()).groupBy("rate_date").count()
    )

    n_readings = F.col("readings")
    n_prices = F.col("prices")
    n_unpriced = F.when(n_prices == 0, n_readings).otherwise(0)
    n_joined = n_readings * n_prices * F.coalesce("count", F.lit(1))
    return (
        join_key_counts.join(
            rates_per_day, utc_day("datetime") == F.col("rate_date"), "left"
        )
        .groupBy("bidding_zone", utc_month("datetime").alias("month"))
        .agg(
            F.sum(n_readings).alias("reading_count"),
            F.sum(n_unpriced).alias("unpriced_readings"),
            F.sum(n_prices).alias("price_rows"),
            F.sum(F.when(n_readings == 0, n_prices).otherwise(0)).alias(
                "unused_price_rows"
            ),
            F.sum(n_joined).alias("market_rows"),
            F.sum(n_joined - n_readings + n_unpriced).alias("surplus_rows"),
        )
    )
