"""Change history of the generation data: corrected readings and schema drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.text import header_name
from gridledger.functions.times import utc_day
from gridledger.operators.changes import detect_value_changes
from gridledger.operators.joins import join_large
from gridledger.operators.ordered import with_previous
from gridledger.sinks.scratch import materialize
from gridledger.sources.schemas import READING_KEY
from gridledger.sources.tables import read_table


def generation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each reading, so that past reports can be reproduced."""
    raw = read_table(spark, data_dir, "generation_raw")
    return detect_value_changes(
        raw, READING_KEY, "ingested_at", "actual_generation_mw"
    ).select(
        *READING_KEY,
        F.col("change_no").alias("version_no"),
        "actual_generation_mw",
        F.col("ingested_at").alias("valid_from"),
        F.col("next_change").alias("valid_to"),
        F.col("next_change").isNull().alias("is_current"),
    )


def feed_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fuel columns added to or dropped from a zone's feed between consecutive runs."""
    column_name = F.explode(F.array_compact(F.transform("headers", header_name)))
    feed_columns = materialize(
        read_table(spark, data_dir, "generation_feed")
        .select("bidding_zone", "run_at", column_name.alias("production_type"))
        .distinct()
    )
    runs = feed_columns.select("bidding_zone", "run_at").distinct()
    run_pairs = with_previous(
        runs,
        "previous_run_at",
        "run_at",
        keys=["bidding_zone"],
        order=["run_at"],
        time_slice=utc_day("run_at"),
    ).dropna()

    # Join each pair to the columns of both its runs. A column present in only one has drifted.
    pair_key = run_pairs.columns
    exploded_pairs = run_pairs.withColumn(
        "seen_at", F.explode(F.array("run_at", "previous_run_at"))
    )
    drift = F.when(F.col("seen_at") == F.col("run_at"), "added").otherwise("dropped")
    observed_columns = feed_columns.withColumnRenamed("run_at", "seen_at")
    return (
        join_large(observed_columns, exploded_pairs, ["bidding_zone", "seen_at"])
        .groupBy(*pair_key, "production_type")
        .agg(F.count("*").alias("sightings"), F.max("seen_at").alias("seen_at"))
        .filter(F.col("sightings") == 1)
        .select(*pair_key, "production_type", drift.alias("drift"))
    )
