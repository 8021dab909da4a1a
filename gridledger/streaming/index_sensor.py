"""Load the production index whenever the metadata poll stream reports a new period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.times import utc_day
from gridledger.ingest.ipi import receipts, replace_periods
from gridledger.ingest.raw_tables import raw_table, starting_rows
from gridledger.ingest.sensor import outcome_table, record_polls, triggering_polls
from gridledger.operators.ordered import with_previous
from gridledger.sinks.store import Store
from gridledger.sinks.table import StoredTable
from gridledger.sources.tables import read_table, stream_table
from gridledger.streaming.runner import TriggerConfig, run_batches


def match_polls_to_releases(polls: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the `published_at` of the latest release as of each poll."""
    releases = feed.select(F.col("published_at").alias("at"), "published_at").distinct()
    timeline = releases.withColumn("is_poll", F.lit(False)).union(
        polls.select("polled_at", F.lit(None), F.lit(True))
    )
    forward_filled = with_previous(
        timeline,
        "newest",
        "published_at",
        order=["at", "is_poll"],
        time_slice=utc_day("at"),
    )
    return forward_filled.filter("is_poll").select(
        F.col("newest").alias("published_at")
    )


def load_triggered_releases(
    table: StoredTable, outcomes: StoredTable, data_dir: str
) -> None:
    """Sync the table with the releases selected by the triggering polls (one per period).

    All stored triggers are processed, which recovers from a failure between trigger and load. A
    late poll or release can retract an earlier selection. To restore the rows that the retracted
    release overwrote, the table is rebuilt from its seed rows and all other releases in one commit.
    """
    feed = read_table(table.spark, data_dir, "ipi_feed")
    release_id = F.unix_micros("published_at")
    matched_releases = match_polls_to_releases(triggering_polls(outcomes), feed)
    (selected_ids,) = matched_releases.agg(
        F.sort_array(F.collect_set(release_id))
    ).first()
    ids_to_load = set(selected_ids)
    if retracted_ids := set(table.notes.get("picked", [])) - ids_to_load:
        (loaded_ids,) = receipts(table).agg(F.collect_set(release_id)).first()
        ids_to_load |= set(loaded_ids) - retracted_ids
        table.start_over(starting_rows(table.spark, data_dir, "ipi_raw"))
    replace_periods(
        table, feed.filter(release_id.isin(sorted(ids_to_load))), picked=selected_ids
    )


def ipi_sensor_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Monitor the metadata polls and load the latest release whenever a new period appears."""
    store = Store(spark, out_dir)
    outcomes = outcome_table(store)
    table = raw_table(store, data_dir, "ipi_raw")
    if outcomes.version:
        # Responses may have arrived since the last run, even if there are no new polls.
        load_triggered_releases(table, outcomes, data_dir)

    def process_batch(polls: DataFrame, _batch_id: int) -> None:
        record_polls(outcomes, polls)
        load_triggered_releases(table, outcomes, data_dir)

    metadata = stream_table(spark, data_dir, "ipi_metadata", pace.files_per_batch)
    return run_batches(metadata, table, process_batch, pace)
