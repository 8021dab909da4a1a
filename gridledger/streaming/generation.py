"""Streaming jobs for generation responses and readings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.numeric import zero_if_null
from gridledger.functions.times import is_on_utc_days, utc_day
from gridledger.ingest.market import GENERATION, replace_windows
from gridledger.ingest.raw_tables import raw_table
from gridledger.models.current import current_readings
from gridledger.operators.changes import detect_value_changes
from gridledger.operators.instants import anti_join_on_timestamp
from gridledger.operators.slices import SLICE_COLUMN, SlicePartitioner, append_slice_key
from gridledger.sinks.store import Store
from gridledger.sinks.table import StoredTable
from gridledger.sources.schemas import READING_KEY, SERIES_KEY
from gridledger.sources.tables import stream_table
from gridledger.streaming.runner import TriggerConfig, run_batches


def stream_generation_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest generation responses as they arrive, keeping the latest run per zone and hour."""
    table = raw_table(Store(spark, out_dir), data_dir, GENERATION.table)

    def process_batch(responses: DataFrame, _batch_id: int) -> None:
        replace_windows(GENERATION, table, responses, answered_zones_only=True)

    feed = stream_table(spark, data_dir, GENERATION.feed, pace.files_per_batch)
    return run_batches(feed, table, process_batch, pace)


def _fill_null_generation(readings: DataFrame) -> DataFrame:
    return readings.withColumn(
        "actual_generation_mw", zero_if_null("actual_generation_mw")
    )


def _read_matching_days(table: StoredTable, readings: DataFrame) -> DataFrame:
    days = table.days_of(readings) if table.version else set()
    return table.read(days).filter(is_on_utc_days("datetime", days))


def append_unseen(table: StoredTable, readings: DataFrame, batch: int) -> None:
    """Deduplicate the batch by key and append the rows whose keys are not yet in the table."""
    if table.has_batch(batch):
        return
    existing = _read_matching_days(table, readings)
    partitioner = SlicePartitioner(readings)
    deduplicated = current_readings(partitioner.deal(readings))
    new_readings = anti_join_on_timestamp(
        deduplicated, existing, SERIES_KEY, "datetime", partitioner
    )
    table.append(table.gather(_fill_null_generation(new_readings)), batch=batch)


def stream_generation_dedupe(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Emit each reading exactly once, no matter how late its duplicates arrive."""
    readings = stream_table(spark, data_dir, "generation_raw", pace.files_per_batch)
    table = Store(spark, out_dir).table(
        "live", "unique_readings", schema=readings.schema, day=utc_day("datetime")
    )
    return run_batches(readings, table, partial(append_unseen, table), pace)


def pass_on_changes(
    news: StoredTable, latest: StoredTable, rows: DataFrame, batch: int
) -> None:
    """Append value changes to `news`, and only then record each key's latest version in `latest`.

    Reloads with unchanged values are recorded too, because any later load supersedes a
    late-arriving row, whether or not that load was emitted.
    """
    if latest.has_batch(batch):
        return
    value_col = "actual_generation_mw"
    key_cols = list(READING_KEY)
    version = F.struct("ingested_at", value_col)
    stored_version = F.col("known")
    existing = _read_matching_days(latest, rows)
    rows, existing = map(
        SlicePartitioner(rows.unionByName(existing)).deal, (rows, existing)
    )
    latest_versions = existing.groupBy(*append_slice_key(rows, key_cols)).agg(
        F.max(version).alias("known")
    )
    newer = rows.join(latest_versions, append_slice_key(rows, key_cols), "left")
    newer = newer.filter(stored_version.isNull() | (version > stored_version))
    if not news.has_batch(batch):
        baseline = (
            newer.filter(stored_version.isNotNull())
            .select(*append_slice_key(rows, key_cols), "known.*")
            .distinct()
        )
        changes = detect_value_changes(
            newer.drop("known").unionByName(baseline),
            key_cols,
            "ingested_at",
            value_col,
        )
        new_changes = changes.select(*baseline.columns)
        if latest.version:
            new_changes = new_changes.subtract(baseline).drop(SLICE_COLUMN)
        news.append(news.gather(new_changes), batch=batch)
    latest.append(latest.gather(current_readings(newer.drop("known"))), batch=batch)


def stream_reload_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Emit new readings and corrections, dropping duplicates from overlapping reloads.

    A row is emitted if its value differs from the last one loaded for its key, including a
    correction back to an earlier value. Each key's latest output therefore has its current value.
    """
    readings = stream_table(spark, data_dir, "generation_raw", pace.files_per_batch)
    store = Store(spark, out_dir)
    changes_table, latest_table = (
        store.table("live", name, schema=readings.schema, day=utc_day("datetime"))
        for name in ("reading_news", "latest_loads")
    )
    return run_batches(
        readings,
        changes_table,
        partial(pass_on_changes, changes_table, latest_table),
        pace,
    )
