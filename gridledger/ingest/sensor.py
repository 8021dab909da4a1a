"""Sensor that detects newly published periods from the index service's metadata."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.times import utc_day
from gridledger.operators.ordered import with_previous
from gridledger.sinks.scratch import materialize
from gridledger.sinks.store import Store
from gridledger.sinks.table import StoredTable
from gridledger.sources.ipi_feed import latest_period
from gridledger.sources.schemas import INSTANT, INTEGER, TEXT, make_schema
from gridledger.sources.tables import read_table

log = logging.getLogger(__name__)

POLL_ORDER = ("polled_at", "poll_id")
OUTCOME_SCHEMA = make_schema(
    poll_id=INTEGER,
    polled_at=INSTANT,
    latest_period=TEXT,
    cursor_before=TEXT,
    outcome=TEXT,
)


def classify_polls(
    polls: DataFrame, cursor: str | None, triggered_periods: DataFrame
) -> DataFrame:
    """Assign each poll an outcome based on its `latest_period`.

    The first poll to report a period triggers a `run`. Later polls are `unchanged` while the cursor
    is on that period, and a `repeat` if it reappears after the cursor has moved. A poll without a
    period is an `error` and doesn't move the cursor.

    Args:
        cursor: the last period reported before these polls.
        triggered_periods: the `latest_period` values that triggered a run before these polls.
    """
    period = F.col("latest_period")
    sort_key = F.struct(*POLL_ORDER)
    first_polls = (
        polls.filter(period.isNotNull())
        .groupBy(period)
        .agg(F.min(sort_key)["poll_id"].alias("poll_id"))
        .join(triggered_periods, "latest_period", "left_anti")
        .select("poll_id", F.lit(True).alias("is_first"))
    )
    polls_with_previous = with_previous(
        polls,
        "shown",
        "latest_period",
        order=POLL_ORDER,
        time_slice=utc_day("polled_at"),
    )
    outcome = (
        F.when(period.isNull(), "error")
        .when(period == F.col("cursor_before"), "unchanged")
        .when(F.col("is_first"), "run")
        .otherwise("repeat")
    )
    return (
        polls_with_previous.join(first_polls, "poll_id", "left")
        .withColumn("cursor_before", F.coalesce("shown", F.lit(cursor)))
        .withColumn("outcome", outcome)
        .select(*OUTCOME_SCHEMA.names)
    )


def outcome_table(store: Store) -> StoredTable:
    """Return the audit table of all poll outcomes. The cursor is in the same commit's metadata."""
    return store.table("audit", "ipi_polls", schema=OUTCOME_SCHEMA)


def triggering_polls(outcomes: StoredTable) -> DataFrame:
    return outcomes.read().filter(F.col("outcome") == "run")


def record_polls(outcomes: StoredTable, metadata: DataFrame) -> None:
    """Classify and store new polls, resuming from the stored cursor.

    A late-arriving poll may replace a later one as a period's trigger, so all stored polls at or
    after its timestamp are reclassified with it.
    """
    stored_polls = outcomes.read()
    new_polls = metadata.join(stored_polls, "poll_id", "left_anti").dropDuplicates(
        ["poll_id"]
    )
    polls = materialize(
        new_polls.select(*POLL_ORDER, latest_period("body").alias("latest_period"))
    )
    has_period = F.col("latest_period").isNotNull()
    sort_key = F.struct(*POLL_ORDER)
    poll_count, failure_count, earliest_micros = polls.agg(
        F.count("*"), F.count_if(~has_period), F.unix_micros(F.min("polled_at"))
    ).first()
    if not poll_count:
        return

    is_unaffected = F.col("polled_at") < F.timestamp_micros(F.lit(earliest_micros))
    unaffected = stored_polls.filter(is_unaffected)
    affected = stored_polls.filter(~is_unaffected)
    first_affected = affected.orderBy(*POLL_ORDER).first() if outcomes.version else None
    cursor = (
        first_affected.cursor_before if first_affected else outcomes.notes.get("cursor")
    )
    polls = polls.union(affected.select(*polls.columns))
    triggered_periods = unaffected.filter(F.col("outcome") == "run").select(
        "latest_period"
    )
    classified = classify_polls(polls, cursor, triggered_periods)
    last_seen_period = F.max_by("latest_period", F.when(has_period, sort_key))
    (cursor,) = polls.agg(F.coalesce(last_seen_period, F.lit(cursor))).first()
    if first_affected:
        outcomes.overwrite(unaffected.union(classified), cursor=cursor)
    else:
        outcomes.append(classified, cursor=cursor)
    if failure_count:
        log.warning(
            "%d of %d metadata polls showed no period", failure_count, poll_count
        )


def ipi_new_period_sensor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check each metadata poll for a newly published index period that should trigger a load."""
    outcomes = outcome_table(Store(spark, out_dir))
    record_polls(outcomes, read_table(spark, data_dir, "ipi_metadata"))
    return outcomes.read()
