"""Collect pipeline and data quality incidents into a single alerts table for on-call engineers."""

from datetime import datetime, timezone
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.documents import parse_document
from gridledger.functions.times import local_day
from gridledger.ingest.market import GENERATION, PRICES, RECEIPT, receipts_for, run_log
from gridledger.ingest.raw_tables import unloaded
from gridledger.models.views import Views
from gridledger.quality.gates import check_sector_codes, check_sources
from gridledger.session import run_concurrently
from gridledger.sinks.scratch import materialize
from gridledger.sinks.store import Store
from gridledger.sources.fx_feed import rate_records, record_status
from gridledger.sources.ipi_feed import latest_period
from gridledger.sources.schemas import DATE, INSTANT, INTEGER, TEXT, make_schema

ALERT_KEY = ["source", "problem", "severity", "local_day"]
ALERT_SCHEMA = make_schema(
    source=TEXT,
    problem=TEXT,
    severity=TEXT,
    local_day=DATE,
    affected=INTEGER,
    raised_at=INSTANT,
)

# The journal has one row per checked response. Market responses also include a receipt.
CHECKED_RECEIPT_SCHEMA = f"feed string, {RECEIPT}"
MARKET_FEEDS = {dataset.feed: dataset for dataset in (GENERATION, PRICES)}
FEEDS = (*MARKET_FEEDS, "fx_feed", "ipi_feed", "ipi_metadata")


def _build_incidents(
    df: DataFrame,
    source: Column | str,
    problem: Column | str,
    at: Column | datetime,
    severity: Column | str = "warn",
    affected: Column | int = 1,
) -> DataFrame:
    """Map each row to an incident record. Non-Column arguments are treated as literals."""
    columns = map(F.lit, (source, problem, severity, local_day(F.lit(at)), affected))
    return df.select(*columns).toDF(*ALERT_KEY, "affected")


def _detect_run_incidents(feed: str, run_receipts: DataFrame) -> DataFrame:
    has_failed = F.col("status") == "failed"
    return _build_incidents(
        run_log(run_receipts).filter(F.col("zones_empty") > 0),
        source=feed,
        problem=F.when(has_failed, "empty_run").otherwise("silent_zone"),
        at=F.col("run_at"),
        severity=F.when(has_failed, "error").otherwise("warn"),
        affected=F.col("zones_empty"),
    )


def _detect_response_body_incidents(feed: str, responses: DataFrame) -> DataFrame:
    if feed == "fx_feed":
        flagged = rate_records(responses).withColumn(
            "problem", F.nullif(record_status(), F.lit("ok"))
        )
    elif feed == "ipi_feed":
        flagged = responses.withColumn(
            "problem", F.when(parse_document("body").isNull(), "unreadable")
        )
    else:
        flagged = responses.withColumn(
            "problem", F.when(latest_period("body").isNull(), "no_period")
        )
    return _build_incidents(
        flagged.dropna(subset="problem"), feed, F.col("problem"), F.col("fetched_at")
    )


def examine_feed(
    views: Views, feed: str, journal: DataFrame
) -> tuple[DataFrame, DataFrame] | None:
    """Return incidents and journal rows for a feed's new responses, or None if nothing is new.

    Detects empty runs, empty zones and invalid response bodies. A run that arrives in several
    batches is evaluated using the receipts from earlier batches, so no body is decoded twice.
    """
    checked_responses = journal.filter(F.col("feed") == feed).drop("feed")
    column_mapping = {"poll_id": "response_id", "polled_at": "fetched_at"}
    new_responses = unloaded(
        views.table(feed).withColumnsRenamed(column_mapping), checked_responses
    )
    if new_responses is None:
        return None
    if feed in MARKET_FEEDS:
        journal_entries = materialize(receipts_for(MARKET_FEEDS[feed], new_responses))
        prior_receipts = checked_responses.join(
            journal_entries.select("run_at").distinct(), "run_at", "left_semi"
        )
        incidents = _detect_run_incidents(
            feed, journal_entries.unionByName(prior_receipts)
        )
    else:
        journal_entries = new_responses.select("response_id")
        incidents = _detect_response_body_incidents(feed, new_responses)
    return incidents, journal_entries.withColumn("feed", F.lit(feed))


def detect_table_incidents(views: Views, checked_at: datetime) -> list[DataFrame]:
    """Return incidents for raw tables that are stale at `checked_at` and for failed data tests."""
    status = F.col("status")
    stale_sources = check_sources(views, checked_at).filter(status != "pass")
    failed_tests = check_sector_codes(views.staged_index(), views.sectors()).filter(
        status != "pass"
    )
    return [
        _build_incidents(
            stale_sources, F.col("source_name"), "stale", checked_at, severity=status
        ),
        _build_incidents(
            failed_tests,
            "ipi_raw",
            F.col("test_name"),
            checked_at,
            "error",
            F.col("failures"),
        ),
    ]


def failure_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    checked_at: datetime | None = None,
    raw_dir: str | None = None,
) -> DataFrame:
    """Raise at most one alert per source, failure type and day.

    The alerts table is append-only, so a notifier can forward alerts with a `raised_at` after its
    last poll. `affected` counts the zones, records or rows affected when the alert was raised.
    Raw tables are read from `raw_dir` if stored separately from the feeds, and are checked as of
    `checked_at` (default: now). Only responses not checked by a previous run are read.
    """
    feed_views = Views(spark, data_dir)
    raw_views = Views(spark, raw_dir or data_dir)
    checked_at = checked_at or datetime.now(timezone.utc)
    alerts = Store(spark, out_dir).table("audit", "alerts", schema=ALERT_SCHEMA)
    journal = alerts.journal(CHECKED_RECEIPT_SCHEMA)
    feed_results = run_concurrently(
        spark, [partial(examine_feed, feed_views, feed, journal) for feed in FEEDS]
    )
    incidents = detect_table_incidents(raw_views, checked_at)
    journal_entries = journal.limit(0)
    for feed_incidents, feed_entries in filter(None, feed_results):
        incidents.append(feed_incidents)
        journal_entries = journal_entries.unionByName(
            feed_entries, allowMissingColumns=True
        )
    alerts.append(
        reduce(DataFrame.union, incidents)
        .groupBy(*ALERT_KEY)
        .agg(F.sum("affected").alias("affected"))
        .join(alerts.read(), ALERT_KEY, "left_anti")
        .withColumn("raised_at", F.lit(checked_at)),
        journal=journal_entries,
    )
    return alerts.read()
