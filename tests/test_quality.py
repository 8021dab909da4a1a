"""Tests for data quality checks and alerts on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from gridledger.models.views import Views
from gridledger.quality.incidents import (
    CHECKED_RECEIPT_SCHEMA,
    FEEDS,
    examine_feed,
    failure_alerts,
)
from gridledger.quality.repairs import backfill_plan
from gridledger.sinks.store import Store
from tests.compare import to_records
from tests.tables import DAY, HOUR, utc_timestamp, append_input_file, write_tables

LOADED_AT = utc_timestamp("2024-06-01")


def test_alert_is_raised_only_once(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path)
    run = (LOADED_AT, None, None)

    def append_and_get_alerts(responses, checked_at):
        append_input_file(data_dir, "price_feed", responses)
        alerts_df = failure_alerts(spark, data_dir, out_dir, checked_at).filter(
            "source = 'price_feed'"
        )
        return sorted(
            (a["problem"], a["severity"], a["raised_at"]) for a in to_records(alerts_df)
        )

    first_check = LOADED_AT + HOUR
    second_check = LOADED_AT + 2 * HOUR
    run_with_empty_zone = [
        (1, *run, "A", LOADED_AT, [(LOADED_AT, 1.0)]),
        (2, *run, "B", LOADED_AT, []),
    ]
    assert append_and_get_alerts(run_with_empty_zone, first_check) == [
        ("silent_zone", "warn", first_check)
    ]
    empty_run = [(3, first_check, None, None, "A", first_check, None)]
    assert append_and_get_alerts(empty_run, second_check) == [
        ("empty_run", "error", second_check),
        ("silent_zone", "warn", first_check),
    ]


def test_backfill_is_planned_per_contiguous_range_of_incomplete_days(spark, tmp_path):
    first_midnight = utc_timestamp("2024-03-28T23:00")
    # Six local days; day 3 has 23 hours because of DST. Days 2, 3 and 5 have gaps.
    timestamps = {first_midnight + n * HOUR for n in range(6 * 24 - 1)}
    timestamps -= {first_midnight + n * DAY + 5 * HOUR for n in (1, 2, 4)}
    data_dir = write_tables(
        tmp_path, prices_raw=[(t, 1.0, "A", LOADED_AT) for t in timestamps]
    )
    assert sorted(backfill_plan(spark, data_dir).collect()) == [
        ("prices", "A", date(2024, 3, 30), date(2024, 4, 1), 2),
        ("prices", "A", date(2024, 4, 2), date(2024, 4, 3), 1),
    ]


def test_misspelled_production_type_does_not_trigger_backfill(spark, tmp_path):
    misspelled_types = {
        0: "wind ",
        1: "wind ",
        2: "wind ",
        1_400: "wind ",
        700: "Wind - Net Output",
    }
    rows = [
        (LOADED_AT + n * HOUR, misspelled_types.get(n, "Wind"), 1.0, "A", LOADED_AT)
        for n in range(1_440)
    ]
    assert backfill_plan(spark, write_tables(tmp_path, generation_raw=rows)).isEmpty()


def test_checked_responses_are_not_reprocessed(spark, odd_dir, out_dir):
    failure_alerts(spark, odd_dir, out_dir)
    journal = (
        Store(spark, out_dir).table("audit", "alerts").journal(CHECKED_RECEIPT_SCHEMA)
    )
    assert not any(examine_feed(Views(spark, odd_dir), feed, journal) for feed in FEEDS)


def test_run_split_across_batches_is_checked_as_one_run(spark, tmp_path, out_dir):
    data_dir = write_tables(tmp_path)
    run = (LOADED_AT, None, None)
    for response in [
        (1, *run, "A", LOADED_AT, [(LOADED_AT, 1.0)]),
        (2, *run, "B", LOADED_AT, []),
    ]:
        append_input_file(data_dir, "price_feed", [response])
        alerts_df = failure_alerts(spark, data_dir, out_dir, LOADED_AT).filter(
            "source = 'price_feed'"
        )
    assert [alert.problem for alert in alerts_df.collect()] == ["silent_zone"]
