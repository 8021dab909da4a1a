"""Check that streaming results are independent of arrival order, batch boundaries and restarts."""

import json
import time
from collections import Counter

import pytest
from gridledger.models.current import current_readings
from gridledger.models.views import Views
from gridledger.sinks.store import Store
from gridledger.sources.schemas import READING_KEY
from gridledger.streaming.alerts import stream_stale_zone_alerts
from gridledger.streaming.generation import (
    stream_generation_dedupe,
    stream_reload_filter,
)
from gridledger.streaming.index_sensor import ipi_sensor_ingest
from gridledger.streaming.prices import stream_price_upsert
from gridledger.streaming.runner import TriggerConfig
from gridledger.streaming.valuation import stream_market_join
from tests.compare import assert_same_table, to_multiset, to_records, run_sql_statement
from tests.odd_data import make_edge_case_tables
from tests.stops import stopped_at
from tests.tables import DAY, utc_timestamp, append_input_file, write_tables

EDGE_CASE_TABLES = make_edge_case_tables()
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def write_split_inputs(folder, *streamed_tables):
    """Write the randomly ordered edge-case rows, splitting each streamed table into three files."""
    for name, rows in EDGE_CASE_TABLES.items():
        num_files = 3 if name in streamed_tables else 1
        for file_index in range(num_files):
            append_input_file(folder, name, rows[file_index::num_files])
    return str(folder)


def test_dedupe_emits_each_reading_once_and_never_updates_it(spark, tmp_path, out_dir):
    data_dir = write_split_inputs(tmp_path, "generation_raw")
    with stopped_at("unique_readings", 2, after_commit=True):
        stream_generation_dedupe(
            spark, data_dir, out_dir, TriggerConfig(files_per_batch=1, poll_seconds=1)
        )
    rows_before_restart = to_multiset(
        Store(spark, out_dir).read("live", "unique_readings")
    )
    output = to_records(
        stream_generation_dedupe(spark, data_dir, out_dir, ONE_FILE_PER_BATCH)
    )

    def get_keys(rows):
        return [tuple(row[name] for name in READING_KEY) for row in rows]

    raw_rows = EDGE_CASE_TABLES["generation_raw"]
    filled_rows = [
        row | {"actual_generation_mw": row["actual_generation_mw"] or 0.0}
        for row in raw_rows
    ]
    assert Counter(get_keys(output)) == Counter(set(get_keys(raw_rows)))
    assert rows_before_restart < to_multiset(output) <= to_multiset(filled_rows)


@pytest.mark.parametrize(
    ("files", "passed_on"),
    [
        ([[(0, 1.0), (1, 2.0), (2, 1.0)]], [(0, 1.0), (1, 2.0), (2, 1.0)]),
        (
            [[(0, 1.0)], [(1, None), (1, None)], [(90, 1.0)]],
            [(0, 1.0), (1, None), (90, 1.0)],
        ),
        ([[(0, 1.0), (0, None)], [(90, 1.0)], [(5, 2.0)]], [(0, 1.0)]),
        ([[(0, None)], [(0, None), (0, -1.0), (1, -1.0)]], [(0, None), (0, -1.0)]),
    ],
    ids=[
        "return in one file",
        "return after a null",
        "outdated by a copy",
        "rival of one load",
    ],
)
def test_reload_filter_emits_only_changes(spark, tmp_path, out_dir, files, passed_on):
    start = utc_timestamp("2024-05-01")
    for loads in files:
        rows = [(start, "Wind", mw, "A", start + day * DAY) for day, mw in loads]
        append_input_file(tmp_path, "generation_raw", rows)
        output = to_records(stream_reload_filter(spark, str(tmp_path), out_dir))
    actual = [
        ((row["ingested_at"] - start).days, row["actual_generation_mw"])
        for row in output
    ]
    assert Counter(actual) == Counter(passed_on)


def test_latest_emitted_row_has_current_value(spark, tmp_path, out_dir):
    data_dir = write_split_inputs(tmp_path, "generation_raw")
    with stopped_at("latest_loads", 2):
        stream_reload_filter(spark, data_dir, out_dir, ONE_FILE_PER_BATCH)
    result_df = stream_reload_filter(spark, data_dir, out_dir, ONE_FILE_PER_BATCH)
    assert set(to_multiset(result_df).values()) == {1}
    assert_same_table(
        current_readings(result_df).drop("ingested_at"),
        Views(spark, data_dir).current_readings().drop("ingested_at"),
    )


def test_price_upsert_rewrites_only_affected_day_partition(spark, tmp_path, out_dir):
    start = utc_timestamp("2024-05-01")
    append_input_file(
        tmp_path, "prices_raw", [(start + n * DAY, 1.0, "A", start) for n in range(3)]
    )
    files_before = set(stream_price_upsert(spark, str(tmp_path), out_dir).inputFiles())
    append_input_file(tmp_path, "prices_raw", [(start + DAY, 2.0, "B", start)])
    result_df = stream_price_upsert(spark, str(tmp_path), out_dir)
    assert result_df.count() == 4
    assert all(
        "part=20240502" in file for file in files_before ^ set(result_df.inputFiles())
    )


def test_market_join_skips_version_pairs_loaded_far_apart(spark, tmp_path):
    # Comparing every reading version with every price version would take ten minutes.
    timestamp = utc_timestamp("2024-05-01")
    versions = range(200_000)
    data_dir = write_tables(
        tmp_path,
        generation_raw=[
            (timestamp, "Wind", float(n), "A", timestamp) for n in versions
        ],
        prices_raw=[
            (timestamp, float(n), "A", timestamp + (9 if n else 2) * DAY)
            for n in versions
        ],
    )
    started_at = time.monotonic()
    assert stream_market_join(spark, data_dir).count() == len(versions)
    assert time.monotonic() - started_at < 120


def test_late_loads_split_then_retract_alert(spark, tmp_path, out_dir):
    start = utc_timestamp("2024-05-01")

    def ingest_and_get_gaps(*days):
        append_input_file(
            tmp_path,
            "generation_raw",
            [(start, "Wind", 1.0, "A", start + n * DAY) for n in days],
        )
        alerts = to_records(stream_stale_zone_alerts(spark, str(tmp_path), out_dir))
        boundary_cols = ("last_loaded_at", "resumed_at")
        return sorted(
            tuple((alert[col] - start).days for col in boundary_cols)
            for alert in alerts
        )

    assert ingest_and_get_gaps(0, 8) == [(0, 8)]
    assert ingest_and_get_gaps(4) == [(0, 4), (4, 8)]
    assert ingest_and_get_gaps(2, 6) == []


@pytest.mark.parametrize("table", ["ipi_polls", "ipi_raw"])
def test_index_sensor_loads_exactly_once_across_restart(
    spark, tmp_path, out_dir, table
):
    polls = sorted(
        EDGE_CASE_TABLES["ipi_metadata"],
        key=lambda poll: (poll["polled_at"], poll["poll_id"]),
    )
    data_dir = write_tables(
        tmp_path, **{**EDGE_CASE_TABLES, "ipi_metadata": polls[:60]}
    )
    with stopped_at(table, 1, after_commit=True):
        ipi_sensor_ingest(spark, data_dir, out_dir)
    append_input_file(data_dir, "ipi_metadata", polls[55:])
    result_df = ipi_sensor_ingest(spark, data_dir, out_dir, ONE_FILE_PER_BATCH)
    assert_same_table(result_df, run_sql_statement(data_dir, "ipi_sensor_ingest"))


def test_index_sensor_handles_out_of_order_polls(spark, tmp_path):
    data_dir = write_split_inputs(tmp_path, "ipi_metadata")
    result_df = ipi_sensor_ingest(spark, data_dir, None, ONE_FILE_PER_BATCH)
    assert_same_table(result_df, run_sql_statement(data_dir, "ipi_sensor_ingest"))


def test_late_arriving_poll_retracts_release_loaded_by_newer_poll(
    spark, tmp_path, out_dir
):
    start = utc_timestamp("2024-05-01")

    def make_release(day, value, *periods):
        data = [{"key": ["28", period], "values": [value]} for period in periods]
        return day, start + day * DAY, start + day * DAY, json.dumps({"data": data})

    def ingest_poll_and_get_values(day):
        body = json.dumps({"variables": [{"code": "Tid", "values": ["2024M03"]}]})
        append_input_file(data_dir, "ipi_metadata", [(day, start + day * DAY, body)])
        result_df = ipi_sensor_ingest(spark, data_dir, out_dir)
        return sorted(result_df.select("period", "calendar_adj").collect())

    data_dir = write_tables(
        tmp_path,
        ipi_raw=[{"period": "2024M02", "calendar_adj": 50.0, "ingested_at": start}],
        ipi_feed=[
            make_release(1, "100", "2024M03"),
            make_release(3, "200", "2024M02", "2024M03"),
        ],
    )
    assert ingest_poll_and_get_values(4) == [("2024M02", 200.0), ("2024M03", 200.0)]
    assert ingest_poll_and_get_values(2) == [("2024M02", 50.0), ("2024M03", 100.0)]
    outcomes_df = (
        Store(spark, out_dir).read("audit", "ipi_polls").select("poll_id", "outcome")
    )
    assert sorted(outcomes_df.collect()) == [(2, "run"), (4, "unchanged")]
