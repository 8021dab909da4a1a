"""Tests that loads match a sequential replay, even when interrupted or run incrementally."""

import json
import logging
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridledger.ingest import lookups, sensor
from gridledger.jobs import JOBS
from gridledger.quality.idempotency import reload_idempotency_check
from gridledger.sources.schemas import LOOKUP_SCHEMAS
from tests.compare import assert_same_table, run_sql_statement
from tests.odd_data import make_edge_case_tables
from tests.replay import run_order
from tests.tables import utc_timestamp, append_input_file

EDGE_CASE_TABLES = make_edge_case_tables()


def load_order(response):
    if "run_at" in response:
        return run_order(response)
    return response["fetched_at"], response["response_id"]


@pytest.mark.parametrize(
    ("job", "warnings"),
    [
        ("ipi_new_period_sensor", ["polls showed no period"]),
    ],
)
def test_invalid_responses_log_warnings(spark, odd_dir, caplog, job, warnings):
    JOBS[job](spark, odd_dir)
    assert all(warning in caplog.text for warning in warnings)


def test_sensor_resumes_from_cursor(spark, tmp_path, odd_dir, out_dir):
    polls = sorted(
        EDGE_CASE_TABLES["ipi_metadata"],
        key=lambda poll: (poll["polled_at"], poll["poll_id"]),
    )
    for batch in (polls[:40], polls[35:90], polls[90:]):
        append_input_file(tmp_path, "ipi_metadata", batch)
        outcomes_df = sensor.ipi_new_period_sensor(spark, str(tmp_path), out_dir)
    assert_same_table(outcomes_df, run_sql_statement(odd_dir, "ipi_new_period_sensor"))


def test_sensor_handles_out_of_order_polls(spark, tmp_path, odd_dir, out_dir):
    for batch_index in range(3):
        append_input_file(
            tmp_path, "ipi_metadata", EDGE_CASE_TABLES["ipi_metadata"][batch_index::3]
        )
        outcomes_df = sensor.ipi_new_period_sensor(spark, str(tmp_path), out_dir)
    assert_same_table(outcomes_df, run_sql_statement(odd_dir, "ipi_new_period_sensor"))


def test_spreadsheet_csv_import_overwrites_stored_lookups(spark, tmp_path, out_dir):
    def write_csv(name, *lines):
        header = ",".join(LOOKUP_SCHEMAS[name].names)
        (tmp_path / f"{name}.csv").write_bytes(
            "\r\n".join([header, *lines]).encode("utf-8-sig")
        )

    write_csv("bidding_zones", 'N1, Norr ,Nordia,"two\nlines"')
    write_csv("nace_descriptions", "28 Machines", "28 Machines")
    write_csv("production_types", "Old,Old,False")
    lookups.import_lookup_files(spark, str(tmp_path), out_dir)
    write_csv("production_types", '007,"Wind, ""sea""",True', ",Lost,")

    assert sorted(
        lookups.import_lookup_files(spark, str(tmp_path), out_dir).collect()
    ) == [
        ("bidding_zones", "N1", " Norr ", "Nordia", "two\nlines", None),
        *[("nace_descriptions", "28 Machines", None, None, None, None)] * 2,
        ("production_types", "007", 'Wind, "sea"', None, None, True),
    ]


def test_lookup_with_swapped_columns_is_rejected(spark, tmp_path):
    csv_path = tmp_path / "types.csv"
    csv_path.write_text(
        "display_name,production_type,is_renewable\nWind,Land Wind,True\n"
    )
    with pytest.raises(Exception, match="header does not conform"):
        lookups.read_lookup_csv(spark, "production_types", str(csv_path)).collect()
