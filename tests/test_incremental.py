"""Tests that incremental facts and marts match a full rebuild and leave unaffected data unchanged."""

from datetime import date

import pytest
from gridledger.plans.incremental import cost_mart_incremental, fct_prices_incremental
from gridledger.sinks.store import Store
from gridledger.sources.tables import InvalidInputError
from tests.settings import LOAD_CUTOFFS
from tests.stops import stopped_at
from tests.tables import utc_timestamp, write_tables


def test_late_arriving_rate_replaces_fallback(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path,
        prices_raw=[
            (utc_timestamp("2023-06-01"), 1.0, "A", utc_timestamp("2023-06-02"))
        ],
        fx_rates_raw=[
            (date(2023, 6, 1), "EUR", "SEK", 12.0, utc_timestamp("2024-01-01"))
        ],
    )
    columns = ["price_sek_mwh", "last_batch"]
    with stopped_at("fct_prices_incremental", 2):
        fct_prices_incremental(spark, data_dir, out_dir, LOAD_CUTOFFS)
    stored_df = Store(spark, out_dir).read("intermediate", "fct_prices_incremental")
    assert stored_df.select(columns).collect() == [(10.8, 1)]
    restated_df = fct_prices_incremental(spark, data_dir, out_dir, LOAD_CUTOFFS)
    assert restated_df.select(columns).collect() == [(12.0, 2)]


def test_incremental_fact_fails_when_processed_file_is_missing(
    spark, odd_dir, small_dir, out_dir
):
    fct_prices_incremental(spark, odd_dir, out_dir)
    with pytest.raises(InvalidInputError, match="is gone"):
        fct_prices_incremental(spark, small_dir, out_dir)
