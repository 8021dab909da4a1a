"""Tests for the models on small inputs with hand-computed expected results."""

from datetime import date

import pytest
from gridledger.plans import single_models
from gridledger.sinks.store import Store
from gridledger.sources.tables import InvalidInputError
from tests.tables import HOUR, utc_timestamp, write_tables

LOADED_AT = utc_timestamp("2024-06-01")


def test_cost_mart_requires_more_than_100_nonzero_rows(spark, tmp_path):
    prices_by_zone = {
        "enough": [*range(1, 102)],
        "too few": [*range(1, 101), 0, None],
        "mean of zero": [-5, 5] * 51,
    }
    prices = [
        (utc_timestamp("2024-05-01") + n * HOUR / 8, price, zone, LOADED_AT)
        for zone in prices_by_zone
        for n, price in enumerate(prices_by_zone[zone])
    ]
    data_dir = write_tables(
        tmp_path,
        prices_raw=prices,
        generation_raw=[
            (timestamp, "Wind", 1.0, zone, LOADED_AT)
            for timestamp, _, zone, _ in prices
        ],
        fx_rates_raw=[(date(2024, 5, 1), "EUR", "SEK", 10.0, LOADED_AT)],
    )
    assert single_models.mart_energy_cost_simulation(spark, data_dir).collect() == [
        (date(2024, 5, 1), "enough", 510_000.0, 310_000.0, 39.2),
        (date(2024, 5, 1), "mean of zero", 0.0, -50_000.0, None),
    ]


def test_rate_join_fans_out_on_duplicates_and_does_not_forward_fill(spark, tmp_path):
    friday = date(2024, 5, 3)
    data_dir = write_tables(
        tmp_path,
        prices_raw=[
            (utc_timestamp("2024-05-03T23:00"), 2.0, "A", LOADED_AT),
            (utc_timestamp("2024-05-04T00:00"), 1.0, "A", LOADED_AT),
        ],
        fx_rates_raw=[
            (friday, "EUR", "SEK", 11.0, LOADED_AT),
            (friday, "EUR", "SEK", 12.0, LOADED_AT),
            (date(2024, 5, 4), "EUR", "QQQ", 99.0, LOADED_AT),
        ],
    )
    fact_df = single_models.fct_prices(spark, data_dir).select(
        "price_sek_mwh", "eur_sek_rates"
    )
    assert sorted(fact_df.collect()) == [(10.8, None), (22.0, 11.0), (24.0, 12.0)]


def test_invalid_periods_are_quarantined_or_rejected_in_strict_mode(
    spark, tmp_path, empty_dir, out_dir
):
    rows = [
        {"period": period, "ingested_at": LOADED_AT}
        for period in ("2024M03", "2024M13", None)
    ]
    data_dir = write_tables(tmp_path, ipi_raw=rows)
    fact_df = single_models.fct_ipi(spark, data_dir, out_dir)
    assert [row.period_ipi for row in fact_df.collect()] == [date(2024, 3, 1)]
    quarantined_df = Store(spark, out_dir).read("quarantine", "ipi_invalid_periods")
    assert {row.period for row in quarantined_df.collect()} == {"2024M13", None}

    with pytest.raises(InvalidInputError, match="invalid periods"):
        single_models.fct_ipi(spark, data_dir, strict=True)
    assert single_models.fct_ipi(spark, empty_dir, strict=True).isEmpty()
