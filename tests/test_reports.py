"""Check reports with no exact SQL equivalent against brute-force results or error bounds."""

from collections import defaultdict
from itertools import accumulate, product
from random import Random

import numpy as np
import pytest

from gridledger.models.views import Views
from gridledger.quality.volumes import approx_distinct_readings
from gridledger.reports import coupling, industry, peak_shifting, price_patterns
from tests.compare import assert_same_table, connect, to_records, run_sql_statement
from tests.tables import HOUR, utc_timestamp, write_tables

LOADED_AT = utc_timestamp("2025-01-01")


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_rank_near(value, values, quantile, tolerance):
    values = np.array(values)
    assert (values < value - 1e-9).sum() <= (quantile + tolerance) * len(values) + 1
    assert (values <= value + 1e-9).sum() >= (quantile - tolerance) * len(values) - 1


def test_duration_curve_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in to_records(run_sql_statement(data_dir, "current_prices")):
        for scope in (("zone", row["bidding_zone"]), ("market", None)):
            groups[(*scope, row["datetime"].year)].append(row["price_eur_mwh"])

    curves = defaultdict(dict)
    for row in price_patterns.approx_price_duration_curve(spark, data_dir).collect():
        assert row.price_count == len(groups[row[:3]])
        assert_rank_near(
            row.price_eur_mwh, groups[row[:3]], row.percentile_no / 100, 0.005
        )
        curves[row[:3]][row.percentile_no] = row.price_eur_mwh
    assert curves.keys() == groups.keys()
    for curve in curves.values():
        assert [curve[n] for n in (1, 5, 10, 30, 50, 70, 90, 95, 99)] == sorted(
            curve.values()
        )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_counts = connect(data_dir).sql("""
        SELECT date_trunc('month', datetime)::DATE AS month, count(*),
               count(DISTINCT (datetime, production_type, bidding_zone)),
               count(DISTINCT (production_type, bidding_zone))
        FROM generation_raw GROUP BY ROLLUP (month)
        """)
    estimates = {
        row.month: row for row in approx_distinct_readings(spark, data_dir).collect()
    }
    for month, row_count, *distinct_counts in exact_counts.fetchall():
        estimate = estimates.pop(month)
        assert (estimate.scope, estimate.row_count) == (
            "month" if month else "all",
            row_count,
        )
        assert estimate[3:] == pytest.approx(distinct_counts, rel=0.05, abs=2)
    assert not estimates


@pytest.mark.parametrize("capacity", [1, 4])
def test_storage_value_matches_brute_force_optimum(spark, tmp_path, capacity):
    rng = Random(0)
    series = {f"Z{n}": [rng.randint(-20, 60) for _ in range(n)] for n in range(1, 10)}
    series["ramp"] = [1, 2, 3, 4, 5, 50, 60, 70, 80, 90]
    rows = [
        (utc_timestamp("2024-05-01") + 3 * n * HOUR, price, zone, LOADED_AT)
        for zone in series
        for n, price in enumerate(series[zone])
    ]

    def compute_max_profit(prices):
        return max(
            -sum(action * price for action, price in zip(schedule, prices))
            for schedule in product((-1, 0, 1), repeat=len(prices))
            if sum(schedule) == 0
            and all(0 <= level <= capacity for level in accumulate(schedule))
        )

    data_dir = write_tables(tmp_path, prices_raw=rng.sample(rows, len(rows)))
    result = peak_shifting.storage_shift_value(spark, data_dir, capacity).collect()
    assert {row.bidding_zone: row[2:] for row in result} == {
        zone: (len(prices), compute_max_profit(prices))
        for zone, prices in series.items()
    }


@pytest.mark.parametrize("monthly_rise", [0.0, 0.1])
def test_regression_is_null_when_price_is_collinear_with_time(
    spark, tmp_path, monthly_rise
):
    months = range(1, 7)
    data_dir = write_tables(
        tmp_path,
        prices_raw=[
            (utc_timestamp(f"2024-0{m}-01"), 3.3 + monthly_rise * m, "A", LOADED_AT)
            for m in months
        ],
        ipi_raw=[("28", f"2024M0{m}", *[float(m * m)] * 6, LOADED_AT) for m in months],
    )
    assert industry.ipi_price_sensitivity(spark, data_dir).collect() == [
        ("28", 6, *[None] * 4)
    ]


@pytest.mark.parametrize("job", [coupling.zone_price_coupling, coupling.price_areas])
def test_splitting_country_into_blocks_preserves_results(spark, data_dir, job):
    assert_same_table(
        job(spark, data_dir, block_size=2), run_sql_statement(data_dir, job.__name__)
    )


def test_zones_connected_transitively_across_blocks_form_one_area(spark, tmp_path):
    zones = Random(0).sample([f"Z{n:02d}" for n in range(20)], 20)
    prices = [
        (utc_timestamp("2024-05-01") + hour * HOUR, float(hour), zone, LOADED_AT)
        for n, zone in enumerate(zones)
        for hour in range(24 * n, 24 * n + 48)
    ]
    zone_rows = [(zone, zone, "Chainland", None) for zone in zones]
    data_dir = write_tables(tmp_path, prices_raw=prices, bidding_zones=zone_rows)
    areas = coupling.price_areas(spark, data_dir, block_size=3).collect()
    assert [(area.area_id, area.area_size) for area in areas] == [("Z00", 20)] * 20


def test_high_frequency_prices_are_compared_in_bounded_buckets(spark, tmp_path):
    rng, seconds = Random(0), range(0, 4 * 3_600, 3)
    random_walk = list(accumulate(rng.gauss(0, 1) for _ in seconds))
    series = {
        "A": random_walk,
        "A twin": random_walk,
        "A mostly": [price + (n % 4 == 0) for n, price in enumerate(random_walk)],
        "A at times": [price + (n % 300 < 100) for n, price in enumerate(random_walk)],
        "Far above": [1e9 + price for price in random_walk],
        "Flat": [0.1] * len(random_walk),
    }
    prices = [
        (utc_timestamp("2024-05-01") + second * HOUR / 3_600, price, zone, LOADED_AT)
        for zone, values in series.items()
        for second, price in zip(seconds, values)
    ]
    zone_rows = [(zone, zone, "Fastland", None) for zone in series]
    data_dir = write_tables(tmp_path, prices_raw=prices, bidding_zones=zone_rows)
    for job in (coupling.zone_price_coupling, coupling.price_areas):
        assert_same_table(
            job(spark, data_dir), run_sql_statement(data_dir, job.__name__)
        )
    views = Views(spark, data_dir)
    buckets_df = coupling.build_bucketed_series(
        views.current_prices(), views.table("bidding_zones")
    )
    assert {len(bucket.prices) for bucket in buckets_df.collect()} == {16}
