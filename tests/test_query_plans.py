"""Tests for the physical plan properties that jobs rely on to scale to large tables."""

import re

import pytest
from gridledger.jobs import JOBS
from gridledger.models.views import Views
from gridledger.operators.joins import materialize_lookup
from tests.tables import utc_timestamp


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def views(spark, small_dir):
    return Views(spark, small_dir)


def walk_plan(plan):
    """Return the plan's operator names in post-order (children before parents)."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_staged_generation_preaggregates_before_single_shuffle(views, plan_of):
    operators = walk_plan(plan_of(views.staged_generation()))
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_weighted_prices_prunes_generation_scan_to_key_columns(views, plan_of):
    plan = plan_of(views.weighted_prices())
    assert (
        "struct<datetime:timestamp,production_type:string,bidding_zone:string>" in plan
    )
    assert "partial_bit_or" in plan and "actual_generation_mw" not in plan


@pytest.mark.parametrize(
    "model", [Views.market, Views.weighted_prices, Views.weighted_readings]
)
def test_market_models_broadcast_only_rates(views, plan_of, model):
    joins = [
        operator
        for operator in walk_plan(plan_of(model(views)))
        if operator.endswith("Join")
    ]
    assert joins == ["BroadcastHashJoin", "SortMergeJoin"]


def test_rates_above_broadcast_threshold_are_shuffled(spark, small_dir, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    assert "Broadcast" not in plan_of(Views(session, small_dir).market())


@pytest.mark.parametrize(
    ("rows", "join"), [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_materialized_lookup_is_broadcast_only_within_row_limit(
    spark, plan_of, rows, join
):
    lookup_df = materialize_lookup(spark.range(rows), max_rows=10).where("id > 2")
    assert join in walk_plan(
        plan_of(spark.range(100).join(lookup_df, "id", "left_anti"))
    )


def test_date_and_currency_filters_are_pushed_down(spark, small_dir, plan_of):
    pushed_filters = " ".join(
        re.findall("PushedFilters.*", plan_of(JOBS["price_kpis"](spark, small_dir)))
    )
    assert (
        "GreaterThanOrEqual(datetime" in pushed_filters
        and "EqualTo(quote,SEK)" in pushed_filters
    )


@pytest.mark.parametrize(
    "job",
    [
        "capture_price",
        "ipi_price_correlation",
        "market_join_audit",
        "market_star_rollup",
        "prices_last_known_rate",
        "rolling_price_volatility",
        "storage_shift_value",
    ],
)
def test_reports_avoid_python_udfs_and_use_equi_joins(spark, small_dir, plan_of, job):
    operators = " ".join(walk_plan(plan_of(JOBS[job](spark, small_dir))))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", operators)
