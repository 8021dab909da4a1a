"""Tests for generic operators against brute-force results, with low limits to force skew handling."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridledger.operators.changes import detect_value_changes
from gridledger.operators.components import find_component_roots
from gridledger.operators.instants import (
    count_distinct_per_timestamp,
    anti_join_on_timestamp,
)
from gridledger.operators.joins import join_repeated
from gridledger.operators.latest import aggregate_latest_by_hour, get_latest_per_key
from gridledger.operators.percentiles import aggregate_with_percentiles
from gridledger.operators.rolling import with_rolling_stats
from tests.compare import to_records
from tests.tables import HOUR, utc_timestamp


def make_edge_case_timestamps(random, count):
    """Generate timestamps on and off quarter-hour boundaries, before and after the Unix epoch."""
    offsets = [timedelta(minutes=m) for m in (0, 0, 15, 30, 45, 7)]
    offsets += [timedelta(microseconds=1), HOUR - timedelta(microseconds=1)]
    hours = [
        utc_timestamp("1970-01-01") + random.randrange(-30, 30) * HOUR
        for _ in range(count)
    ]
    return [hour + random.choice(offsets) for hour in hours]


def as_tuples(df):
    return [tuple(row.values()) for row in to_records(df)]


def test_latest_per_key_prefers_newer_null_and_breaks_ties(spark):
    rows = [
        ("a", 1, 9.0, "x"),
        ("a", 2, None, "y"),
        ("b", 1, None, "z"),
        ("b", 1, -1.0, "x"),
    ]
    rows += [(None, 1, 1.0, "x"), (None, 1, 1.0, "y")]
    df = spark.createDataFrame(rows, "key string, load int, value double, note string")
    latest_rows = set(get_latest_per_key(df, ["key"], ["load", "value"]).collect())
    assert latest_rows == {
        ("a", 2, None, "y"),
        ("b", 1, -1.0, "x"),
        (None, 1, 1.0, "y"),
    }


def test_hourly_means_use_latest_value_per_timestamp(spark):
    random = Random(0)
    rows = [
        (
            timestamp,
            random.choice("ab"),
            random.randrange(3),
            random.choice([None, -1.0, 0.0, 2.5]),
        )
        for timestamp in make_edge_case_timestamps(random, 1_500)
    ]
    sorted_rows = sorted(
        rows, key=lambda row: (row[2], -math.inf if row[3] is None else row[3])
    )
    latest_values = {
        (timestamp, key): value for timestamp, key, _, value in sorted_rows
    }
    hourly_values = defaultdict(list)
    for (timestamp, key), value in latest_values.items():
        if value is not None:
            hourly_values[
                timestamp.replace(minute=0, second=0, microsecond=0), key
            ].append(value)

    df = spark.createDataFrame(
        rows, "datetime timestamp, key string, ingested_at int, v double"
    )
    result = as_tuples(aggregate_latest_by_hour(df, ["key"], "v"))
    assert sorted(result) == sorted(
        (*key, len(v), sum(v) / len(v)) for key, v in hourly_values.items()
    )


def test_bitmap_distinct_count_and_anti_join_are_exact(spark):
    random = Random(0)
    schema = "key string, at timestamp, kind int"
    left_rows, right_rows = (
        [
            (random.choice("ab"), t, random.randrange(3))
            for t in make_edge_case_timestamps(random, 900)
        ]
        for _ in range(2)
    )
    left_df = spark.createDataFrame(left_rows, schema)
    right_keys = {row[:2] for row in right_rows}

    counts = as_tuples(count_distinct_per_timestamp(left_df, ["key"], "at", "kind"))
    expected = Counter(row[:2] for row in set(left_rows))
    assert sorted(counts) == sorted((*key, count) for key, count in expected.items())
    unmatched_df = anti_join_on_timestamp(
        left_df, spark.createDataFrame(right_rows, schema), ["key"], "at"
    )
    assert sorted(as_tuples(unmatched_df)) == sorted(
        row for row in left_rows if row[:2] not in right_keys
    )
    assert anti_join_on_timestamp(left_df, left_df, ["key"], "at").isEmpty()


def test_join_with_hot_keys_on_both_sides_returns_each_pair_once(spark):
    sizes = {
        "both": (40, 25),
        "left": (50, 2),
        "right": (1, 30),
        "alone": (60, 0),
        None: (20, 20),
    }
    left_rows, right_rows = (
        [(key, n // 3) for key, size in sizes.items() for n in range(size[side])]
        for side in (0, 1)
    )
    dfs = spark.createDataFrame(left_rows, ["key", "a"]), spark.createDataFrame(
        right_rows, ["key", "b"]
    )
    joined_df = join_repeated(*dfs, ["key"], on_both_sides=True, max_rows=8)
    expected = [
        (key, a, b)
        for key, a in left_rows
        for right_key, b in right_rows
        if key and key == right_key
    ]
    assert sorted(joined_df.collect()) == sorted(expected)


def test_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(8_000, numPartitions=1).select(F.lit(0).alias("key"))
    joined_df = join_repeated(
        skewed_df, session.range(3).toDF("key"), ["key"], max_rows=100
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) < 2_500


@pytest.mark.parametrize("max_values", [3, 10_000])
def test_percentiles_are_exact(spark, max_values):
    random = Random(0)
    values = {
        "normal": [random.gauss(0, 100) for _ in range(3_000)],
        "clumped": [1 + random.random() * 1e-9 for _ in range(500)] + [-1e9, 1e9],
        "two clumps": [n * 1e-6 + offset for n in range(50) for offset in (0, 1e6)],
        "constant": [4.2] * 50,
        "single": [-3.0],
    }
    rows = [
        (key, value, 1 if key == "two clumps" else random.randint(1, 4))
        for key in values
        for value in values[key]
    ]
    quantiles = {"least": 0.0, "p30": 0.3, "median": 0.5, "greatest": 1.0}
    df = spark.createDataFrame(rows, "key string, value double, weight bigint")
    result = aggregate_with_percentiles(
        df,
        ["key"],
        "value",
        "weight",
        quantiles,
        [F.sum("weight").alias("n")],
        max_values,
    ).collect()

    assert {group.key for group in result} == set(values)
    for group in result:
        expanded_values = [
            value
            for key, value, weight in rows
            if key == group.key
            for _ in range(weight)
        ]
        assert group.n == len(expanded_values)
        for name, quantile in quantiles.items():
            assert math.isclose(
                group[name], np.quantile(expanded_values, quantile), rel_tol=1e-14
            )


@pytest.mark.parametrize("max_rows", [20, 100_000])
def test_value_changes_match_with_and_without_skew_handling(spark, max_rows):
    random = Random(0)
    start = utc_timestamp("2024-01-01")
    rows = [
        (
            key,
            start + timedelta(seconds=random.randrange(size)),
            random.choice([None, 0, 1, 1]),
        )
        for key, size in {"busy": 600, "quiet": 8, "once": 1}.items()
        for _ in range(size)
    ]
    grouped_values = defaultdict(list)
    for key, time, value in rows:
        grouped_values[key, time] += [] if value is None else [value]
    expected, previous = defaultdict(list), {}
    for (key, time), values in sorted(grouped_values.items()):
        point = {"time": time, "value": max(values, default=None)}
        if key not in previous or previous[key]["value"] != point["value"]:
            if expected[key]:
                expected[key][-1]["next_change"] = time
            change = {
                "previous": previous.get(key),
                "change_no": len(expected[key]) + 1,
            }
            expected[key].append({"key": key, **point, **change, "next_change": None})
        previous[key] = point

    df = spark.createDataFrame(rows, "key string, time timestamp, value int")
    changes_df = detect_value_changes(df, ["key"], "time", "value", max_rows).orderBy(
        "key", "time"
    )
    assert to_records(changes_df) == [
        change for changes in expected.values() for change in changes
    ]


def test_connected_components_handle_long_chains_and_separate_graphs(spark):
    chain = Random(0).sample(range(200), 200)
    edges = [("chain", a, b) for a, b in zip(chain, chain[1:])]
    edges += [
        ("small", a, b) for a, b in [(5, 6), (6, 5), (6, 7), (7, 5), (9, 8), (3, 3)]
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "graph string, a int, b int"), ["graph"]
    )
    expected = [("chain", node, 0) for node in range(1, 200)]
    assert sorted(roots_df.collect()) == [
        *expected,
        ("small", 6, 5),
        ("small", 7, 5),
        ("small", 9, 8),
    ]


def test_rolling_stats_are_numerically_stable_for_large_values(spark):
    random = Random(0)
    series = {t: 1e7 + random.random() for t in random.sample(range(-60, 200), 150)}
    df = spark.createDataFrame(
        [("a", *point) for point in series.items()], ["key", "t", "v"]
    )
    result = with_rolling_stats(df, ["key"], F.col("t"), "v", 10).collect()

    assert len(result) == len(series)
    for row in result:
        window = [v for t, v in series.items() if row.t - 10 <= t < row.t]
        assert row["count"] == len(window)
        assert row.mean == (
            pytest.approx(np.mean(window), abs=1e-7) if window else None
        )
        expected_stddev = (
            pytest.approx(np.std(window, ddof=1), abs=1e-7) if len(window) > 1 else None
        )
        assert row.stddev == expected_stddev
