"""Changepoint detection that segments each zone's history into regimes of stable mean price."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions.numeric import RELATIVE_TOLERANCE
from gridledger.functions.times import utc_day
from gridledger.models.views import Views

# A changepoint must reduce the squared error by this factor * variance * log(number of days).
CHANGEPOINT_PENALTY = 3

REGIME_SCHEMA = (
    "bidding_zone string, regime_no int, first_day date, last_day date, day_count bigint, "
    "avg_price_eur double"
)


def find_segment_boundaries(values: np.ndarray) -> list[int]:
    """Return the segment boundaries, 0 to `len(values)`, that minimize penalized squared error.

    Uses optimal partitioning with pruning (PELT, Killick et al., 2012). It iterates backwards so
    that ties in both cost and changepoint count are broken in favour of the earliest boundaries.
    """
    n = len(values)
    if np.ptp(values) <= RELATIVE_TOLERANCE * np.abs(values).max():
        return [0, n]
    scaled = (values - values.mean()) / values.std()
    sums, sq_sums = (
        np.concatenate([[0.0], np.cumsum(terms)]) for terms in (scaled, scaled**2)
    )
    penalty = CHANGEPOINT_PENALTY * np.log(n)
    tolerance = RELATIVE_TOLERANCE * n

    cost = np.zeros(n + 1)
    n_segments = np.zeros(n + 1, int)
    first_end = np.zeros(n + 1, int)
    ends = np.array([n])
    for start in reversed(range(n)):
        sse = (
            sq_sums[ends]
            - sq_sums[start]
            - (sums[ends] - sums[start]) ** 2 / (ends - start)
        )
        totals = sse + cost[ends]
        best_ends = ends[totals <= totals.min() + tolerance]
        first_end[start] = best_ends[n_segments[best_ends].argmin()]
        cost[start], n_segments[start] = (
            totals.min() + penalty,
            n_segments[first_end[start]] + 1,
        )
        ends = np.concatenate([[start], ends[totals <= cost[start] + tolerance]])

    boundaries = [0]
    while boundaries[-1] < n:
        boundaries.append(int(first_end[boundaries[-1]]))
    return boundaries


def _detect_zone_regimes(key: tuple, days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    dates = days["day"].to_numpy()
    prices = days["price"].to_numpy()
    boundaries = np.array(find_segment_boundaries(prices))
    starts, ends = boundaries[:-1], boundaries[1:]
    return pd.DataFrame(
        {
            "bidding_zone": key[0],
            "regime_no": np.arange(1, len(boundaries), dtype=np.int32),
            "first_day": dates[starts],
            "last_day": dates[ends - 1],
            "day_count": ends - starts,
            "avg_price_eur": np.add.reduceat(prices, starts) / (ends - starts),
        }
    )


def price_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each zone's history into price regimes, inferring their number from the data."""
    # Pre-aggregate so each task receives one row per zone and day, regardless of input volume.
    daily_prices = (
        Views(spark, data_dir)
        .current_prices()
        .groupBy("bidding_zone", utc_day("datetime").alias("day"))
        .agg(F.avg("price_eur_mwh").alias("price"))
    )
    return daily_prices.groupBy("bidding_zone").applyInPandas(
        _detect_zone_regimes, REGIME_SCHEMA
    )
