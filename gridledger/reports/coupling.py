"""Measure price coupling between a country's zones as an indicator of grid congestion.

A self-join on prices would produce a row for every zone pair at every timestamp. Instead, each
task compares two blocks of a country's zones as one matrix (a tile), for one month and bucket.
A bucket (the `lane` column) holds timestamps with the same offset from the quarter hour, so it
has at most 2,976 per month regardless of reporting frequency. Typically a month has one bucket
and a country has one block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridledger.functions.times import MICROS_PER_HOUR, utc_month
from gridledger.models.views import Views
from gridledger.operators.components import find_component_roots
from gridledger.sinks.scratch import materialize
from gridledger.sources.schemas import DATE, INTEGER, NUMBER, TEXT, make_schema

ZONES_PER_BLOCK = 100
OFFSET_BUCKET_MICROS = MICROS_PER_HOUR // 4
MIN_TIMESTAMPS_TO_CORRELATE = 3

# Thresholds for linking two zones: shared timestamps, and the percentage with equal prices.
MIN_TIMESTAMPS_TO_LINK = 24
MIN_EQUAL_PCT = 70

PAIR_FIELDS = {"zone_a": TEXT, "zone_b": TEXT, "month": DATE, "country": TEXT}
COUNT_FIELDS = {"shared": INTEGER, "equal": INTEGER}
MOMENT_COLUMNS = ("spread", "mean_a", "mean_b", "squares_a", "squares_b", "products")
BUCKET_COUNTS_SCHEMA = make_schema(**PAIR_FIELDS, **COUNT_FIELDS)
BUCKET_MOMENTS_SCHEMA = make_schema(
    **PAIR_FIELDS, **COUNT_FIELDS, **dict.fromkeys(MOMENT_COLUMNS, NUMBER)
)


def build_bucketed_series(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Collect time-ordered `instants` and `prices` arrays per zone, month and bucket."""
    epoch_micros = F.unix_micros("datetime")
    points = F.sort_array(
        F.collect_list(F.struct(epoch_micros.alias("instant"), "price_eur_mwh"))
    )
    bucket = F.pmod(epoch_micros, F.lit(OFFSET_BUCKET_MICROS)).alias("lane")
    return (
        prices.groupBy("bidding_zone", utc_month("datetime").alias("month"), bucket)
        .agg(
            points["instant"].alias("instants"), points["price_eur_mwh"].alias("prices")
        )
        .join(zones.select("bidding_zone", "country"), "bidding_zone", "left")
    )


def group_by_block_pair(series: DataFrame, block_size: int) -> GroupedData:
    """Group the series of zones with a known country by month, country, bucket and block pair.

    Single-zone buckets are dropped. `lanes` counts the remaining buckets per country and month.
    """
    bucket_key = ["month", "country", "lane"]
    block_counts = (
        series.groupBy(*bucket_key)
        .count()
        .where(F.col("count") > 1)
        .withColumn("blocks", F.ceil(F.col("count") / block_size))
    )
    bucket_counts = block_counts.groupBy("month", "country").agg(
        F.count("*").alias("lanes")
    )
    return (
        series.join(block_counts.join(bucket_counts, ["month", "country"]), bucket_key)
        .withColumn("block", F.pmod(F.xxhash64("bidding_zone"), "blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first_block", F.least("block", "partner"))
        .withColumn("second_block", F.greatest("block", "partner"))
        .groupBy(*bucket_key, "first_block", "second_block")
    )


def _build_price_matrix(tile: pa.Table) -> np.ndarray:
    """Build the tile's zone-by-timestamp price matrix, with NaN for missing prices."""
    list_arrays = [tile[name].combine_chunks() for name in ("instants", "prices")]
    timestamps, prices = (column.flatten().to_numpy() for column in list_arrays)
    unique_timestamps, column_indices = np.unique(timestamps, return_inverse=True)
    matrix = np.full((len(tile), len(unique_timestamps)), np.nan)
    matrix[list_arrays[0].value_parent_indices().to_numpy(), column_indices] = prices
    return matrix


def _iter_zone_comparisons(
    tile: pa.Table,
) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each zone, the later-sorting zones that share a timestamp with it, and their prices."""
    is_same_block = tile["first_block"][0] == tile["second_block"][0]
    zones = tile["bidding_zone"].to_numpy()
    blocks = tile["block"].to_numpy()
    matrix = _build_price_matrix(tile)
    has_price = ~np.isnan(matrix)
    for zone, block, zone_prices, zone_has_price in zip(
        zones, blocks, matrix, has_price
    ):
        peer_mask = (zones > zone) & (is_same_block | (blocks != block))
        peer_mask &= (has_price & zone_has_price).any(axis=1)
        if peer_mask.any():
            yield zone, zones[peer_mask], zone_prices[zone_has_price], matrix[
                np.ix_(peer_mask, zone_has_price)
            ]


def _centre_prices(
    prices: np.ndarray, shared_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row means and deviations over shared timestamps. Both are exact for constant rows."""
    prices = np.broadcast_to(prices, shared_mask.shape)
    row_min = prices.min(axis=1, where=shared_mask, initial=np.inf, keepdims=True)
    shifted_mean = (prices - row_min).mean(axis=1, where=shared_mask, keepdims=True)
    return (row_min + shifted_mean).ravel(), np.where(
        shared_mask, prices - row_min - shifted_mean, 0.0
    )


def _to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_struct_array(
        pa.array(rows, pa.struct(to_arrow_schema(schema)))
    )


def _compute_pair_moments(key: tuple, tile: pa.Table) -> pa.Table:
    month, country = (part.as_py() for part in key[:2])
    pairs = []
    for zone, peer_zones, zone_prices, peer_prices in _iter_zone_comparisons(tile):
        shared_mask = ~np.isnan(peer_prices)
        (mean_x, dx), (mean_y, dy) = _centre_prices(
            zone_prices, shared_mask
        ), _centre_prices(peer_prices, shared_mask)
        pair_stats = zip(
            shared_mask.sum(axis=1),
            (peer_prices == zone_prices).sum(axis=1),
            np.abs(peer_prices - zone_prices).sum(axis=1, where=shared_mask),
            *(mean_x, mean_y),
            *(product.sum(axis=1) for product in (dx * dx, dy * dy, dx * dy)),
        )
        pairs += [
            (zone, peer, month, country, *stats)
            for peer, stats in zip(peer_zones, pair_stats)
        ]
    return _to_arrow_table(pairs, BUCKET_MOMENTS_SCHEMA)


def _is_linked(
    n_shared: np.ndarray | Column, n_equal: np.ndarray | Column
) -> np.ndarray | Column:
    return (n_shared >= MIN_TIMESTAMPS_TO_LINK) & (
        100 * n_equal >= MIN_EQUAL_PCT * n_shared
    )


def _count_pairs(key: tuple, tile: pa.Table) -> pa.Table:
    """Count shared and equal-price timestamps for each zone pair in a bucket.

    If the country and month have only one bucket, return just a spanning forest of linked pairs.
    """
    month, country = (part.as_py() for part in key[:2])
    zones = np.sort(tile["bidding_zone"].to_numpy())
    is_only_bucket = tile["lanes"][0].as_py() == 1
    components, pairs = np.arange(len(zones)), []
    for zone, peer_zones, zone_prices, peer_prices in _iter_zone_comparisons(tile):
        n_shared, n_equal = (~np.isnan(peer_prices)).sum(axis=1), (
            peer_prices == zone_prices
        ).sum(axis=1)
        peer_indices = np.flatnonzero(
            _is_linked(n_shared, n_equal) | (not is_only_bucket)
        )
        if is_only_bucket:
            component = components[np.searchsorted(zones, zone)]
            peer_components, first_indices = np.unique(
                components[np.searchsorted(zones, peer_zones[peer_indices])], True
            )
            peer_indices, components[np.isin(components, peer_components)] = (
                peer_indices[first_indices[peer_components != component]],
                component,
            )
        pairs += [
            (zone, peer_zones[i], month, country, n_shared[i], n_equal[i])
            for i in peer_indices
        ]
    return _to_arrow_table(pairs, BUCKET_COUNTS_SCHEMA)


def _load_current_series(spark: SparkSession, data_dir: str) -> DataFrame:
    views = Views(spark, data_dir)
    return materialize(
        build_bucketed_series(views.current_prices(), views.table("bidding_zones"))
    )


def zone_price_coupling(
    spark: SparkSession, data_dir: str, block_size: int = ZONES_PER_BLOCK
) -> DataFrame:
    """Compute the monthly price correlation and spread for each zone pair within a country."""
    grouped = group_by_block_pair(_load_current_series(spark, data_dir), block_size)
    pair_window = Window.partitionBy(*PAIR_FIELDS)
    n_shared = F.col("shared")

    def centre_bucket_mean(mean_col: str) -> Column:
        """Return the bucket mean minus the monthly mean; exactly 0 if all bucket means match."""
        monthly_mean = F.sum(n_shared * F.col(mean_col)).over(pair_window) / F.sum(
            n_shared
        ).over(pair_window)
        means_differ = F.min(mean_col).over(pair_window) < F.max(mean_col).over(
            pair_window
        )
        return F.when(means_differ, F.col(mean_col) - monthly_mean).otherwise(0.0)

    def pool_moments(
        moment_col: str, left_deviation_col: str, right_deviation_col: str
    ) -> Column:
        return F.sum(
            F.col(moment_col)
            + n_shared * F.col(left_deviation_col) * F.col(right_deviation_col)
        )

    denominator = F.sqrt(pool_moments("squares_a", "a", "a")) * F.sqrt(
        pool_moments("squares_b", "b", "b")
    )
    correlation = F.try_divide(pool_moments("products", "a", "b"), denominator)
    return (
        grouped.applyInArrow(_compute_pair_moments, BUCKET_MOMENTS_SCHEMA)
        .withColumns(
            {"a": centre_bucket_mean("mean_a"), "b": centre_bucket_mean("mean_b")}
        )
        .groupBy(*PAIR_FIELDS)
        .agg(
            F.sum(n_shared).alias("shared_instants"),
            F.sum("equal").alias("equal_instants"),
            (F.sum("spread") / F.sum(n_shared)).alias("avg_abs_spread_eur"),
            F.when(F.sum(n_shared) >= MIN_TIMESTAMPS_TO_CORRELATE, correlation).alias(
                "correlation"
            ),
        )
    )


def _find_duplicate_zones(series: DataFrame) -> DataFrame:
    """Map a country's zones with identical prices in a month to the first by name (`twin`)."""
    hash_cols = ("lane", "instants", "prices")
    monthly_digests = (
        series.groupBy("month", "country", "bidding_zone")
        .agg(
            F.sum(F.size("prices")).alias("size"),
            F.array(
                *(F.bit_xor(F.xxhash64(F.lit(salt), *hash_cols)) for salt in (1, 2))
            ).alias("digest"),
        )
        .where(F.col("size") >= MIN_TIMESTAMPS_TO_LINK)
    )
    dedup_key = ["month", "country", "digest"]
    zone_mapping = monthly_digests.join(
        monthly_digests.groupBy(*dedup_key).agg(F.min("bidding_zone").alias("twin")),
        dedup_key,
    )
    return zone_mapping.where("bidding_zone != twin").select(
        "month", "bidding_zone", "twin"
    )


def price_areas(
    spark: SparkSession, data_dir: str, block_size: int = ZONES_PER_BLOCK
) -> DataFrame:
    """Group each country's zones into monthly price areas: connected components of linked zones."""
    series = _load_current_series(spark, data_dir)
    zone_month_key = ["bidding_zone", "month"]
    duplicate_zones = materialize(_find_duplicate_zones(series))
    links = (
        group_by_block_pair(
            series.join(duplicate_zones, zone_month_key, "left_anti"), block_size
        )
        .applyInArrow(_count_pairs, BUCKET_COUNTS_SCHEMA)
        .groupBy("month", "zone_a", "zone_b")
        .agg(_is_linked(F.sum("shared"), F.sum("equal")).alias("is_linked"))
        .where("is_linked")
        .drop("is_linked")
    )
    edges = links.union(duplicate_zones).toDF("month", "a", "b")
    roots = find_component_roots(edges, ["month"]).toDF(
        "month", "bidding_zone", "area_id"
    )
    non_root_counts = roots.groupBy("month", "area_id").count()
    return (
        series.select(*zone_month_key)
        .distinct()
        .join(roots, zone_month_key, "left")
        .withColumn("area_id", F.coalesce("area_id", "bidding_zone"))
        .join(non_root_counts, ["month", "area_id"], "left")
        .select(
            "bidding_zone",
            "month",
            "area_id",
            (F.zeroifnull("count") + 1).alias("area_size"),
        )
    )
