"""Verify candidates within LSH buckets, without enumerating all pairs or losing recall.

`vectors` has one row per text: its `node`, its `buckets`, the `keys` and `weights` of the shingles
it shares with other texts, its `shared` and `total` weight, and its `size` in a tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.arrays import from_lists
from gridledger.llm.lookups import salted_join, with_component
from gridledger.llm.weighted_minhash import (
    weighted_intersection,
    meets_jaccard_threshold,
)
from gridledger.sinks.scratch import materialize

LINK_SCHEMA = "a binary, b binary"

# `oddity` is the ratio of a text's unique weight to its shared weight. Two texts can only reach a
# Jaccard threshold t if their ratios sum to at most 1 / t - 1. That range is quantized into this
# many levels, so the levels of two linked texts always sum to less than LEVELS.
LEVELS = 32


def pair_with_bucket_leaders(vectors: DataFrame) -> DataFrame:
    """Pair each bucket's `leader` (lowest unique-to-shared weight ratio) with its other texts."""
    unique_ratio = (F.col("total") / F.col("shared") - 1).alias("oddity")
    entries = vectors.select(
        "node", "size", unique_ratio, F.explode("buckets").alias("bucket")
    )
    leader = F.min(F.struct("oddity", "node"))["node"]
    leaders = (
        entries.groupBy("bucket")
        .agg(leader.alias("leader"), F.count("*").alias("n_texts"))
        .filter(F.col("n_texts") > 1)
    )
    followers = salted_join(entries, leaders, "bucket", "node")
    return followers.filter(F.col("node") != F.col("leader"))


def find_leader_links(
    followers: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return verified links from texts to their bucket leaders, at most one per text and band."""

    def iter_weighted_sets(
        batch: pa.RecordBatch, prefix: str
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys, offsets = from_lists(batch[f"{prefix}keys"])
        weights, _ = from_lists(batch[f"{prefix}weights"])
        return (
            (keys[span], weights[span]) for span in map(slice, offsets, offsets[1:])
        )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_pairs = zip(
                iter_weighted_sets(batch, ""), iter_weighted_sets(batch, "leader_")
            )
            overlaps = np.array(
                [
                    weighted_intersection(*follower, *leader)
                    for follower, leader in set_pairs
                ]
            )
            pair_totals = batch["total"].to_numpy() + batch["leader_total"].to_numpy()
            links = pa.record_batch({"a": batch["node"], "b": batch["leader_node"]})
            yield links.filter(
                meets_jaccard_threshold(threshold, overlaps, pair_totals)
            )

    node_vectors = vectors.select("node", "total", "keys", "weights")
    leader_vectors = node_vectors.toDF(
        *(f"leader_{name}" for name in node_vectors.columns)
    )
    pairs = followers.select("node", F.col("leader").alias("leader_node")).distinct()
    with_vectors = salted_join(
        pairs.join(node_vectors, "node"), leader_vectors, "leader_node", "node"
    )
    return with_vectors.mapInArrow(verify_pairs, LINK_SCHEMA)


def find_cross_component_links(
    followers: DataFrame,
    vectors: DataFrame,
    components: DataFrame,
    threshold: float,
    tile_size: int,
) -> DataFrame:
    """Return links that connect all components with similar followers in the same bucket."""

    def find_tile_links(tile: pa.Table) -> pa.Table:
        encoded = tile["family"].combine_chunks().dictionary_encode()
        links = _spanning_links(tile, encoded.indices.to_numpy().copy(), threshold)
        endpoints = np.array(list(links), np.int64).reshape(-1, 2).T
        return pa.table(
            {
                "a": encoded.dictionary.take(endpoints[0]),
                "b": encoded.dictionary.take(endpoints[1]),
            }
        )

    level = F.floor(LEVELS * F.col("oddity") / (1 / threshold - 1 + 1e-6)).alias(
        "level"
    )
    candidates = followers.filter(F.col("n_texts") > 2).select(
        "bucket", "node", "size", level
    )
    labeled_nodes = materialize(with_component(candidates, components))
    tiles = assign_tiles(labeled_nodes, tile_size).join(
        vectors.drop("buckets", "size"), "node"
    )
    return tiles.groupBy("bucket", "left", "right").applyInArrow(
        find_tile_links, LINK_SCHEMA
    )


def _find_unresolved_buckets(labeled_nodes: DataFrame, tile_size: int) -> DataFrame:
    """Return the buckets that span multiple components, deduplicated by member set.

    If a bucket is too large for one tile, its largest component is marked as `settled`, and texts
    in that component needn't be compared with each other. `settled_below[n]` is the cumulative
    size of those texts below level n, and `open_below[n]` is the same for all other texts.
    """
    levels = range(LEVELS + 1)
    cumulative_sizes = (
        F.sum(F.when(F.col("level") < n, F.col("size")).otherwise(0)) for n in levels
    )
    components = labeled_nodes.groupBy("bucket", "family").agg(
        F.array(*cumulative_sizes).alias("below"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
    )
    size = F.col("below")[LEVELS]
    buckets = (
        components.groupBy("bucket")
        .agg(
            F.max(F.struct(size.alias("size"), "family", "below")).alias("largest"),
            F.array(*(F.sum(F.col("below")[n]) for n in levels)).alias("below"),
            F.bit_xor("members").alias("members"),
        )
        .filter(size > F.col("largest.size"))
        .groupBy("members", "below", "largest")
        .agg(F.min("bucket").alias("bucket"))
    )
    settled = F.when(size > tile_size, F.col("largest"))
    remaining_sizes = F.zip_with(
        "below", settled["below"], lambda total, settled_size: total - settled_size
    )
    return buckets.select(
        "bucket",
        settled["family"].alias("settled"),
        settled["below"].alias("settled_below"),
        F.coalesce(remaining_sizes, "below").alias("open_below"),
    )


def assign_tiles(labeled_nodes: DataFrame, tile_size: int) -> DataFrame:
    """Return one row per text and tile. A tile compares two bucket partitions, `left` and `right`.

    Texts are ordered by level and split into partitions: odd-numbered for the `settled` component,
    even-numbered for the rest. A text is only compared with partitions that contain a level low
    enough to link with it.
    """
    members = salted_join(
        labeled_nodes,
        _find_unresolved_buckets(labeled_nodes, tile_size),
        "bucket",
        "node",
    )
    level = F.col("level")
    is_settled = F.col("family").eqNullSafe(F.col("settled"))
    offsets = F.when(is_settled, F.col("settled_below")).otherwise(F.col("open_below"))
    position = offsets[level] + F.pmod(
        F.xxhash64("node"), offsets[level + 1] - offsets[level]
    )
    part = 2 * F.floor(position / tile_size) + is_settled.cast("int")

    def get_candidate_parts(sizes_col: str, first_part: int) -> Column:
        n_parts = F.ceil(F.zeroifnull(F.col(sizes_col)[LEVELS - level]) / tile_size)
        return F.slice(
            F.sequence(F.lit(first_part), first_part + 2 * n_parts, F.lit(2)),
            1,
            n_parts,
        )

    candidate_parts = get_candidate_parts("open_below", 0)
    candidate_parts = F.when(is_settled, candidate_parts).otherwise(
        F.concat(candidate_parts, get_candidate_parts("settled_below", 1))
    )
    return (
        members.select(
            "bucket",
            "node",
            "family",
            part.alias("part"),
            F.explode(candidate_parts).alias("met"),
        )
        .withColumns(
            {"left": F.least("part", "met"), "right": F.greatest("part", "met")}
        )
        .drop("met")
    )


def _spanning_links(
    tile: pa.Table, labels: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield pairs of component labels linked within the tile, merging `labels` in place."""
    (keys, offsets), (weights, _) = from_lists(tile["keys"]), from_lists(
        tile["weights"]
    )
    part, shared, total = (
        tile[name].to_numpy() for name in ("part", "shared", "total")
    )
    vocabulary, columns = np.unique(keys, return_inverse=True)
    is_pending = part == tile["right"][0].as_py()
    for row in np.flatnonzero(part == tile["left"][0].as_py()):
        is_pending[row] = False
        can_match = meets_jaccard_threshold(
            threshold, np.minimum(shared, shared[row]), total + total[row]
        )
        is_candidate = is_pending & can_match & (labels != labels[row])
        if not is_candidate.any():
            continue
        span = slice(offsets[row], offsets[row + 1])
        dense = np.zeros(len(vocabulary))
        dense[columns[span]] = weights[span]
        overlaps = np.add.reduceat(np.minimum(dense[columns], weights), offsets[:-1])
        for label in np.unique(
            labels[
                is_candidate
                & meets_jaccard_threshold(threshold, overlaps, total + total[row])
            ]
        ):
            yield labels[row], label
            labels[labels == label] = labels[row]
