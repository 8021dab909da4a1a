"""Near-duplicate clustering using weighted MinHash over TF-IDF shingles.

Two texts are linked if the weighted Jaccard similarity of their shingles meets a threshold. Each
connected component is a cluster, identified by `class_id` in the output. The steps are:

1. Remove exact duplicates.
2. Weight each shingle by `(1 + ln tf) * min(1, idf / baseline)`. Over all N distinct texts, `idf`
   is `1 + ln((1 + N) / (1 + df))`, and `baseline` is the typical IDF of the text's main content.
   This downweights boilerplate without letting edits outweigh the main content, however many near
   duplicates share it. Prune texts with too much weight in unique shingles to match any other.
3. Assign the remaining texts to LSH buckets using banded consistent weighted sampling.
4. Verify each text against the leader (most representative text) of each of its buckets. This
   resolves a group of near duplicates with one comparison per member.
5. Verify all pairs that share a bucket but are still in different components, in bounded tiles.

Bucket sizes are not capped, so the result matches verifying every pair in every bucket.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm import counting
from gridledger.llm.arrays import (
    KEY_BITS,
    sizes_to_offsets,
    pack_owner_keys,
    owner_offsets,
    unpack_owner_keys,
    run_offsets,
    sum_by_key,
    to_lists,
)
from gridledger.llm.bucket_links import (
    pair_with_bucket_leaders,
    find_cross_component_links,
    find_leader_links,
)
from gridledger.llm.corpus import (
    ROW_KEY,
    pack_rows,
    row_key,
    text_digest,
    sanitize_text,
)
from gridledger.llm.lookups import salted_join, with_component
from gridledger.llm.weighted_minhash import band_buckets, meets_jaccard_threshold
from gridledger.llm.words import SHINGLE_WORDS, hash_shingles
from gridledger.operators.components import find_component_roots
from gridledger.sinks.scratch import materialize, materialize_result

VECTOR_SCHEMA = """
    node binary, total double, shared double, size long,
    keys array<long>, weights array<float>, buckets array<long>
"""

# Fixed per-text cost, in shingles, added to a text's shingle count when sizing tiles.
TEXT_OVERHEAD = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and partitioning settings for near-duplicate detection.

    With the defaults, the LSH false negative rate is 1 in 20,000 at the threshold and 1 in five
    billion at a similarity of 0.9. The last three settings do not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    bands: int = 25
    rows_per_band: int = 5
    tile_size: int = 200_000
    block_bytes: int = counting.BLOCK_BYTES
    fan_out: int = counting.FAN_OUT


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the cluster's smallest ID) and `class_size` for every row.

    Null text is treated as empty. Texts with no words match only their exact duplicates, and a text
    shorter than a shingle forms a single shingle. Duplicate rows are all counted and returned.
    Null IDs are passed through, and `class_id` is null only if every ID in the cluster is null.
    Other columns are ignored.
    """
    return _build_clusters(docs, config).select("doc_id", "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest ID in each cluster, breaking ties by content."""
    canonical_keys = _build_clusters(docs, config).filter("is_first").select(*ROW_KEY)
    dedup_window = Window.partitionBy(*ROW_KEY).orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return (
        pack_rows(docs)
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter(F.col("copy") == 1)
        .join(canonical_keys.distinct(), ROW_KEY, "left_semi")
        .select("row.*")
    )


def _build_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    spark = docs.sparkSession
    threshold = config.threshold
    node = text_digest().alias("node")
    text = sanitize_text().alias("text")
    keyed_docs = docs.select("doc_id", *row_key(), node, text)

    def compute_clusters() -> DataFrame:
        vectors = materialize_result(spark, lambda: _build_vectors(keyed_docs, config))
        leader_pairs = materialize(pair_with_bucket_leaders(vectors))
        components = find_component_roots(
            find_leader_links(leader_pairs, vectors, threshold), []
        )
        cross_links = find_cross_component_links(
            leader_pairs, vectors, components, threshold, config.tile_size
        )
        return _assign_cluster_ids(
            materialize(keyed_docs.drop("text")),
            components,
            find_component_roots(cross_links, []),
        )

    return materialize_result(spark, compute_clusters)


def _assign_cluster_ids(
    members: DataFrame, components: DataFrame, merged_roots: DataFrame
) -> DataFrame:
    """Resolve each row's cluster via its text and component, then join the cluster ID and size."""
    texts = members.groupBy("node").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("n")
    )
    texts = materialize(with_component(texts, components))
    texts = salted_join(
        texts, merged_roots.toDF("family", "root"), "family", "node", "left"
    )
    texts = materialize(texts.withColumn("class", F.coalesce("root", "family")))
    canonical = F.min(F.struct(F.col("id").isNull().alias("is_null"), "id", "node"))
    clusters = texts.groupBy("class").agg(
        canonical.alias("first"), F.sum("n").alias("class_size")
    )
    node_clusters = salted_join(
        texts.select("node", "class"), clusters, "class", "node"
    )
    is_first = F.equal_null("doc_id", "first.id") & F.equal_null("node", "first.node")
    return salted_join(members, node_clusters, "node", "doc_id").select(
        "doc_id",
        F.col("first.id").alias("class_id"),
        "class_size",
        *ROW_KEY,
        is_first.alias("is_first"),
    )


def _build_vectors(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute weights and LSH buckets for distinct texts with enough shared weight to match."""
    dedup_window = Window.partitionBy("node").orderBy("doc_id")
    ranked = docs.select(
        "node", "text", F.row_number().over(dedup_window).alias("copy")
    )
    # Spark also applies this limit before the shuffle, so each task shuffles a text only once.
    distinct_texts = ranked.filter(F.col("copy") == 1).drop("copy")
    blocks = materialize(counting.assign_blocks(distinct_texts, config.block_bytes))
    n_texts = blocks.count()

    def count_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        packed_keys, frequencies = sum_by_key(
            pack_owner_keys(*hash_shingles(texts, config.shingle_words))
        )
        return *unpack_owner_keys(packed_keys), frequencies

    def vectorize(chunk: pa.Table, lookup_doc_freq: counting.CountLookup) -> pa.Table:
        text_indices, keys, term_freq = count_shingles(chunk["text"])
        doc_freq = np.maximum(lookup_doc_freq(keys), 1)
        relative_idf = _relative_idf(text_indices, doc_freq, n_texts, config.threshold)
        weights = ((1 + np.log(term_freq)) * relative_idf).astype(np.float32)
        return _build_minhash_table(
            chunk["node"], text_indices, keys, weights, doc_freq > 1, config
        )

    n_shards = counting.estimate_shard_count(blocks, config.block_bytes)
    routing = counting.ShardRouting(KEY_BITS, n_shards, config.fan_out)
    block_counts = counting.count_keys_by_block(
        blocks, lambda texts: count_shingles(texts)[1], routing
    )
    shared_counts = materialize_result(
        docs.sparkSession, lambda: counting.answers(block_counts, routing, least=2)
    )
    return counting.map_with_counts(blocks, shared_counts, vectorize, VECTOR_SCHEMA)


def _relative_idf(
    text_indices: np.ndarray, doc_freq: np.ndarray, n_texts: int, threshold: float
) -> np.ndarray:
    """Return each shingle's IDF divided by its text's baseline IDF, capped at 1.

    A near duplicate shares at least a `threshold` fraction of its shingles, so that fraction of its
    most common shingles contains no edits. The baseline is the mean IDF of the rarer half of those,
    which also excludes boilerplate. `text_indices` must be sorted.
    """

    def idf(frequencies: np.ndarray) -> np.ndarray:
        return 1 + np.log((1 + n_texts) / (1 + frequencies))

    _, n_texts_without = unpack_owner_keys(
        np.sort(pack_owner_keys(text_indices, n_texts - doc_freq))
    )
    idf_cumsum = np.append(0, np.cumsum(idf(n_texts - n_texts_without)))
    offsets = run_offsets(text_indices)
    starts, sizes = offsets[:-1], np.diff(offsets)
    cutoff = np.maximum((sizes * threshold).astype(np.int64), 1)
    baseline = (idf_cumsum[starts + cutoff] - idf_cumsum[starts + cutoff // 2]) / (
        cutoff - cutoff // 2
    )
    return np.minimum(idf(doc_freq) / np.repeat(baseline, sizes), 1)


def _build_minhash_table(
    nodes: pa.ChunkedArray,
    text_indices: np.ndarray,
    keys: np.ndarray,
    weights: np.ndarray,
    is_shared: np.ndarray,
    config: SimilarityConfig,
) -> pa.Table:
    total = np.bincount(text_indices, weights, len(nodes)).astype(np.float64)
    shared = np.bincount(text_indices, weights * is_shared, len(nodes))
    # Prune by an upper bound: a text's best possible match contains exactly its shared shingles.
    is_candidate = (shared > 0) & meets_jaccard_threshold(
        config.threshold, shared, total + shared
    )
    candidates = np.flatnonzero(is_candidate)
    offsets = owner_offsets(text_indices, len(nodes))
    buckets = np.empty((len(candidates), config.bands), np.int64)
    for row, span in enumerate(
        map(slice, offsets[candidates], offsets[candidates + 1])
    ):
        buckets[row] = band_buckets(
            keys[span], weights[span], config.bands, config.rows_per_band
        )
    shared_indices = np.flatnonzero(is_shared & is_candidate[text_indices])
    sizes = np.bincount(text_indices[shared_indices], minlength=len(nodes))[candidates]
    return pa.table(
        {
            "node": nodes.take(candidates),
            "total": total[candidates],
            "shared": shared[candidates],
            "size": sizes + TEXT_OVERHEAD,
            "keys": to_lists(keys[shared_indices], sizes_to_offsets(sizes)),
            "weights": to_lists(weights[shared_indices], sizes_to_offsets(sizes)),
            "buckets": to_lists(
                buckets.ravel(), np.arange(len(candidates) + 1) * config.bands
            ),
        }
    )
