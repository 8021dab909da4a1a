"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import math
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from gridledger.llm.bucket_links import (
    LEVELS,
    pair_with_bucket_leaders,
    find_cross_component_links,
    find_leader_links,
    assign_tiles,
)
from gridledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from gridledger.llm.weighted_minhash import consistent_samples, meets_jaccard_threshold
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    VERY_LONG_TEXT,
    documents,
    make_shingles,
    table,
    words,
)


def cluster_brute_force(rows, threshold=0.8):
    counts = {text: Counter(make_shingles(text)) for _, text in rows}
    doc_freq = Counter(
        shingle for term_freq in counts.values() for shingle in term_freq
    )
    idf = {
        shingle: 1 + math.log((1 + len(counts)) / (1 + n))
        for shingle, n in doc_freq.items()
    }

    def compute_weights(term_freq):
        lowest_idfs = sorted(map(idf.get, term_freq))[
            : max(int(len(term_freq) * threshold), 1)
        ]
        idf_cap = np.mean(lowest_idfs[len(lowest_idfs) // 2 :])
        return Counter(
            {
                s: (1 + math.log(tf)) * min(idf[s] / idf_cap, 1)
                for s, tf in term_freq.items()
            }
        )

    weights = {text: compute_weights(term_freq) for text, term_freq in counts.items()}
    labels = {
        text: min(doc_id for doc_id, doc_text in rows if doc_text == text)
        for text in counts
    }
    for (text_a, a), (text_b, b) in combinations(weights.items(), 2):
        if a.keys() & b.keys() and (a & b).total() >= threshold * (a | b).total():
            min_label, max_label = sorted([labels[text_a], labels[text_b]])
            labels = {
                text: min_label if label == max_label else label
                for text, label in labels.items()
            }
    return {doc_id: labels[text] for doc_id, text in rows}


def make_duplicate_clusters():
    """Generate borderline near-duplicates, an edit chain, exact duplicates and texts sharing a passage."""
    rng, texts = Random(0), []

    def apply_random_edits(original, n_edits):
        copy = list(original)
        for position in rng.sample(range(len(copy)), n_edits):
            copy[position] = f"edit{rng.randrange(3)}"
        return copy

    for seed, size in enumerate([2, 3, 5, 90]):
        texts += [
            apply_random_edits(words(seed, 200), rng.randint(1, 4)) for _ in range(size)
        ]
    texts.append(words("chain", 200))
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 2))
    texts += [words("copy", 40)] * 70 + [
        words("passage", 60) + words(-n, 40) for n in range(1, 30)
    ]
    rng.shuffle(texts)
    return [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]


@pytest.mark.parametrize("scale", [0.01, 1.0, 50.0])
def test_minhash_collision_rate_matches_weighted_jaccard(scale):
    rng = np.random.default_rng(0)
    keys = np.sort(rng.integers(2**54, size=400))
    weights_a, weights_b = scale * rng.uniform(0.5, 4, (2, 400))
    weights_a[:40] = weights_b[-40:] = 0
    samples = [
        consistent_samples(keys[w > 0], w[w > 0], 4_001) for w in (weights_a, weights_b)
    ]
    expected = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(samples[0] == samples[1]) == pytest.approx(expected, abs=0.025)


def test_jaccard_threshold_is_inclusive():
    assert meets_jaccard_threshold(0.8, 0.8, 0.9 + 0.9) and not meets_jaccard_threshold(
        0.8, 0.7999, 0.9 + 0.9
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(tile_size=4_000, block_bytes=20_000),
        SimilarityConfig(block_bytes=20_000, fan_out=4),
    ],
)
def test_clusters_match_brute_force_regardless_of_tiling(spark, similarity):
    rows = make_duplicate_clusters()
    expected = cluster_brute_force(rows)
    actual = cluster_near_duplicates(documents(spark, rows), similarity).collect()
    sizes = Counter(expected.values())
    assert sorted(actual) == [
        (doc_id, label, sizes[label]) for doc_id, label in expected.items()
    ]
    assert {1, 26, 70} <= set(sizes.values())


def test_detects_small_and_large_clusters_and_downweights_boilerplate(spark):
    def make_near_duplicates(seed, size):
        original = words(seed, 200)
        return [[*original[:100], f"edit{n}", *original[101:]] for n in range(size)]

    footer = words("footer", 40)
    pages = [words(n, 100) + footer for n in range(100)]
    texts = [
        *make_near_duplicates("few", 3),
        *make_near_duplicates("many", 400),
        *pages,
        words(0, 100),
    ]
    actual = cluster_near_duplicates(
        documents(spark, enumerate(map(" ".join, texts)))
    ).collect()
    assert [row.class_id for row in sorted(actual)] == [
        *[0] * 3,
        *[3] * 400,
        *range(403, 503),
        403,
    ]


@pytest.mark.parametrize("tile_size", [8, 1_000])
def test_links_similar_members_that_do_not_match_bucket_leader(spark, tile_size):
    keys_by_node = {bytes([n, copy]): [9, 10 + n] for n in range(9) for copy in (0, 1)}
    keys_by_node[b"leader"] = [1, 2]
    vectors = table(
        spark,
        [
            (n, 2.0, 2.0 + 0.1 * (n != b"leader"), 2, keys, [1, 1], [0])
            for n, keys in keys_by_node.items()
        ],
        "node binary, shared double, total double, size long, keys array<long>, "
        "weights array<float>, buckets array<long>",
    )
    leader_pairs = pair_with_bucket_leaders(vectors)
    empty_components = table(spark, [], "node binary, root binary")
    assert find_leader_links(leader_pairs, vectors, 0.8).isEmpty()
    links = find_cross_component_links(
        leader_pairs, vectors, empty_components, 0.8, tile_size
    ).collect()
    assert sorted(map(sorted, links)) == [
        [bytes([n, 0]), bytes([n, 1])] for n in range(9)
    ]


def test_tiles_cover_all_candidate_pairs_and_prune_non_candidates(spark):
    rng = Random(0)
    candidates = [(0, n, 10, rng.randrange(LEVELS), min(n, 150)) for n in range(300)]
    non_candidates = [(1, n, 10, LEVELS // 2 + n % 9, n) for n in range(300, 9_000)]
    members = table(
        spark,
        candidates + non_candidates,
        "bucket int, node int, size int, level int, family int",
    )
    tiles = defaultdict(set)
    for row in assign_tiles(members, tile_size=100).collect():
        tiles[row.node].add((row.left, row.right))
    for (_, a, _, level_a, component_a), (
        _,
        b,
        _,
        level_b,
        component_b,
    ) in combinations(candidates, 2):
        assert (
            tiles[a] & tiles[b]
            or component_a == component_b
            or level_a + level_b >= LEVELS
        )
    assert max(tiles) < 300


def test_assigns_every_edge_case_row_to_a_cluster(spark):
    rows = [*EDGE_CASE_DOCUMENTS, (9, f"A new start. {VERY_LONG_TEXT}"), (10, "?! 12")]
    actual = cluster_near_duplicates(documents(spark, rows)).collect()
    singletons = [(doc_id, doc_id, 1) for doc_id in (None, 3, 7, 7, -(2**63))]
    pairs = [(4, 4, 2), (10, 4, 2), (5, 5, 2), (9, 5, 2), (6, 6, 2), (6, 6, 2)]
    assert Counter(actual) == Counter(
        [*singletons, *pairs, (None, 1, 3), (1, 1, 3), (2, 1, 3)]
    )


def test_keeps_one_row_per_cluster_and_preserves_schema(spark):
    docs = documents(spark, EDGE_CASE_DOCUMENTS)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = set(EDGE_CASE_DOCUMENTS) - {(None, None), (2, "")}
    assert Counter(deduplicated.select("doc_id", "text").collect()) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
