"""A quality classifier based on NBSVM, an SVM with naive Bayes features (Wang and Manning, 2012).

Each hashed n-gram indicator is scaled by its log-count ratio between the two classes, and a
linear model with hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008). Features
are n-grams of words and of word shapes, which generalize to out-of-vocabulary words. Each shard
of the labelled texts is fitted in its own task and the parameters are averaged. Margins are
calibrated to probabilities by Platt scaling on held-out texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm import counting
from gridledger.llm.arrays import (
    sizes_to_offsets,
    mix64,
    pack_owner_keys,
    unpack_owner_keys,
    sum_by_key,
    text_chunks,
)
from gridledger.llm.corpus import sanitize_text
from gridledger.llm.summing import sum_over_partitions
from gridledger.llm.words import (
    WHITESPACE_CASED_TRANSLATION,
    TokenizedTexts,
    hash_ngrams,
)
from gridledger.sinks.scratch import materialize, scratch_scope

WORD_NGRAMS, SHAPE_NGRAMS = (1, 2), (1, 2, 3)
SHARD_BYTES = 2**24
CALIBRATION_FOLDS = 5

# Bin width and clipping bound of the margin histogram used for calibration.
MARGIN_STEP, MARGIN_LIMIT = 0.01, 10.0

# Character class per byte: uppercase, other letter or digit. ASCII punctuation maps to itself.
CHAR_CLASSES = np.array(
    [
        ord(
            "a"
            if c > "\x7f" or c.islower()
            else "A" if c.isupper() else "0" if c.isdigit() else c
        )
        for c in map(chr, range(256))
    ],
    np.uint8,
)


@dataclass(frozen=True)
class QualityModel:
    """Parameters of a calibrated NBSVM.

    `ratios` scale the binary features, `weights` and `bias` define the margin, and `slope` and
    `offset` convert the margin to log-odds.
    """

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    offset: float = 0.0

    def margins(self, texts: pa.Array) -> np.ndarray:
        doc_idx, features, values = scaled_features(texts, self.ratios)
        return (
            np.bincount(doc_idx, values * self.weights[features], len(texts))
            + self.bias
        )


def _hash_word_shapes(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's shape.

    A shape consists of the character classes of the first byte and last two bytes, the log2
    length bucket, and whether the word repeats the previous one.
    """
    shapes = np.zeros((len(hashes), 8), np.uint8)
    last_pos = words.starts + words.lengths - 1
    for column, positions in enumerate((words.starts, last_pos - 1, last_pos)):
        shapes[:, column] = CHAR_CLASSES[words.data[positions]]
    shapes[:, 3] = np.log2(words.lengths)
    shapes[1:, 4] = hashes[1:] == hashes[:-1]
    shapes[words.bounds[:-1][words.counts > 0], 4] = False
    return mix64(shapes.view(np.uint64).ravel())


def extract_binary_features(
    texts: pa.Array, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document indices and feature ids of each text's distinct features.

    Word n-grams hash to the lower half of the feature space, and shape n-grams to the upper half.
    """
    words = TokenizedTexts(texts, WHITESPACE_CASED_TRANSLATION)
    half = np.uint64(n_features // 2)
    hashes, packed_keys = words.hashes(), []
    groups = (hashes, WORD_NGRAMS, np.uint64(0)), (
        _hash_word_shapes(words, hashes),
        SHAPE_NGRAMS,
        half,
    )
    for tokens, sizes, offset in groups:
        for doc_idx, ngrams in (
            hash_ngrams(tokens, words.counts, size) for size in sizes
        ):
            packed_keys.append(
                pack_owner_keys(doc_idx, offset + (ngrams & (half - np.uint64(1))))
            )
    return unpack_owner_keys(sum_by_key(np.concatenate(packed_keys))[0])


def scaled_features(
    texts: pa.Array, ratios: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as document indices, feature ids and values.

    Values are log-count ratios, with each text's word and shape vectors clipped to unit L2 norm.
    """
    doc_idx, features = extract_binary_features(texts, len(ratios))
    values = ratios[features]
    group_ids = 2 * doc_idx + (features >= len(ratios) // 2)
    norms = np.sqrt(np.maximum(np.bincount(group_ids, values * values), 1)).astype(
        np.float32
    )
    return doc_idx, features, values / norms[group_ids]


def log_count_ratios(counts: np.ndarray, min_doc_freq: int = 3) -> np.ndarray:
    """Compute log-count ratios from each feature's document frequency in the bad and good classes.

    Features in fewer than `min_doc_freq` texts get 0. Smoothing is proportional to the class
    totals, so a feature with no evidence also has a log ratio of 0.
    """
    class_shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    log_bad, log_good = np.log(counts / class_shares + 2)
    return np.where(counts.sum(axis=0) >= min_doc_freq, log_good - log_bad, 0).astype(
        np.float32
    )


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_features: int,
    cost: float,
    max_epochs: int = 40,
    tolerance: float = 0.05,
) -> np.ndarray:
    """Fit a linear SVM and return its weights followed by the bias.

    Minimizes half the squared L2 norm of the weights and bias plus `cost` times the hinge loss.
    Each row holds its distinct feature ids and their values. Labels are +1 or -1.
    """
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    duals = np.zeros(len(rows))
    hessian_diag = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_violation = 0.0
        for i in rng.permutation(len(rows)):
            features, values = rows[i]
            gradient = labels[i] * (weights[features] @ values + bias) - 1
            delta = (
                min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost) - duals[i]
            )
            if delta:
                duals[i] += delta
                weights[features] += np.float32(delta * labels[i]) * values
                bias += delta * labels[i]
                max_violation = max(max_violation, abs(delta) * hessian_diag[i])
        if max_violation < tolerance:
            break
    return np.append(weights, np.float32(bias))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_labels: int = 50_000,
    feature_bits: int = 20,
    cost: float = 1.0,
) -> QualityModel:
    """Train on the full texts of at most `max_labels` labelled ids, sampled by hash.

    `labels` has `doc_id` and `quality` (1 or 0). Multiple labels for an id are resolved by majority
    vote, with ties going to 1. Null ids, null labels and labels without a document are dropped.
    Null text is treated as empty, and examples are deduplicated by text and label. With no labels,
    the model scores everything 0.5.
    """
    n_features = 2**feature_bits
    sample = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.avg("quality") >= 0.5).alias("is_good"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    with scratch_scope():
        labelled = materialize(
            texts.join(F.broadcast(sample), "doc_id").drop("doc_id").distinct()
        )
        is_held_out = F.pmod(F.xxhash64("text"), CALIBRATION_FOLDS) == 0
        train_set = labelled.filter(~is_held_out)
        ratios = log_count_ratios(_class_counts(train_set, n_features))
        model = _fit_averaged_model(train_set, ratios, cost)
        return _calibrate(model, labelled.filter(is_held_out))


def _labelled_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        is_good = batch["is_good"].to_numpy(zero_copy_only=False)
        yield from (
            (batch["text"][chunk], is_good[chunk])
            for chunk in text_chunks(batch["text"])
        )


def _class_counts(labelled: DataFrame, n_features: int) -> np.ndarray:
    def count_features(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(2 * n_features, np.int32)
        for texts, is_good in _labelled_chunks(batches):
            doc_idx, features = extract_binary_features(texts, n_features)
            np.add.at(counts, features + n_features * is_good[doc_idx], np.int32(1))
        return counts

    return sum_over_partitions(labelled, count_features, (2, n_features), np.int32)


def _fit_averaged_model(
    labelled: DataFrame, ratios: np.ndarray, cost: float
) -> QualityModel:
    def fit_shard(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        rows, labels = [], []
        for texts, is_good in _labelled_chunks(batches):
            doc_idx, features, values = scaled_features(texts, ratios)
            nonzero = np.flatnonzero(values)
            offsets = sizes_to_offsets(
                np.bincount(doc_idx[nonzero], minlength=len(texts))
            )[1:-1]
            rows += zip(
                np.split(features[nonzero], offsets), np.split(values[nonzero], offsets)
            )
            labels += np.where(is_good, 1.0, -1.0).tolist()
        params = dual_coordinate_descent(rows, np.array(labels), len(ratios), cost)
        return np.append(params, np.float32(1)) * len(rows)

    shards = labelled.repartition(
        counting.estimate_shard_count(labelled, SHARD_BYTES), "text"
    )
    weighted_sum = sum_over_partitions(
        shards.sortWithinPartitions(F.xxhash64("text"), "is_good"),
        fit_shard,
        (len(ratios) + 2,),
    )
    mean_params = weighted_sum[:-1] / max(weighted_sum[-1], 1)
    return QualityModel(ratios, mean_params[:-1], float(mean_params[-1]))


def _calibrate(model: QualityModel, labelled: DataFrame) -> QualityModel:
    """Fit the slope and offset by logistic regression, weakly regularized toward their defaults."""
    margin = _margin(labelled.sparkSession, model)
    clipped = F.least(F.greatest(margin, F.lit(-MARGIN_LIMIT)), F.lit(MARGIN_LIMIT))
    bins = labelled.select(
        F.round(clipped / MARGIN_STEP).alias("bin"), "is_good"
    ).groupBy("bin")
    hist = np.array(
        bins.agg(F.count("*"), F.count_if("is_good")).collect(), float
    ).reshape(-1, 3)
    design, (n_texts, n_good) = np.vander(hist[:, 0] * MARGIN_STEP, 2), hist.T[1:]
    params = prior = np.array([model.slope, model.offset])
    # Using an upper bound on the Hessian prevents overshooting, even if the classes are separable.
    hessian_bound = (design.T * n_texts / 4) @ design + 0.1 * np.eye(2)
    for _ in range(5000):
        expected = n_texts * (1 + np.tanh(design @ params / 2)) / 2
        gradient = design.T @ (expected - n_good) + 0.1 * (params - prior)
        params = params - np.linalg.solve(hessian_bound, gradient)
    return replace(
        model, slope=max(float(params[0]), MARGIN_STEP), offset=float(params[1])
    )


def _margin(spark: SparkSession, model: QualityModel) -> Column:
    params_bc = spark.sparkContext.broadcast((model.ratios, model.weights, model.bias))

    @F.arrow_udf("double")
    def margin_udf(texts: pa.Array) -> pa.Array:
        margins = QualityModel(*params_bc.value).margins
        return pa.array(
            np.concatenate([margins(texts[chunk]) for chunk in text_chunks(texts)])
        )

    return margin_udf(sanitize_text())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability of label 1 given its full text.

    Null text is treated as empty, and empty text is scored by the bias. Null ids and duplicate
    rows are preserved, and other columns are ignored. Does not shuffle.
    """
    log_odds = model.slope * _margin(docs.sparkSession, model) + model.offset
    return docs.select("doc_id", (1 / (1 + F.exp(-log_odds))).alias("score"))
