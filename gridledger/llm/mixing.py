"""Resample a corpus to match target domain weights using soft domain assignments.

A naive Bayes classifier trained on a labelled table gives each document a posterior over the
domains. Projected gradient descent then fits one non-negative sampling rate per document, so that
each domain's expected token count matches its target in the least-squares sense. Only DataFrame
functions are used, and only a few aggregates per domain are collected to the driver.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.corpus import ROW_KEY, pack_rows, row_key, sanitize_text
from gridledger.sinks.scratch import materialize

log = logging.getLogger(__name__)

MAX_DOMAINS = 64
WORD_BUCKETS = 2**16
SMOOTHING = 0.5
CHECKPOINT_INTERVAL = 8
# Stop early if the domain shares change by less than the tolerance over this many steps.
PATIENCE = 4


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes model. `evidence` has a row per word `bucket` and a `d<n>` column per domain."""

    domains: list[str]
    log_priors: list[float]
    evidence: DataFrame

    @property
    def columns(self) -> list[str]:
        return [f"d{i}" for i in range(len(self.domains))]


@dataclass(frozen=True)
class MixtureConfig:
    """Target mixture and optimizer settings.

    Attributes:
        weights: relative token share of each domain, on any scale. Omitted domains get zero
            weight. Defaults to equal shares.
        size: target token count, as a multiple of the corpus token count.
        max_rate: maximum expected number of copies of a document. Unlimited by default, so that
            even a very small domain can reach its target share.
        tolerance: fitting stops when every share is this close to its target, or stops changing.
    """

    weights: Mapping[str, float] | None = None
    size: float = 1.0
    max_rate: float = math.inf
    tolerance: float = 1e-4
    max_steps: int = 200


def _split_words() -> Column:
    """Split on spaces, tabs and line breaks. The array is never empty, but its strings may be."""
    text = sanitize_text()
    for separator in "\t\n\r":
        text = F.replace(text, F.lit(separator), F.lit(" "))
    return F.split(text, " ")


def _bucket(word_col: str) -> Column:
    return F.when(F.col(word_col) != "", F.pmod(F.xxhash64(word_col), WORD_BUCKETS))


def train_domain_classifier(
    labelled_docs: DataFrame, label_col: str = "domain"
) -> DomainClassifier:
    """Train on hashed word counts from all full texts, grouped by a label such as source or language.

    Rows with a null label or no words are ignored, so an empty table yields no domains. Duplicate
    rows are counted. To bound model size, more than `MAX_DOMAINS` labels raise `ValueError`.
    """
    counts = materialize(
        labelled_docs.select(
            F.col(label_col).cast("string").alias("domain"),
            F.explode_outer(_split_words()),
        )
        .groupBy("domain", _bucket("col").alias("bucket"))
        .count()
        .dropna()
    )
    sizes = dict(
        counts.groupBy("domain").sum("count").orderBy("domain").take(MAX_DOMAINS + 1)
    )
    if len(sizes) > MAX_DOMAINS:
        raise ValueError(f"{label_col} has more than {MAX_DOMAINS} values")

    def log_likelihood(domain: str) -> Column:
        domain_count = F.sum(
            F.when(F.col("domain") == domain, F.col("count")).otherwise(0)
        )
        corpus_frequency = F.sum("count") / sum(sizes.values())
        # Smooth toward the corpus frequency so large and small domains are smoothed equally.
        return F.log(domain_count / sizes[domain] + SMOOTHING * corpus_frequency)

    columns = [log_likelihood(domain).alias(f"d{i}") for i, domain in enumerate(sizes)]
    log_likelihoods = (
        counts.groupBy("bucket")
        .agg(F.sum("count").alias("count"), *columns)
        .drop("count")
    )
    log_priors = [math.log(size / sum(sizes.values())) for size in sizes.values()]
    return DomainClassifier(list(sizes), log_priors, log_likelihoods)


def _compute_posteriors(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Return `n_rows`, `n_tokens` per row, and a posterior column per domain for each row key.

    Words are not independent, so log-likelihoods are divided by the square root of the word count.
    """
    columns = classifier.columns
    totals = (
        docs.select(*row_key(), _split_words().alias("words"))
        .select(*ROW_KEY, F.posexplode_outer("words"))
        .withColumn("bucket", _bucket("col"))
        .join(F.broadcast(classifier.evidence), "bucket", "left")
        .groupBy(*ROW_KEY)
        .agg(
            F.count_if(F.col("pos") == 0).alias("n_rows"),
            F.count("bucket").alias("n_words"),
            *(F.sum(F.coalesce(name, F.lit(0.0))).alias(name) for name in columns),
        )
    )
    n_tokens = (F.col("n_words") / F.col("n_rows")).cast("long")
    damping = F.col("n_rows") * F.sqrt(F.greatest(n_tokens, F.lit(1)))
    logits = {
        name: F.col(name) / damping + prior
        for name, prior in zip(columns, classifier.log_priors)
    }
    return (
        totals.withColumns({"n_tokens": n_tokens, **logits})
        .withColumn("top", F.array_max(F.array(F.lit(-math.inf), *columns)))
        .withColumns({name: F.exp(F.col(name) - F.col("top")) for name in columns})
        .withColumn("odds", sum(map(F.col, columns), F.lit(0.0)))
        .withColumns({name: F.col(name) / F.col("odds") for name in columns})
        .select(*ROW_KEY, "n_rows", "n_tokens", *columns)
    )


def fit_sampling_rates(
    posteriors: DataFrame,
    columns: Sequence[str],
    targets: Sequence[float],
    config: MixtureConfig,
) -> DataFrame:
    """Add a fitted `rate` column to rows with `n_rows`, `n_tokens` and posteriors in `columns`.

    `targets` gives each domain's target token count as a fraction of the corpus. Rates start
    uniform. Each iteration computes the expected totals in one aggregation, takes a gradient step
    with Nesterov momentum, and clips the rates to their bounds. Each domain's squared error is
    weighted by its inverse size, which keeps a step size of one stable. Infeasible targets yield
    the closest feasible mixture.
    """
    tokens = F.col("n_rows") * F.col("n_tokens")
    rate = F.col("rate")
    shares = [
        F.try_divide(F.sum(tokens * rate * F.col(name)), F.sum(tokens))
        for name in columns
    ]
    initial_rate = float(min(config.size, config.max_rate))
    rates = posteriors.withColumns(
        {"rate": F.lit(initial_rate), "former_rate": F.lit(initial_rate)}
    )
    history = [rates.agg(*shares).first() if columns else [None]] * 2
    if history[0][0] is None:
        return rates.drop("former_rate")
    sizes = [max(share / initial_rate, config.tolerance) for share in history[0]]
    momentum_steps = 0
    for step in range(1, config.max_steps + 1):
        momentum = momentum_steps / (momentum_steps + 3)
        lookahead = [
            curr + momentum * (curr - prev) for prev, curr in zip(*history[-2:])
        ]
        residuals = [
            (target - share) / size
            for target, share, size in zip(targets, lookahead, sizes)
        ]
        next_rate = (1 + momentum) * rate - momentum * F.col("former_rate")
        next_rate += sum(
            F.col(name) * residual for name, residual in zip(columns, residuals)
        )
        clipped_rate = F.least(
            F.greatest(next_rate, F.lit(0.0)), F.lit(config.max_rate)
        )
        rates = rates.withColumns({"rate": clipped_rate, "former_rate": rate})
        if step % CHECKPOINT_INTERVAL == 0:
            rates = materialize(rates)
        history.append(rates.agg(*shares).first())
        if _max_abs_difference(history[-1], targets) < config.tolerance:
            return rates.drop("former_rate")
        if (
            step > PATIENCE
            and _max_abs_difference(history[-1], history[-1 - PATIENCE])
            < config.tolerance
        ):
            break
        # Adaptive restart: reset momentum as soon as the loss stops decreasing.
        prev_loss, curr_loss = (
            _loss(achieved, targets, sizes) for achieved in history[-2:]
        )
        momentum_steps = momentum_steps + 1 if curr_loss < prev_loss else 0
    log.warning(
        "the mixture reaches %s instead of %s", list(history[-1]), list(targets)
    )
    return rates.drop("former_rate")


def _max_abs_difference(left: Sequence[float], right: Sequence[float]) -> float:
    return max(abs(a - b) for a, b in zip(left, right))


def _loss(
    shares: Sequence[float], targets: Sequence[float], sizes: Sequence[float]
) -> float:
    return sum(
        (share - target) ** 2 / size
        for share, target, size in zip(shares, targets, sizes)
    )


def _compute_target_shares(
    classifier: DomainClassifier, config: MixtureConfig
) -> list[float]:
    weights = (
        dict.fromkeys(classifier.domains, 1.0)
        if config.weights is None
        else config.weights
    )
    if unknown := weights.keys() - set(classifier.domains):
        raise ValueError(f"no labelled text has the domains {sorted(unknown)}")
    all_weights_zero = classifier.domains and not any(weights.values())
    if config.size <= 0 or all_weights_zero or min(weights.values(), default=0) < 0:
        raise ValueError(
            "the size and some weight must be positive, and no weight negative"
        )
    return [
        config.size * weights.get(d, 0) / sum(weights.values())
        for d in classifier.domains
    ]


def _build_sampling_plan(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    targets = _compute_target_shares(classifier, config)
    posteriors = materialize(_compute_posteriors(docs, classifier))
    rates = fit_sampling_rates(posteriors, classifier.columns, targets, config)
    uniform_draw = F.pmod(F.xxhash64(*ROW_KEY), 2**32) / 2**32
    return pack_rows(docs).join(
        rates.withColumn("copies", F.floor(F.col("rate") + uniform_draw)), ROW_KEY
    )


def plan_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    config: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_tokens` (words), `posterior` by domain, `rate` and `copies` for each row.

    `copies` is the rate after unbiased stochastic rounding, seeded by a hash of the ID and text.
    Duplicate rows are all counted and get the same result. Null text is treated as empty, and the
    posterior of an empty text is the prior. With no domains or no tokens, all rates equal
    `config.size`. Null IDs are passed through, and other columns are ignored.
    """
    domain_columns = zip(classifier.domains, classifier.columns)
    posterior = F.create_map(
        *(expr for d, name in domain_columns for expr in (F.lit(d), F.col(name)))
    )
    return _build_sampling_plan(docs, classifier, config).select(
        "row.doc_id",
        "n_tokens",
        posterior.cast("map<string, double>").alias("posterior"),
        "rate",
        "copies",
    )


def mix_documents(
    docs: DataFrame,
    classifier: DomainClassifier,
    config: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Emit each row `copies` times, as computed by `plan_mixture`, preserving all columns."""
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return (
        _build_sampling_plan(docs, classifier, config)
        .select("row", repeats)
        .select("row.*")
    )
