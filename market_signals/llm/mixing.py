"""Resample a corpus to target domain weights using soft domain assignments.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the
domains. Accelerated projected gradient descent then fits a sampling rate per document, by least
squares between the expected token totals of the domains and their targets. Every step is one
aggregation over the documents; only one value per domain is collected to the driver.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from string import punctuation
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from market_signals.functions import quoted
from market_signals.llm.joins import annotated
from market_signals.llm.texts import drop_null_ids, select_id_and_text
from market_signals.session import materialize

log = logging.getLogger(__name__)

MAX_LABELLED = 20_000

# Stop fitting once every domain is within this fraction of the total mix size of its target.
TOLERANCE = 1e-3

# Stop short of the targets once the squared step norm is at most this fraction of the loss.
_CONVERGENCE_THRESHOLD = 1e-5

# Number of hashed word features, which bounds the size of the broadcast model.
_NUM_FEATURES = 1 << 18

# Naive Bayes is overconfident on long texts, so cap each text's evidence at this many words.
_EVIDENCE_WORDS = 5

# Maximum number of groups whose median rate is used in resampling; all others default to 1.
_MAX_DEFAULT_RATES = 256


class RateFit(NamedTuple):
    """The fitted ``rate`` expression and the largest target error as a fraction of the mix."""

    rate: Column
    error: float


def compute_mixing_rates(
    documents: DataFrame,
    labelled: DataFrame,
    weights: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float | None = None,
    max_labelled: int = MAX_LABELLED,
    seed: int = 0,
) -> DataFrame:
    """Compute ``n_tokens``, top ``domain``, ``posteriors``, ``rate`` and ``n_copies`` per document.

    ``labelled`` maps ``doc_id`` to ``domain``; the classifier trains on a hash-based sample of at
    most ``max_labelled`` rows. The mix has ``budget`` times the corpus's whitespace tokens, split
    by ``weights`` among the domains with at least one labelled word. Rates are non-negative and
    capped at ``max_rate``, if given. Infeasible targets are approximated, and ``mix_error`` reports
    the largest error as a fraction of the mix. ``n_copies`` is the rate, stochastically rounded
    using a hash of ``seed`` and the id.

    Null and blank texts have no tokens and rate 0. Without usable labels there are no domains and
    all other documents get the same rate. Rows that share a ``doc_id`` are treated as one document
    with their tokens combined. Rows with a null id are dropped, other columns and null labels are
    ignored, and empty input returns no rows. Ties between domains are broken by name.
    """
    if budget < 0 or not sum(weights.values()) > 0 or min(weights.values()) < 0:
        raise ValueError(
            "The budget and the weights cannot be negative, nor all weights zero"
        )
    texts = select_id_and_text(documents)
    domains, posteriors = _predict_domain_posteriors(
        texts, labelled, sorted(weights), max_labelled
    )
    posteriors = materialize(posteriors, "domain-posteriors")
    rate, error = fit_rates(
        posteriors, [weights[name] for name in domains], budget, max_rate
    )
    domain_names = F.lit(domains).cast("ARRAY<STRING>")
    top_index = F.array_position("shares", F.array_max("shares")).cast("int") - 1
    return posteriors.select(
        "doc_id",
        "n_tokens",
        F.get(domain_names, top_index).alias("domain"),
        F.map_from_arrays(domain_names, "shares").alias("posteriors"),
        F.when(F.col("n_tokens") > 0, rate).otherwise(0.0).alias("rate"),
    ).withColumns(
        {"n_copies": _sample_copy_count(F.col("rate"), seed), "mix_error": F.lit(error)}
    )


def resample(
    documents: DataFrame, rates: DataFrame, alike: str | None = None, seed: int = 0
) -> DataFrame:
    """Repeat each row, with all its columns, according to its ``n_copies`` in ``rates``.

    Joining all rates back would shuffle every text. Instead each row estimates its copy count
    locally, from the ``seed`` used for the rates and the median rate of the documents with the same
    value in the ``alike`` column. Only documents with a wrong estimate are looked up. A poor
    grouping column or a different seed causes more lookups, but never changes the result.

    Rows without a ``doc_id`` or a rate are dropped. Rows that share an id get the same copy count.
    """
    group = F.xxhash64(quoted(alike)) if alike else F.lit(0)
    rows = drop_null_ids(documents).select(
        "doc_id", group.alias("group"), F.struct("*").alias("row")
    )
    id_rates = rows.drop("row").distinct().join(rates, "doc_id", "left")
    id_rates = materialize(
        id_rates.select("doc_id", "group", "rate", "n_copies").fillna(0), "rated-ids"
    )
    estimate = _sample_copy_count(_group_median_rate(id_rates), seed)
    overrides = (
        id_rates.filter(estimate != F.col("n_copies"))
        .select("doc_id", "n_copies")
        .distinct()
    )
    n_copies = F.coalesce("n_copies", estimate).cast("int")
    return annotated(rows, overrides).select(F.inline(F.array_repeat("row", n_copies)))


def _group_median_rate(id_rates: DataFrame) -> Column:
    """Build an expression for the median rate of a row's ``group``."""
    groups = id_rates.groupBy("group").agg(
        F.percentile_approx("rate", 0.5), F.count("*").alias("n")
    )
    largest_groups = groups.orderBy(F.desc("n"), "group").take(_MAX_DEFAULT_RATES)
    cases = " ".join(
        f"WHEN {group}L THEN {median}D" for group, median, _ in largest_groups
    )
    return F.expr(f"CASE group {cases} ELSE 1D END" if cases else "1D")


def _sample_copy_count(rate: Column, seed: int) -> Column:
    """Stochastically round the rate using a hash of the seed and the row's ``doc_id``."""
    id_hash = F.xxhash64(F.col("doc_id").cast("long"), F.lit(seed))
    return F.floor(rate + F.shiftrightunsigned(id_hash, 11) / 2.0**53)


def fit_rates(
    posteriors: DataFrame,
    weights: Sequence[float],
    budget: float,
    max_rate: float | None = None,
) -> RateFit:
    """Fit rates to the ``n_tokens`` and domain ``shares`` in ``posteriors`` until convergence.

    Each domain's squared error is normalised by its available tokens, and each document's gradient
    by its own token count. That bounds the curvature by 1, so a unit step always descends.
    Overlapping domains make the problem ill-conditioned, so steps use Nesterov momentum, which is
    restarted whenever the loss increases.
    """
    upper_bound = math.inf if max_rate is None else float(max_rate)
    start, steps = float(min(budget, upper_bound)), []
    available, _ = _expected_tokens(
        posteriors, _replay_gradient_steps([], 1.0, math.inf), len(weights)
    )
    if not sum(available) or not sum(weights) or not budget:
        return RateFit(F.lit(start), 0.0)
    targets = [budget * sum(available) * weight / sum(weights) for weight in weights]

    def residuals(totals: Sequence[float]) -> list[float]:
        return [
            (a - b) / max(tokens, 1) for a, b, tokens in zip(totals, targets, available)
        ]

    def loss(totals: Sequence[float]) -> float:
        return sum(
            error**2 * max(tokens, 1)
            for error, tokens in zip(residuals(totals), available)
        )

    totals = prev_totals = [start * tokens for tokens in available]
    steps_since_restart, step_norm_sq = 0, math.inf
    while (
        max_error := max(abs(a - b) for a, b in zip(totals, targets)) / sum(targets)
    ) > TOLERANCE:
        if step_norm_sq <= _CONVERGENCE_THRESHOLD * loss(totals):
            log.warning(
                "The closest mix found has %s tokens; the targets are %s",
                totals,
                targets,
            )
            break
        steps_since_restart = (
            1 if loss(totals) > loss(prev_totals) else steps_since_restart + 1
        )
        momentum = (steps_since_restart - 1) / (steps_since_restart + 2)
        lookahead = [
            curr + momentum * (curr - prev) for curr, prev in zip(totals, prev_totals)
        ]
        # Round to mask floating-point differences caused by the summation order across tasks.
        steps.append([momentum, *(round(error, 7) for error in residuals(lookahead))])
        prev_totals = totals
        totals, step_norm_sq = _expected_tokens(
            posteriors, _replay_gradient_steps(steps, start, upper_bound), len(weights)
        )
    return RateFit(
        _replay_gradient_steps(steps, start, upper_bound)["rate"], round(max_error, 7)
    )


def _replay_gradient_steps(
    steps: list[list[float]], start: float, upper_bound: float
) -> Column:
    """Replay the gradient steps per document, which is cheaper than storing rates after each step.

    Each step holds its momentum followed by each domain's residual. The resulting struct has the
    current ``rate``, the previous rate (``before``), and the lookahead point (``ahead``) from which
    the last step was taken.
    """

    def apply_step(state: Column, step: Column) -> Column:
        lookahead = state["rate"] + step[0] * (state["rate"] - state["before"])
        gradient = _array_sum(
            F.transform("shares", lambda share, i: share * step[i + 1])
        )
        rate = F.least(F.greatest(lookahead - gradient, F.lit(0.0)), F.lit(upper_bound))
        return F.struct(
            rate.alias("rate"), state["rate"].alias("before"), lookahead.alias("ahead")
        )

    initial_state = F.struct(
        *(F.lit(start).alias(name) for name in ("rate", "before", "ahead"))
    )
    steps_sql = ", ".join(
        f"array({', '.join(f'{value}D' for value in step)})" for step in steps
    )
    history = F.expr(f"CAST(array({steps_sql}) AS ARRAY<ARRAY<DOUBLE>>)")
    return F.aggregate(history, initial_state, apply_step)


def _expected_tokens(
    posteriors: DataFrame, optimizer_state: Column, n_domains: int
) -> tuple[list[float], float]:
    """Return each domain's expected tokens at these rates and the squared norm of the last step."""
    states = posteriors.select("shares", "n_tokens", F.inline(F.array(optimizer_state)))
    terms = [*(f"rate * shares[{i}]" for i in range(n_domains)), "pow(rate - ahead, 2)"]
    *totals, step_norm_sq = states.selectExpr(
        *(f"nvl(sum(n_tokens * {t}), 0)" for t in terms)
    ).first()
    return totals, step_norm_sq


def _predict_domain_posteriors(
    texts: DataFrame, labelled: DataFrame, target_domains: list[str], max_labelled: int
) -> tuple[list[str], DataFrame]:
    """Return the domains with training data, and each document's ``n_tokens`` and ``shares``."""
    sample = (
        labelled.select("doc_id", F.col("domain").cast("string").alias("domain"))
        .filter(F.col("domain").isin(target_domains))
        .join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "domain")
        .limit(max_labelled)
    )
    examples = _hash_word_features(
        texts.join(F.broadcast(sample), "doc_id"), "domain"
    ).dropna()
    counts = materialize(examples.groupBy("feature", "domain").count(), "domain-words")
    domain_sizes = dict(sorted(counts.groupBy("domain").sum("count").collect()))

    def log_likelihood(domain: str, feature_count: Column) -> Column:
        return F.log(
            (
                F.coalesce(feature_count, F.lit(0)) / domain_sizes[domain]
                + 0.1 / _NUM_FEATURES
            )
            / 1.1
        )

    columns = {domain: f"evidence_{i}" for i, domain in enumerate(domain_sizes)}
    feature_counts = {
        domain: F.sum(F.when(F.col("domain") == domain, F.col("count")))
        for domain in domain_sizes
    }
    model = counts.groupBy("feature").agg(
        F.lit(True).alias("is_known"),
        *(
            log_likelihood(domain, feature_counts[domain]).alias(name)
            for domain, name in columns.items()
        ),
    )
    evidence = (
        _hash_word_features(texts, "doc_id")
        .join(F.broadcast(model), "feature", "left")
        .groupBy("doc_id")
        .agg(
            F.count("feature").alias("n_tokens"),
            F.count("is_known").alias("n_known"),
            *(
                F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
                for name in columns.values()
            ),
        )
    )
    temperature = F.greatest(F.col("n_known") / _EVIDENCE_WORDS, F.lit(1.0))
    scores = [
        domain_sizes[domain] * F.exp(F.col(name) / temperature)
        for domain, name in columns.items()
    ]
    shares = F.array(*(F.round(score / sum(scores), 9) for score in scores)).cast(
        "ARRAY<DOUBLE>"
    )
    return list(domain_sizes), evidence.select(
        "doc_id", "n_tokens", shares.alias("shares")
    )


def _hash_word_features(texts: DataFrame, key_col: str) -> DataFrame:
    """Explode texts into one hashed ``feature`` per word; a blank text still yields a null row."""
    normalized = F.lower("text")
    for whitespace in "\t\n\v\f\r":
        normalized = F.replace(normalized, F.lit(whitespace), F.lit(" "))
    word = F.col("word")
    stripped = F.rtrim(word, F.lit(punctuation))
    feature = F.when(word != "", F.hash(stripped).bitwiseAND(_NUM_FEATURES - 1))
    words = texts.select(key_col, F.explode(F.split(normalized, " ")).alias("word"))
    return words.select(key_col, feature.alias("feature"))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
