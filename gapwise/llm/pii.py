"""Weakly supervised PII detection that processes documents with built-in Spark functions only.

Regexes extract candidate spans, and regex, gazetteer and context labelers vote on them. Spark
counts each combination of votes and features across the corpus. From that small aggregate,
expectation-maximisation estimates each labeler's reliability, and the resulting soft labels train
a logistic regression span classifier. Spark then applies the classifier as a column expression.

No text is shuffled, and no intermediate step writes out PII.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    forall,
    get,
    inline,
    least,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from gapwise.llm.arrays import constant_array, let, prefix_scan
from gapwise.llm.corpus import null_to_empty
from gapwise.llm.pii_labelers import PII_TYPES, LABELERS, PiiType

_CONTEXT_CHARS = 48
_NUM_LENGTH_BUCKETS = 8

# Offsets of the one-hot feature groups. The vote features (three per labeler) come first.
_ABSTAIN_OFFSET = 3 * len(LABELERS)
_EMBEDDED_OFFSET = _ABSTAIN_OFFSET + 2
_LENGTH_OFFSET = _EMBEDDED_OFFSET + 2
_PII_TYPE_OFFSET = _LENGTH_OFFSET + _NUM_LENGTH_BUCKETS

# Prior on labeler reliability, and its strength as a pseudo-count of votes.
_PRIOR_RELIABILITY, _PRIOR_VOTES = 0.85, 20.0
_RELIABILITY_RANGE = (0.7, 0.99)
# Log odds assigned to a candidate when all labelers abstain.
_ABSTAIN_LOG_ODDS = -4.0
_L2_PENALTY = 2.0
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class SpanModel:
    """A fitted span model: ``reliabilities`` keyed by labeler name, and classifier ``weights``."""

    kinds: tuple[PiiType, ...]
    reliabilities: dict[str, float]
    weights: tuple[float, ...]


def fit_span_model(
    docs: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES
) -> SpanModel:
    """Fit a model on all candidate spans in ``text``, falling back to the priors if there are none.

    Collects one row per feature combination to the driver: fewer than 3,000 per PII type.
    """
    candidates = _with_hints(docs, pii_types).select(
        inline(_extract_candidates(pii_types))
    )
    feature_counts = candidates.groupBy("features", "votes", "certain").count()
    rows = sorted(feature_counts.collect())
    votes = np.array([row["votes"] for row in rows], float).reshape(-1, len(LABELERS))
    is_certain = np.array([row["certain"] for row in rows], bool)
    counts = np.array([row["count"] for row in rows], float)
    reliabilities = estimate_reliabilities(votes, is_certain, counts)

    design_matrix = np.zeros((len(rows), _PII_TYPE_OFFSET + len(pii_types)))
    for features, row in zip(design_matrix, rows):
        features[row["features"]] = 1
    prior_weights = np.zeros(design_matrix.shape[1])
    prior_weights[:_ABSTAIN_OFFSET] = np.outer(
        _log_odds(reliabilities), (-1, 0, 1)
    ).ravel()
    prior_weights[_ABSTAIN_OFFSET + 1] = _ABSTAIN_LOG_ODDS
    soft_labels = _posterior(votes, is_certain, reliabilities)
    weights = _fit_logistic(design_matrix, soft_labels, np.log1p(counts), prior_weights)
    reliability_by_labeler = dict(zip(LABELERS, reliabilities.tolist()))
    return SpanModel(tuple(pii_types), reliability_by_labeler, tuple(weights.tolist()))


def detect_pii(docs: DataFrame, model: SpanModel, threshold: float = 0.6) -> DataFrame:
    """Add a ``spans`` column with the PII found in the full ``text``; null text has no spans.

    Each span has a ``kind`` and code point offsets ``start`` and ``end`` (exclusive). It is either
    ``certain`` (matched by a deterministic rule) or has a ``probability`` of at least
    ``threshold``. Certain spans are always kept; others are dropped if contained in another span.
    Spans are sorted by kind, in the model's order, and then by start.
    """
    weights = constant_array(model.weights, "double")
    type_names = constant_array([pii_type.name for pii_type in model.kinds], "string")

    def score_candidate(candidate: Column) -> Column:
        log_odds = aggregate(
            candidate["features"], lit(0.0), lambda acc, i: acc + weights[i]
        )
        probability = when(candidate["certain"], 1.0).otherwise(
            1 / (1 + exp(-log_odds))
        )
        return struct(
            candidate["start"].alias("start"),
            (-candidate["end"]).alias("longest_first"),
            (~candidate["certain"]).alias("guessed"),
            candidate["kind"].alias("kind"),
            probability.alias("probability"),
        )

    def drop_nested_spans(spans: Column) -> Column:
        def filter_spans(running_min: Column) -> Column:
            def should_keep(span: Column, index: Column) -> Column:
                is_nested = get(running_min, index - 1) <= span["longest_first"]
                return ~(span["guessed"] & coalesce(is_nested, lit(False)))

            return F.filter(spans, should_keep)

        return let(prefix_scan(spans["longest_first"], least), filter_spans)

    def format_span(span: Column) -> Column:
        return struct(
            span["kind"].alias("kind"),
            span["start"].alias("start"),
            (-span["longest_first"]).alias("end"),
            (~span["guessed"]).alias("certain"),
            span["probability"].alias("probability"),
        )

    scored = transform(_extract_candidates(model.kinds), score_candidate)
    accepted = sort_array(
        F.filter(scored, lambda span: span["probability"] >= threshold)
    )
    sorted_spans = sort_array(transform(let(accepted, drop_nested_spans), format_span))
    spans = transform(
        sorted_spans, lambda span: span.withField("kind", type_names[span["kind"]])
    )
    return _with_hints(docs.drop("spans"), model.kinds).select(
        "row.*", spans.alias("spans")
    )


def estimate_reliabilities(
    votes: np.ndarray, is_certain: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy, excluding abstentions, by expectation-maximisation.

    Args:
        votes: one row per vote combination and one column per labeler.
        is_certain: mask of the rows that a deterministic rule labels as PII.
        counts: number of candidates with each combination.
    """
    # A single vote always agrees with itself, so it carries no signal and only slows convergence.
    informative_counts = counts * (is_certain | (np.count_nonzero(votes, axis=1) > 1))
    total_votes = _PRIOR_VOTES + informative_counts @ (votes != 0)
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    for _ in range(_MAX_ITERATIONS):
        pii_prob = _posterior(votes, is_certain, reliabilities)[:, None]
        correct_votes = informative_counts @ (
            (votes > 0) * pii_prob + (votes < 0) * (1 - pii_prob)
        )
        reliabilities = (
            _PRIOR_RELIABILITY * _PRIOR_VOTES + correct_votes
        ) / total_votes
        reliabilities = reliabilities.clip(*_RELIABILITY_RANGE)
    return reliabilities


def _posterior(
    votes: np.ndarray, is_certain: np.ndarray, reliabilities: np.ndarray
) -> np.ndarray:
    log_odds = np.where(
        votes.any(axis=1), votes @ _log_odds(reliabilities), _ABSTAIN_LOG_ODDS
    )
    return np.where(is_certain, 1.0, 1 / (1 + np.exp(-log_odds)))


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior_weights: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression on soft labels, with L2 regularisation towards ``prior_weights``."""
    hessian_bound = features.T @ (
        features * sample_weights[:, None]
    ) / 4 + _L2_PENALTY * np.eye(len(prior_weights))
    weights = prior_weights
    for _ in range(_MAX_ITERATIONS):
        errors = sample_weights * (1 / (1 + np.exp(-features @ weights)) - labels)
        gradient = features.T @ errors + _L2_PENALTY * (weights - prior_weights)
        weights = weights - np.linalg.solve(hessian_bound, gradient)
    return weights


def _distinct_hints(pii_types: Sequence[PiiType]) -> list[str]:
    return sorted({pii_type.hint for pii_type in pii_types})


def _with_hints(docs: DataFrame, pii_types: Sequence[PiiType]) -> DataFrame:
    """Return each ``row`` with its ``text`` and ``hints``, one match flag per distinct hint."""
    text = null_to_empty("text")
    hints = array(*(text.rlike(hint) for hint in _distinct_hints(pii_types)))
    return docs.select(
        struct("*").alias("row"), text.alias("text"), hints.alias("hints")
    )


def _extract_candidates(pii_types: Sequence[PiiType]) -> Column:
    def extract_for_type(type_index: int, pii_type: PiiType) -> Column:
        has_hint = col("hints")[_distinct_hints(pii_types).index(pii_type.hint)]
        matches = F.filter(
            _find_matches(pii_type.pattern),
            lambda match: pii_type.plausible(match["value"]),
        )
        candidates = transform(
            matches, lambda match: _featurize_match(match, type_index, pii_type)
        )
        return when(has_hint, candidates).otherwise(array())

    return concat(
        *(extract_for_type(i, pii_type) for i, pii_type in enumerate(pii_types))
    )


def _find_matches(pattern: str) -> Column:
    """Find all matches in ``text``, with ``value``, ``end`` and ``before``/``after`` context.

    Spark does not return match offsets, so they are computed as a cumulative sum of the lengths of
    the matches and the gaps between them.
    """

    def locate_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_match(end: Column, index: Column) -> Column:
            return struct(
                values[index].alias("value"),
                end.alias("end"),
                right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(1)).alias("after"),
            )

        lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(
            let(lengths, lambda arr: prefix_scan(arr, lambda a, b: a + b)), build_match
        )

    values = regexp_extract_all("text", lit(pattern), 0)
    return let(
        struct(values.alias("values"), split("text", pattern).alias("gaps")),
        locate_matches,
    )


def _featurize_match(match: Column, type_index: int, pii_type: PiiType) -> Column:
    value = match["value"]
    adjacent_chars = concat(right(match["before"], lit(1)), match["after"])
    length_bucket = least(log2(length(value)).cast("int"), lit(_NUM_LENGTH_BUCKETS - 1))

    def build_candidate(votes: Column) -> Column:
        span_features = array(
            _ABSTAIN_OFFSET + forall(votes, lambda vote: vote == 0).cast("int"),
            _EMBEDDED_OFFSET + adjacent_chars.rlike(r"[\p{L}\p{N}]").cast("int"),
            _LENGTH_OFFSET + length_bucket,
            lit(_PII_TYPE_OFFSET + type_index),
        )
        vote_features = transform(
            votes, lambda vote, labeler_index: 3 * labeler_index + vote + 1
        )
        return struct(
            lit(type_index).alias("kind"),
            (match["end"] - length(value)).alias("start"),
            match["end"].alias("end"),
            pii_type.certain(value).alias("certain"),
            votes.alias("votes"),
            concat(vote_features, span_features).alias("features"),
        )

    return let(pii_type.votes(value, match["before"]), build_candidate)
