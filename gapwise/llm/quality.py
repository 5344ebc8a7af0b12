"""Quality filtering on tokeniser fertility, with outlier bounds per language and script.

Prose has a typical token count, a low byte fallback rate and a typical token entropy. Symbol-heavy
text, all-caps text, menus, broken encodings and repetitive text do not. Typical values depend on
the language and, to a lesser extent, on document length, so the bounds are fitted to the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from gapwise.llm.fertility import Vocabularies, compute_text_metrics
from gapwise.operators.skew import skew_safe_left_join
from gapwise.storage.folders import truncate_lineage

QUALITY_METRICS = ("chars_per_token", "byte_fallback_share", "token_entropy")

# Loose prior (low, high) bounds per metric, based on how well public vocabularies cover a script.
_ALPHABETIC_SCRIPTS = ("Latin", "Cyrillic")
_ALPHABETIC_BOUNDS = ((1.2, 6.5), (0.0, 0.25), (0.5, 1.5))
_OTHER_SCRIPT_BOUNDS = ((0.25, 4.0), (0.0, 1.0), (0.35, 1.5))

# Histogram bins per unit. Quartiles are exact on this grid, which limits window partition size.
_GRID_RESOLUTION = 200
_MAX_LENGTH_BUCKET = 10


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    Attributes:
        min_words: minimum word count to pass the base rules.
        max_repeat_percent: maximum percentage of words in repeated trigrams to pass the base rules.
        fence: how far the bounds extend beyond the quartiles, in interquartile ranges.
        tolerances: minimum distance of the bounds (below, above) the median, for each of
            ``QUALITY_METRICS``.
        prior_texts: weight of the script's prior bounds as a pseudo-count of documents, which
            keeps the bounds wide for rare languages.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    tolerances: tuple[tuple[float, float], ...] = (
        (0.35, 1.0),
        (1.0, 0.05),
        (0.055, 0.5),
    )
    prior_texts: int = 5


def evaluate_quality(
    docs: DataFrame, vocabularies: Vocabularies, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return :func:`compute_text_metrics` output plus ``base_failed``, ``outside`` and ``kept``.

    ``outside`` lists the metrics that are out of bounds for the document's language and script.
    A document is kept if that list is empty and it passes the base rules. Texts without words
    always fail the base rules. A null ``lang`` is treated as a separate language.
    """
    n_words = col("n_words")
    base_failed = (n_words < max(rules.min_words, 1)) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    metrics = truncate_lineage(compute_text_metrics(docs, vocabularies)).withColumns(
        {
            "base_failed": base_failed,
            "variety": struct("lang", "script", _length_bucket()),
        }
    )
    metric_bounds = truncate_lineage(
        fit_metric_bounds(metrics.where(~col("base_failed")), rules)
    )
    values = array(*QUALITY_METRICS)

    def is_out_of_bounds(bounds: Column) -> Column:
        return ~values[bounds["measure"]].between(bounds["low"], bounds["high"])

    violations = F.filter(coalesce("bands", array()), is_out_of_bounds)
    failed_metrics = transform(
        violations, lambda bounds: lit(list(QUALITY_METRICS))[bounds["measure"]]
    )
    return (
        skew_safe_left_join(metrics, metric_bounds, "variety")
        .withColumn("outside", failed_metrics)
        .withColumn("kept", ~col("base_failed") & (size("outside") == 0))
        .drop("variety", "bands")
    )


def fit_metric_bounds(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit bounds per ``variety``, returned as ``bands`` of (``measure`` index, ``low``, ``high``).

    Uses all documents, but deduplicates them first so that repeated copies cannot skew the bounds.
    """
    distinct_metrics = metrics.select(
        "variety", "word_chars", *QUALITY_METRICS
    ).distinct()
    histogram = (
        distinct_metrics.select(
            "variety", posexplode(array(*QUALITY_METRICS)).alias("measure", "value")
        )
        .groupBy(
            "variety",
            "measure",
            (F.round(col("value") * _GRID_RESOLUTION) / _GRID_RESOLUTION).alias(
                "value"
            ),
        )
        .count()
    )
    window = Window.partitionBy("variety", "measure")
    cdf = F.sum("count").over(window.orderBy("value")) / F.sum("count").over(window)
    q1, median, q3 = (
        F.min(when(col("reached") >= quantile, col("value")))
        for quantile in (0.25, 0.5, 0.75)
    )
    margin = rules.fence * (q3 - q1)
    tolerance = _lookup_by_metric(rules.tolerances)
    is_alphabetic = col("variety.script").isin(*_ALPHABETIC_SCRIPTS)
    prior_bounds = when(is_alphabetic, _lookup_by_metric(_ALPHABETIC_BOUNDS)).otherwise(
        _lookup_by_metric(_OTHER_SCRIPT_BOUNDS)
    )
    weight = F.sum("count") / (F.sum("count") + rules.prior_texts)
    low = (
        weight * least(q1 - margin, median - tolerance[0])
        + (1 - weight) * prior_bounds[0]
    )
    high = (
        weight * greatest(q3 + margin, median + tolerance[1])
        + (1 - weight) * prior_bounds[1]
    )
    return (
        histogram.withColumn("reached", cdf)
        .groupBy("variety", "measure")
        .agg(low.alias("low"), high.alias("high"))
        .groupBy("variety")
        .agg(sort_array(collect_list(struct("measure", "low", "high"))).alias("bands"))
    )


def _length_bucket() -> Column:
    """Bucket by log2 of token count; short texts repeat fewer tokens and need separate bounds."""
    log2_tokens = floor(log2(try_divide("word_chars", "chars_per_token")))
    return least(log2_tokens, lit(_MAX_LENGTH_BUCKET)).alias("length_class")


def _lookup_by_metric(pairs: tuple[tuple[float, float], ...]) -> Column:
    return array(*(lit(list(pair)) for pair in pairs))[col("measure")]
