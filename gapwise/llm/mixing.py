"""Mix sources to target weights using capped water-filling.

A word budget is allocated to sources by weight. A source that would exceed ``max_epochs`` is capped
and its excess is redistributed to the others by weight, until no source exceeds its cap. For a
target of 1.3 epochs, every document is included once, and documents are then sampled in a seeded
random order to get as close as possible to the remaining 0.3.

Text is never shuffled, and neither the sources nor the documents of one source are ever collected
onto a single node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    isnan,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gapwise.llm.corpus import extract_words
from gapwise.operators.skew import skew_safe_left_join
from gapwise.operators.timeline import Timeline, sum_before
from gapwise.storage.folders import truncate_lineage, scratch_table

_SAMPLE_KEY_BITS = 60
_RADIX_BITS = 12
_PLAN_COLUMNS = ("size", "source_size", "target", "repetitions", "taken")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each document appears in the mix.

    Adds the document's word count (``size``), its source's ``source_size`` and ``target``, its
    ``repetitions`` and the total words it contributes (``taken``). Each source's sampled word count
    is within half a document of its target. Null is treated as a regular source. Documents without
    words are never sampled, and duplicate rows get the same result. The output does not depend on
    how the input is partitioned.

    Args:
        docs: has ``doc_id``, ``text`` and ``source``.
        weights: has ``source`` and ``weight``. Weights are summed per source; a source without a
            positive weight is not sampled.
        budget: the size of the mix as a multiple of the corpus size. If the caps make this
            unreachable, every weighted source is sampled up to its cap.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("budget and max_epochs cannot be negative")
    sample_key = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _SAMPLE_KEY_BITS
    )
    sized_docs = docs.drop(*_PLAN_COLUMNS).select(
        struct("*").alias("own"),
        struct("source").alias("origin"),
        F.size(extract_words("text")).cast("bigint").alias("size"),
        sample_key.alias("draw"),
    )
    with scratch_table(sized_docs.drop("own"), "document-sizes") as sizes:
        sources = truncate_lineage(
            _compute_targets(_aggregate_sources(sizes, weights), budget, max_epochs)
        )
        plan = truncate_lineage(
            sources.join(_compute_sampling_cutoffs(sizes, sources), "origin", "left")
        )
    extra_copy = coalesce(col("draw") < col("cutoff"), lit(False)).cast("bigint")
    repetitions = when(col("size") > 0, col("epochs") + extra_copy).otherwise(0)
    return skew_safe_left_join(sized_docs, plan, "origin").select(
        "own.*",
        "size",
        "source_size",
        "target",
        repetitions.alias("repetitions"),
        (repetitions * col("size")).alias("taken"),
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, as many times as :func:`plan_mix` specifies."""
    packed = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    planned = plan_mix(packed, weights, budget, max_epochs, seed)
    copies = array_repeat(lit(True), col("repetitions").cast("int"))
    return planned.select("row", explode(copies)).select("row.*")


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    sources = docs.select(col("source").isNull().alias("unnamed"), "source").distinct()
    ranked = Timeline.of(truncate_lineage(sources), (), ("unnamed", "source")).scan(
        rank=sum_before(lit(1))
    )
    weight_idx = (col("rank") % len(weights)).cast("int")
    return ranked.rows.select(
        "source", get(lit(list(weights)), weight_idx).alias("weight")
    )


def _aggregate_sources(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    positive_weights = weights.where((col("weight") > 0) & ~isnan("weight"))
    source_weights = positive_weights.groupBy(struct("source").alias("origin")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    totals = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    return truncate_lineage(
        totals.join(source_weights, "origin", "left").fillna({"weight": 0.0})
    )


def _compute_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Compute each source's ``target``, split into full ``epochs`` and a remainder (``missing``).

    The water-filling level is in words per unit of weight. It rises whenever a source is capped.
    """
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_epochs)
    level, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= level * weight
        corpus_size, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        level = max(
            level, (budget * corpus_size - (capped_words or 0.0)) / uncapped_weight
        )
        prev_n_capped = n_capped
    target = least(cap, level * weight)
    target_words = F.round(target).cast("bigint")
    divisor = greatest(size, lit(1))
    return sources.select(
        "origin",
        "source_size",
        target.alias("target"),
        call_function("div", target_words, divisor).alias("epochs"),
        (target_words % divisor).alias("missing"),
    )


def _compute_sampling_cutoffs(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """For each source, find the sample key below which documents total about ``missing`` words.

    This is a weighted radix selection. Each pass sums word counts by the next digit of the sample
    key and narrows to the bucket where the running total crosses the target, so a window partition
    never has more than ``2 ** _RADIX_BITS`` rows.
    """
    preceding_window = (
        Window.partitionBy("origin")
        .orderBy("prefix")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining = col("missing")
    bucket_words = col("held")
    search_ranges = sources.where(remaining > 0).select(
        "origin", "missing", lit(0).alias("low"), lit(2**_SAMPLE_KEY_BITS).alias("high")
    )
    for shift in range(_SAMPLE_KEY_BITS - _RADIX_BITS, -1, -_RADIX_BITS):
        search_ranges = truncate_lineage(
            skew_safe_left_join(sizes, search_ranges, "origin")
            .where(col("draw").between(col("low"), col("high")))
            .groupBy("origin", "missing", shiftright("draw", shift).alias("prefix"))
            .agg(
                F.sum("size").alias("held"),
                F.min("draw").alias("low"),
                F.max("draw").alias("high"),
            )
            .withColumn(
                "missing",
                remaining - zeroifnull(F.sum(bucket_words).over(preceding_window)),
            )
            .where((remaining >= 0) & (remaining < bucket_words))
        )
        if search_ranges.where(col("low") < col("high")).isEmpty():
            break
    round_up = (2 * remaining >= bucket_words).cast("bigint")
    return search_ranges.select("origin", (col("low") + round_up).alias("cutoff"))
