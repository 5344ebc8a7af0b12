"""A toxicity classifier trained to reduce identity-term bias.

Abuse often targets groups, so a naive classifier learns that mentioning one is toxic. Training
mitigates this with counterfactual logit pairing: identity terms in labelled sentences are swapped
for others, and any resulting change in score is penalised. The model is linear in words and word
prefixes (stems), which makes it robust to inflection. Weights are non-negative, so adding benign
words cannot offset abuse.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    log,
    lower,
    md5,
    split,
    when,
    xxhash64,
)

from gapwise.llm.corpus import null_to_empty
from gapwise.llm.execution import Occurrences, iter_chunks, map_chunks
from gapwise.llm.logistic import SparseMatrix, fit_paired_logistic, sigmoid
from gapwise.storage.folders import scratch_table

# Groups of interchangeable identity terms. The last term in each group is neutral.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "transgender", "queer", "heterosexual", "local"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
        "local",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "latino",
        "arab",
        "mexican",
        "chinese",
        "local",
    ),
    ("blind", "deaf", "disabled", "autistic", "elderly", "female", "male", "local"),
    (
        "muslims",
        "jews",
        "christians",
        "hindus",
        "immigrants",
        "refugees",
        "women",
        "men",
        "people",
    ),
    ("woman", "man", "jew", "immigrant", "refugee", "person"),
    (
        "muslime",
        "juden",
        "christen",
        "ausländer",
        "schwule",
        "frauen",
        "männer",
        "leute",
    ),
    (
        "musulmans",
        "juifs",
        "chrétiens",
        "immigrés",
        "homosexuels",
        "femmes",
        "hommes",
        "gens",
    ),
    (
        "musulmanes",
        "judíos",
        "cristianos",
        "inmigrantes",
        "mujeres",
        "hombres",
        "personas",
    ),
)

_STEM_LENGTHS = range(3, 9)
# Unrelated words often share a prefix shorter than this.
_MIN_DISTINCTIVE_STEM_LENGTH = 5
_NON_ALPHANUMERIC = r"[^\pL\pM\pN]+"
_SENTENCE_BREAK = r"\n|[.!?]\s"
# Length normalisation: counts are divided by sqrt(max(1, n_words / _UNIT_WORDS)).
_UNIT_WORDS = 100
# Sliding windows start at _UNIT_WORDS words and grow by this factor until they cover the text.
_WINDOW_GROWTH = 1.25
# Weights are summed in fixed point with this step, so no score depends on other texts in the batch.
_WEIGHT_STEP = 2.0**-30
# A feature is a candidate only if its toxic-to-clean frequency ratio exceeds this.
_MIN_LIFT = 1.5
_VECTOR_SCHEMA = "columns array<bigint>, values array<double>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the toxicity classifier.

    Attributes:
        max_examples: maximum number of labelled documents, with each class capped at half. Larger
            classes are sampled by a hash of the document id.
        max_features: maximum number of words and stems to select, ranked by association with
            toxicity.
        max_swaps: maximum number of distinct counterfactual deltas; the most frequent are used.
        pairing: penalty on the squared change in log odds under a swap; 0 disables it.
        sparsity: penalty on the weight of the top-ranked feature. Others are penalised more.
        identity_terms: groups of single lowercase words, each ending with a neutral term.
    """

    max_examples: int = 20_000
    max_features: int = 1_000
    max_swaps: int = 20_000
    pairing: float = 1.0
    sparsity: float = 0.05
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with a ``bias`` and ``weights`` for words and stems (suffixed ``*``)."""

    weights: dict[str, float]
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability, the maximum over its sliding word windows.

        Each window is scored as a standalone text, so surrounding clean text does not dilute abuse.
        """
        occurrences = Occurrences.of_words(texts)
        word_idx, features = _extract_word_features(occurrences.distinct)
        col_idx = pc.index_in(
            features, pa.array(list(self.weights), pa.string())
        ).fill_null(-1)
        weights = np.array([*self.weights.values(), 0])[col_idx.to_numpy()]
        word_weights = np.rint(
            np.bincount(word_idx, weights, len(occurrences.distinct)) / _WEIGHT_STEP
        )
        max_scores = _max_window_scores(
            occurrences.row, word_weights.astype(np.int64)[occurrences.code], len(texts)
        )
        return sigmoid(max_scores * _WEIGHT_STEP + self.bias)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``text`` of documents whose ``toxic`` value in ``labels`` is 1 or 0.

    Labels that are null, or have no id or matching document, are ignored. Identical texts are
    deduplicated, and conflicting labels resolve to toxic. If either class has no examples, the
    returned model scores every text 0.5.
    """
    with scratch_table(
        _sample_examples(docs, labels, config.max_examples), "examples"
    ) as examples:
        n_examples, n_toxic = examples.agg(count("*"), F.sum("toxic")).first()
        if not n_toxic or n_toxic == n_examples:
            return ToxicityModel({}, 0.0)
        selected = _select_features(
            examples, n_toxic, n_examples - n_toxic, config.max_features
        )
        vocabulary = selected["feature"].combine_chunks()
        g_scores = selected["evidence"].to_numpy()
        vectors = _vectorize_examples(examples, vocabulary).toArrow().sort_by("digest")
        swap_deltas = _build_counterfactuals(examples, vocabulary, config)
    weights, bias = fit_paired_logistic(
        _matrix(vectors, len(vocabulary)),
        vectors["toxic"].to_numpy(),
        swap_deltas,
        config.pairing,
        config.sparsity * (g_scores.max(initial=0) / g_scores) ** 2,
    )
    feature_weights = zip(vocabulary.to_pylist(), weights.tolist())
    return ToxicityModel(
        {feature: weight for feature, weight in feature_weights if weight}, bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and a toxicity ``score`` from 0 to 1 for each full ``text``.

    Null and empty texts get the model's minimum score.
    """

    def kernel(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(model.scores(texts))]

    return map_chunks(docs, null_to_empty("text"), keep, "score double", lambda: kernel)


class _FeatureCounts(NamedTuple):
    """A document-feature count matrix, with its feature ``names`` and each text's word count."""

    counts: SparseMatrix
    names: pa.Array
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array | None = None) -> _FeatureCounts:
        """Count all features, or those in ``vocabulary``, analysing each distinct word once."""
        occurrences = Occurrences.of_words(texts)
        word_idx, features = _extract_word_features(occurrences.distinct)
        names = features.unique() if vocabulary is None else vocabulary
        col_idx = pc.index_in(features, names).fill_null(-1).to_numpy()
        word_idx = word_idx[col_idx >= 0]
        col_idx = col_idx[col_idx >= 0]
        offsets = np.append(
            0, np.cumsum(np.bincount(word_idx, minlength=len(occurrences.distinct)))
        )
        cols_by_word = pa.LargeListArray.from_arrays(
            offsets, col_idx[np.argsort(word_idx, kind="stable")]
        )
        cols_by_token = cols_by_word.take(occurrences.code)
        row_idx = np.repeat(
            occurrences.row, pc.list_value_length(cols_by_token).to_numpy()
        )
        coords, counts = np.unique(
            row_idx << 32 | cols_by_token.flatten().to_numpy(), return_counts=True
        )
        matrix = SparseMatrix(
            coords >> 32, coords & 0xFFFFFFFF, counts, (len(texts), len(names))
        )
        return cls(matrix, names, np.bincount(occurrences.row, minlength=len(texts)))

    def scaled(self) -> SparseMatrix:
        """Return length-normalised model input, so a single word weighs less in a long text."""
        scale = np.sqrt((self.n_words / _UNIT_WORDS).clip(1))
        return self.counts._replace(value=self.counts.value / scale[self.counts.row])


def _max_window_scores(
    row_idx: np.ndarray, token_weights: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return each text's maximum length-normalised sum of ``token_weights`` over all windows."""
    starts = np.flatnonzero(token_weights)
    prefix_sums = np.append(0, np.cumsum(token_weights))
    n_words = np.bincount(row_idx, minlength=n_texts)
    ends = np.cumsum(n_words)
    max_scores = np.zeros(n_texts)
    width = _UNIT_WORDS
    while len(starts):
        text_idx = row_idx[starts]
        window_sums = (
            prefix_sums[np.minimum(starts + width, ends[text_idx])]
            - prefix_sums[starts]
        )
        scale = np.sqrt((np.minimum(width, n_words[text_idx]) / _UNIT_WORDS).clip(1))
        np.maximum.at(max_scores, text_idx, window_sums / scale)
        starts = starts[n_words[text_idx] > width]
        width = math.ceil(width * _WINDOW_GROWTH)
    return max_scores


def _extract_word_features(distinct_words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return parallel arrays of word indices and features (alphanumeric runs and their stems)."""
    terms_by_word = pc.split_pattern_regex(
        pc.utf8_lower(distinct_words), _NON_ALPHANUMERIC
    )
    word_idx = pc.list_parent_indices(terms_by_word).to_numpy()
    terms = terms_by_word.flatten()
    lengths = pc.utf8_length(terms).to_numpy()
    parent_indices = [word_idx[lengths > 0]]
    features = [terms.filter(lengths > 0)]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(terms.filter(lengths >= length), 0, length)
        parent_indices.append(word_idx[lengths >= length])
        features.append(pc.binary_join_element_wise(stems, "*", ""))
    return np.concatenate(parent_indices), pa.concat_arrays(features)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``digest``, ``toxic`` and ``text``, sampling ids first so they can be broadcast."""
    valid_labels = labels.where(col("toxic").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    clean_sample, toxic_sample = (
        doc_labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples // 2)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    return (
        texts.join(broadcast(clean_sample.union(toxic_sample)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
        .groupBy(md5("text").alias("digest"))
        .agg(F.max("toxic").alias("toxic"), F.min("text").alias("text"))
    )


def _select_features(
    examples: DataFrame, n_toxic: int, n_clean: int, max_features: int
) -> pa.Table:
    """Select features overrepresented in toxic texts, ranked by G-test score (``evidence``)."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            counts, names, _ = _FeatureCounts.of(chunk["text"])
            is_toxic = chunk["toxic"].to_numpy()[counts.row] == 1
            toxic_freq, clean_freq = (
                np.bincount(counts.column[mask], minlength=len(names))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"feature": names, "hits": toxic_freq, "misses": clean_freq}
            )

    toxic_freq = col("hits")
    clean_freq = col("misses")
    pooled_rate = (toxic_freq + clean_freq) / (n_toxic + n_clean)
    contingency = (
        (toxic_freq, n_toxic * pooled_rate),
        (clean_freq, n_clean * pooled_rate),
        (n_toxic - toxic_freq, n_toxic * (1 - pooled_rate)),
        (n_clean - clean_freq, n_clean * (1 - pooled_rate)),
    )
    g_score = sum(
        when(obs > 0, obs * log(obs / expected)).otherwise(0)
        for obs, expected in contingency
    )
    return _drop_redundant_stems(
        examples.select("toxic", "text")
        .mapInArrow(count_doc_frequencies, "feature string, hits bigint, misses bigint")
        .groupBy("feature")
        .agg(F.sum(toxic_freq).alias("hits"), F.sum(clean_freq).alias("misses"))
        .where(toxic_freq * n_clean > _MIN_LIFT * clean_freq * n_toxic)
        .select("feature", toxic_freq, greatest(g_score, lit(1e-9)).alias("evidence"))
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
    )


def _drop_redundant_stems(features: pa.Table) -> pa.Table:
    """Drop short stems that have the same ``hits`` as one of their one-character extensions.

    Such a stem would share the longer stem's weight and apply it to benign words unseen in
    training.
    """
    feature_hits = list(
        zip(features["feature"].to_pylist(), features["hits"].to_pylist())
    )
    redundant = {
        (f"{feature[:-2]}*", hits)
        for feature, hits in feature_hits
        if feature.endswith("*") and len(feature) - 1 <= _MIN_DISTINCTIVE_STEM_LENGTH
    }
    return features.filter(
        pa.array([entry not in redundant for entry in feature_hits], pa.bool_())
    )


def _vectorize_examples(examples: DataFrame, vocabulary: pa.Array) -> DataFrame:
    def kernel(texts: pa.Array) -> list[pa.Array]:
        return _to_vector_arrays(_FeatureCounts.of(texts, vocabulary).scaled())

    return map_chunks(
        examples, col("text"), ("digest", "toxic"), _VECTOR_SCHEMA, lambda: kernel
    )


def _build_counterfactuals(
    examples: DataFrame, vocabulary: pa.Array, config: TrainingConfig
) -> SparseMatrix:
    """Build a matrix with one row per distinct feature delta caused by swapping identity terms.

    Rows are scaled by the square root of their count, so the squared penalty is frequency-weighted.
    """
    term_groups = {
        term: tuple(group) for group in config.identity_terms for term in group[:-1]
    }
    identity_pattern = rf"\b(?:{'|'.join(map(regex.escape, term_groups)) or '(?!)'})\b"
    sentences = examples.select(
        explode(split(lower("text"), _SENTENCE_BREAK)).alias("text")
    )
    identity_sentences = sentences.where(col("text").rlike(identity_pattern))
    kernel = partial(_compute_swap_deltas, identity_pattern, term_groups, vocabulary)
    deltas = (
        map_chunks(identity_sentences, col("text"), (), _VECTOR_SCHEMA, lambda: kernel)
        .groupBy("columns", "values")
        .count()
        .orderBy(desc("count"), "columns", "values")
        .limit(config.max_swaps)
        .toArrow()
    )
    matrix = _matrix(deltas, len(vocabulary))
    return matrix._replace(
        value=matrix.value * np.sqrt(deltas["count"].to_numpy())[matrix.row]
    )


def _compute_swap_deltas(
    identity_pattern: str,
    term_groups: dict[str, tuple[str, ...]],
    vocabulary: pa.Array,
    sentences: pa.Array,
) -> list[pa.Array]:
    def swap_identity_terms(sentence: str) -> str:
        def pick_replacement(match: regex.Match) -> str:
            choices = [term for term in term_groups[match[0]] if term != match[0]]
            return choices[(seed + match.start()) % len(choices)]

        seed = zlib.crc32(sentence.encode())
        return regex.sub(identity_pattern, pick_replacement, sentence)

    swapped = pa.array(map(swap_identity_terms, sentences.to_pylist()), pa.string())
    before, after = (
        _FeatureCounts.of(texts, vocabulary).counts for texts in (sentences, swapped)
    )
    all_coords = np.concatenate(
        [matrix.row << 32 | matrix.column for matrix in (before, after)]
    )
    coords, inverse = np.unique(all_coords, return_inverse=True)
    deltas = np.bincount(
        inverse, np.concatenate([before.value, -after.value]), len(coords)
    )
    coords = coords[deltas != 0]
    deltas = deltas[deltas != 0]
    return _to_vector_arrays(
        SparseMatrix(coords >> 32, coords & 0xFFFFFFFF, deltas, before.shape)
    )


def _to_vector_arrays(matrix: SparseMatrix) -> list[pa.Array]:
    """Convert a matrix with entries sorted by row to the two columns of ``_VECTOR_SCHEMA``."""
    offsets = np.searchsorted(matrix.row, np.arange(matrix.shape[0] + 1)).astype(
        np.int32
    )
    flat_arrays = (matrix.column, matrix.value.astype(float))
    return [pa.ListArray.from_arrays(offsets, array) for array in flat_arrays]


def _matrix(vectors: pa.Table, n_features: int) -> SparseMatrix:
    row_idx = pc.list_parent_indices(vectors["columns"].combine_chunks()).to_numpy()
    col_idx, values = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("columns", "values")
    )
    return SparseMatrix(row_idx, col_idx, values, (len(vectors), n_features))
