"""Near-duplicate detection with SimHash and a meet-in-the-middle Hamming ball join.

Two fingerprints within Hamming distance ``radius`` share a variant halfway between them. Each
distinct fingerprint therefore emits its variants within half the radius as join keys, and matching
fingerprints are verified and linked. An odd radius cannot be split evenly, so one side has to flip
an extra bit. Of ``2h + 1`` differing bits, one of the two fingerprints has at least ``h + 1`` set,
so the variants with an extra flip only need to clear bits.

There are no hot keys: fingerprints are deduplicated first, and the number that share a variant is
bounded by the size of the Hamming ball.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from gapwise.llm.arrays import constant_array
from gapwise.llm.corpus import document_key, null_to_empty
from gapwise.llm.execution import map_chunks, eager_shuffle_cleanup, split_words
from gapwise.operators.components import find_component_roots
from gapwise.spark import get_shuffle_partitions
from gapwise.storage.folders import truncate_lineage

BITS = 64
# A fingerprint has about 7,000 variants at radius 5, and 44,000 at radius 6.
MAX_RADIUS = 5

# Matches the seed of Spark's built-in ``xxhash64``.
_SEED = 42


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, passes: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (signed 64-bit integer) and ``component_id`` for each row.

    ``component_id`` is the minimum id in the connected component, where edges link fingerprints
    within Hamming distance ``radius``. It is null only if every id in the component is null. Texts
    without words, including nulls, have fingerprint zero and are linked like any other.

    Args:
        passes: number of sequential passes used to shuffle the variants. More passes reduce
            peak disk usage without changing the result.
    """
    members = _assign_components(docs, shingle_words, radius, passes)
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, passes: int = 4
) -> DataFrame:
    """Keep the row with the lowest id, unchanged, from each of the :func:`near_duplicate_groups`."""
    members = _assign_components(docs, shingle_words, radius, passes)
    canonical_keys = members.where(col("document") == col("first")).select("document")
    keyed_docs = docs.select(document_key().alias("document"), struct("*").alias("row"))
    tie_break = to_json(col("row").dropFields("text"))
    return (
        keyed_docs.join(canonical_keys, "document", "semi")
        .groupBy("document")
        .agg(min_by("row", tie_break).alias("row"))
        .select("row.*")
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, the ``document`` key and the SimHash ``fingerprint`` for each row.

    Shingles are ASCII-lowercased word n-grams; a text with fewer than ``shingle_words`` words forms
    a single shingle. A fingerprint bit is set if it is set in more than half of their XXH64 hashes.
    """

    def hash_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(_majority_bits(*_shingle_hashes(texts, shingle_words)))]

    keyed_docs = docs.select("doc_id", document_key().alias("document"), "text")
    keep_cols = ("doc_id", "document")
    return map_chunks(
        keyed_docs,
        null_to_empty("text"),
        keep_cols,
        "fingerprint bigint",
        lambda: hash_batch,
    )


def build_similarity_edges(
    distinct_fingerprints: DataFrame, radius: int = 3, passes: int = 4
) -> DataFrame:
    """Build edges (``fingerprint``, ``hub``) between fingerprints within ``radius`` bits.

    Fingerprints within ``radius // 2`` of a variant are all within ``radius`` of each other and of
    any that reaches the variant with an extra flip. Linking only to the smallest of them (the hub)
    therefore yields the same connected components as linking all pairs within ``radius``.
    """
    if not 0 <= radius <= MAX_RADIUS or passes < 1:
        raise ValueError(
            f"radius must be from 0 to {MAX_RADIUS}, and passes at least 1"
        )
    inner_masks = [
        mask for num_bits in range(radius // 2 + 1) for mask in _bit_masks(num_bits)
    ]
    outer_masks = _bit_masks(radius // 2 + 1) if radius % 2 else []
    num_partitions = get_shuffle_partitions(distinct_fingerprints.sparkSession)
    nodes = truncate_lineage(
        distinct_fingerprints.select("fingerprint").repartition(
            num_partitions, "fingerprint"
        )
    )
    fingerprint = col("fingerprint")
    mask = col("mask")
    variant = fingerprint.bitwiseXOR(mask)
    should_emit = (bit_count(mask) <= radius // 2) | (
        fingerprint.bitwiseAND(mask) == mask
    )

    def generate_variants(masks: list[int], pass_index: int) -> DataFrame:
        """Emit one pass's variants with the mask, which compresses better than the fingerprint."""
        return (
            nodes.withColumn("mask", explode(constant_array(masks, "bigint")))
            .where(should_emit & (pmod(xxhash64(variant), lit(passes)) == pass_index))
            .select(variant.alias("variant"), "mask")
        )

    def find_candidate_pairs(pass_index: int) -> DataFrame:
        original = col("variant").bitwiseXOR(mask)
        hubs = (
            generate_variants(inner_masks, pass_index)
            .groupBy("variant")
            .agg(F.min(original).alias("hub"))
        )
        matches = (
            generate_variants(inner_masks + outer_masks, pass_index)
            .join(hubs, "variant")
            .where(original != col("hub"))
        )
        return truncate_lineage(matches.select(original.alias("fingerprint"), "hub"))

    pairs = reduce(DataFrame.union, map(find_candidate_pairs, range(passes))).distinct()
    return pairs.where(bit_count(fingerprint.bitwiseXOR(col("hub"))) <= radius)


def _assign_components(
    docs: DataFrame, shingle_words: int, radius: int, passes: int
) -> DataFrame:
    """Add each group's ``component_id`` and ``first`` document to :func:`compute_fingerprints`."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    with eager_shuffle_cleanup(docs.sparkSession):
        fingerprints = truncate_lineage(compute_fingerprints(docs, shingle_words))
        nodes = truncate_lineage(
            fingerprints.groupBy("fingerprint").agg(
                F.min("doc_id").alias("component_id"), F.min("document").alias("first")
            )
        )
        roots = find_component_roots(build_similarity_edges(nodes, radius, passes))
        nodes_with_roots = truncate_lineage(
            nodes.join(roots, col("fingerprint") == col("node"), "left").withColumn(
                "root", coalesce("root", "fingerprint")
            )
        )
        components = truncate_lineage(
            nodes_with_roots.groupBy("root").agg(
                F.min("component_id").alias("component_id"),
                F.min("first").alias("first"),
            )
        )
        assignments = truncate_lineage(
            nodes_with_roots.select("fingerprint", "root").join(components, "root")
        )
    return fingerprints.join(assignments, "fingerprint")


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes in order, and the number of shingles per text."""
    row_ids, words = split_words(pc.ascii_lower(texts))
    joined_words = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")
    data = joined_words[0].as_buffer().to_pybytes()
    offsets = np.append(0, np.cumsum(pc.binary_length(words).to_numpy() + 1))
    bounds = np.searchsorted(row_ids, np.arange(len(texts) + 1))
    word_idx = np.arange(len(row_ids))
    starts = word_idx[
        (word_idx + shingle_words <= bounds[row_ids + 1])
        | (word_idx == bounds[row_ids])
    ]
    ends = np.minimum(starts + shingle_words, bounds[row_ids[starts] + 1])
    spans = zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist())
    hashes = np.array(
        [xxhash.xxh64_intdigest(data[a:b], _SEED) for a, b in spans], np.uint64
    )
    return hashes.view(np.int64), np.bincount(row_ids[starts], minlength=len(texts))


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    non_empty = counts > 0
    starts = (np.cumsum(counts) - counts)[non_empty]
    result = np.zeros(len(counts), np.int64)
    for bit in range(BITS):
        set_counts = np.add.reduceat(hashes >> bit & 1, starts)
        result[non_empty] |= (2 * set_counts > counts[non_empty]).astype(
            np.int64
        ) << bit
    return result


def _bit_masks(num_bits: int) -> list[int]:
    """Return all signed 64-bit integers with exactly ``num_bits`` bits set."""
    bit_values = [1 << bit for bit in range(BITS - 1)] + [-(1 << BITS - 1)]
    return [sum(combination) for combination in combinations(bit_values, num_bits)]
