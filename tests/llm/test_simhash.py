import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from gapwise.llm import corpus
from gapwise.llm.queries import simhash_groups
from gapwise.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    build_similarity_edges,
    near_duplicate_groups,
)
from tests.compare import values
from tests.llm.made_up import EDGE_CASE_DOCS, split_words


def simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    set_bit_counts = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * set_bit_counts[bit] > len(hashes))


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_edge_case_fingerprints_match_brute_force(odd_docs):
    actual = [
        (row.doc_id, row.fingerprint % 2**64)
        for row in compute_fingerprints(odd_docs).collect()
    ]
    assert Counter(actual) == Counter(
        (row.doc_id, simhash(row.text)) for row in EDGE_CASE_DOCS
    )


@pytest.mark.parametrize("radius, passes", [(0, 1), (1, 1), (2, 1), (3, 3), (4, 1)])
def test_similarity_edges_yield_same_components_as_all_pairs(spark, radius, passes):
    rng, fingerprints = random.Random(7), set()
    for fingerprint in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]:
        for _ in range(8):
            fingerprints.add(fingerprint - 2**64 * (fingerprint >> 63))
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = values(build_similarity_edges(df, radius, passes))
    all_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= radius
    ]
    assert all(0 < hamming_distance(*pair) <= radius for pair in edges) and len(
        set(edges)
    ) == len(edges)
    assert brute_force_components(fingerprints, edges) == brute_force_components(
        fingerprints, all_edges
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_tables):
    texts = values(corpus.read_documents(spark, sample_tables), "doc_id", "text")
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    group_ids = brute_force_components(fingerprints, edges)
    expected = [
        (doc_id, f"{fingerprint:016x}", group_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert values(simhash_groups(spark, sample_tables)) == expected


def test_drop_near_duplicates_keeps_one_unchanged_row_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs, passes=1)
    assert deduplicated_df.columns == odd_docs.columns
    assert values(deduplicated_df, "doc_id") == [
        None,
        -7,
        1,
        2,
        5,
        6,
        6,
        8,
        9,
        2**63 - 2,
    ]


def test_empty_input_and_invalid_radius(no_docs):
    assert near_duplicate_groups(no_docs, passes=1).count() == 0
    with pytest.raises(ValueError, match="radius"):
        build_similarity_edges(no_docs, radius=6)
