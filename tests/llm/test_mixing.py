import random
from collections import Counter, defaultdict

import pytest

from gapwise.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from tests.compare import values
from tests.llm.made_up import EDGE_CASE_DOCS, Doc, create_docs_df, split_words

WEIGHTS_SCHEMA = "source string, weight double"


def water_fill(sizes, weights, budget, max_epochs):
    targets, remaining, active = {}, budget * sum(sizes.values()), set(sizes)
    while active:
        shares = {
            s: remaining * weights[s] / sum(weights[o] for o in active) for s in active
        }
        capped = {
            s: max_epochs * sizes[s]
            for s in active
            if shares[s] > max_epochs * sizes[s]
        }
        targets |= capped or shares
        remaining -= sum(capped.values())
        active -= set(targets)
    return targets


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    sources = rng.choices(
        ["B", "a", "hot", "é", "😀", "￿", None], [1, 9, 40, 6, 12, 3, 9], k=6_000
    )
    return [
        Doc(n, "w " * rng.randint(0, 30), source=source)
        for n, source in enumerate(sources)
    ]


@pytest.mark.parametrize("budget, max_epochs", [(1.5, 2), (0.4, 1.25), (9, 2)])
def test_targets_match_brute_force_and_are_met_within_tolerance(
    spark, rows, budget, max_epochs
):
    sizes = Counter()
    for row in rows:
        sizes[row.source] += len(split_words(row.text))
    weights = dict(zip([*sorted(filter(None, sizes)), None], [3, 1, 2] * 3))
    targets = water_fill(sizes, weights, budget, max_epochs)
    docs = create_docs_df(spark, rows)
    sampled_words = Counter()
    repetitions = defaultdict(set)
    for row in plan_mix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), budget, max_epochs
    ).collect():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.repetitions * len(split_words(row.text))
        sampled_words[row.source] += row.taken
        repetitions[row.source] |= {row.repetitions} if row.size else set()
    for source, target in targets.items():
        assert abs(sampled_words[source] - target) <= 15.5
        assert all(
            abs(count - target / sizes[source]) < 1 for count in repetitions[source]
        )


def test_sampling_depends_on_seed_but_not_partitioning(spark, rows):
    docs = create_docs_df(spark, rows)
    weights = spark.createDataFrame([("hot", 1.0)], WEIGHTS_SCHEMA)
    baseline_ids = values(mix_documents(docs, weights, 0.7), "doc_id")
    assert {rows[doc_id].source for doc_id in baseline_ids} == {"hot"}
    assert (
        values(mix_documents(docs.repartition(7), weights, 0.7), "doc_id")
        == baseline_ids
    )
    assert values(mix_documents(docs, weights, 0.7, seed=1), "doc_id") != baseline_ids


def test_handles_edge_case_docs_and_weights(spark, odd_docs):
    weights = [
        ("web", 1.0),
        ("web", None),
        ("books", 2.0),
        (None, 1.0),
        ("absent", float("nan")),
    ]
    mixed = mix_documents(
        odd_docs, spark.createDataFrame(weights, WEIGHTS_SCHEMA), budget=2, max_epochs=2
    )
    assert mixed.columns == odd_docs.columns
    expected = [
        (row.doc_id, "extra") for row in EDGE_CASE_DOCS if split_words(row.text)
    ]
    assert Counter(values(mixed, "doc_id", "size")) == Counter(2 * expected)


def test_handles_empty_input(no_docs):
    assert plan_mix(no_docs, assign_cyclic_weights(no_docs, (1,))).count() == 0
