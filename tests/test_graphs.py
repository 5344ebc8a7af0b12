"""Tests for connected components, Markov chains over event types, and path and sequence mining."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from gapwise.operators.components import find_component_roots
from gapwise.plans import expected_sql, paths
from gapwise.plans.identity import cluster_accounts, with_person_id
from gapwise.plans.journeys import checkout_odds, compute_conversion_probabilities
from gapwise.plans.paths import top_paths
from gapwise.plans.sequences import mine_frequent_sequences
from gapwise.sources.tables import app_events
from gapwise.storage import folders
from tests import brute_force
from tests.compare import assert_matches_sql, values
from tests.made_up import T0, make_event, frame


def test_connected_components_of_chain_and_star_graphs(spark, sliced):
    chain = random.Random(0).sample(range(40), 40)
    star_edges = [(500, leaf) for leaf in range(400, 600)]
    edges = frame(
        spark, [*pairwise(chain), *star_edges, *star_edges], "a bigint, b bigint"
    )
    assert values(find_component_roots(edges)) == [
        *((node, 0) for node in range(1, 40)),
        *((node, 400) for node in range(401, 600)),
    ]


def test_accounts_are_linked_only_by_shared_devices(spark):
    pairs = [
        ("c", "1"),
        ("b", "1"),
        ("b", "2"),
        ("a", "2"),
        ("1", "null"),
        ("x", ""),
        ("y", ""),
    ]
    pairs += [("null", "1"), (None, "9")]
    events = frame(
        spark,
        [make_event(n, T0, uid=uid, uuid=uuid) for n, (uid, uuid) in enumerate(pairs)],
    )
    assert values(cluster_accounts(events)) == [
        ("1", "1", 1, 0),
        *((uid, "a", 3, 2) for uid in "abc"),
        ("x", "x", 1, 0),
        ("y", "y", 1, 0),
    ]
    assert values(with_person_id(events), "event_id", "person_id")[-2:] == [
        (7, "a"),
        (8, None),
    ]


def assert_matches_simulated_walks(result, sessions):
    event_types = sorted({row["log_name"] for session in sessions for row in session})
    counts = np.zeros(len(event_types))
    transitions = np.zeros((len(event_types), len(event_types)))
    for session in sessions:
        path = [event_types.index(row["log_name"]) for row in session]
        np.add.at(counts, path, 1)
        for step in pairwise(path):
            transitions[step] += 1
    transition_probs = transitions / counts[:, None]
    is_checkout = np.array(event_types) == "COUT"
    checkout_prob = steps_left = np.zeros(len(event_types))
    for _ in range(5_000):
        checkout_prob = np.where(is_checkout, 1, transition_probs @ checkout_prob)
        steps_left = transition_probs @ (1 + steps_left)

    actual_types, *metrics = zip(*values(result))
    assert list(actual_types) == event_types
    np.testing.assert_allclose(metrics, [counts, checkout_prob, steps_left], atol=1e-9)


def test_checkout_odds(spark, log):
    assert_matches_simulated_walks(checkout_odds(spark, log.folder), log.sessions)


def test_checkout_odds_with_more_event_types_than_core_states(spark):
    event_types = ["CLICK"] * 30 + ["rare", "rarer", "COUT", "last"]
    rows = [
        make_event(n, T0 + n, event_type) for n, event_type in enumerate(event_types)
    ]
    rows += [make_event(-1, T0, uid="other")]
    assert_matches_simulated_walks(
        compute_conversion_probabilities(frame(spark, rows), core_states=1),
        brute_force.sessions(rows),
    )


def test_checkout_odds_when_rare_types_are_too_densely_connected_to_eliminate(spark):
    event_types = random.Random(0).choices([*"abcdefghijk", "COUT"], k=600) + [
        "once",
        "a",
    ]
    rows = [
        make_event(n, T0 + n, event_type, f"u{n // 5}")
        for n, event_type in enumerate(event_types)
    ]
    assert_matches_simulated_walks(
        compute_conversion_probabilities(frame(spark, rows), core_states=10),
        brute_force.sessions(rows),
    )


def test_checkout_odds_for_session_with_thousands_of_unique_event_types(spark):
    event_types = [f"error {n:04}" for n in range(5_000)]
    event_types[3_000] = "COUT"
    events = frame(
        spark,
        [make_event(n, T0 + n, event_type) for n, event_type in enumerate(event_types)],
    )
    expected = [
        (event_type, 1, float(n <= 3_000), 4_999.0 - n)
        for n, event_type in enumerate(event_types)
    ]
    assert values(compute_conversion_probabilities(events)) == sorted(expected)


def test_oversized_path_that_loses_tiebreak_is_not_assembled(spark, monkeypatch):
    user_paths = {
        "early": "ababab공a",
        "late": "ababab공b",
        "short": "b",
        "x": "z" * 9,
        "y": "z",
    }
    rows = [
        make_event(n, T0 + n, event_type, uid)
        for uid in user_paths
        for n, event_type in enumerate(user_paths[uid])
    ]
    original_assemble = paths._assembled
    assembled_ids = set()

    def spy(blocks):
        assembled_ids.update(values(blocks, "route"))
        return original_assemble(blocks)

    monkeypatch.setattr(paths, "_assembled", spy)
    actual = top_paths(frame(spark, rows), 2, piece_events=3, oversized_bytes=7)
    assert values(actual, "path_rank", "path") == [
        (1, "z"),
        (2, ">".join(user_paths["early"])),
    ]
    assert f"early_{T0}" in assembled_ids and f"late_{T0}" not in assembled_ids


@pytest.mark.parametrize("top", [3, 100])
def test_top_paths_are_exact_when_paths_are_chunked(spark, hostile_tables, top):
    actual = top_paths(
        app_events(spark, hostile_tables), top, piece_events=3, oversized_bytes=6
    )
    sql = f"FROM ({expected_sql.SESSION_TOP_PATHS}) WHERE path_rank <= {top}"
    assert_matches_sql(actual, sql, hostile_tables)


@pytest.mark.parametrize("piece_events", [2, 100])
def test_frequent_sequences_match_brute_force_counts(spark, piece_events):
    rng = random.Random(2)
    sequences = [
        rng.choices(["a", "a", "b", "", "a>b"], k=rng.randint(1, 9)) for _ in range(40)
    ]
    rows = [
        make_event(n, T0, event_type, str(u))
        for u in range(40)
        for n, event_type in enumerate(sequences[u])
    ]
    counts = Counter()
    for sequence in sequences:
        counts.update(
            {steps for size in range(1, 10) for steps in combinations(sequence, size)}
        )
    expected = [
        (">".join(steps), len(steps), n, n / 40)
        for steps, n in counts.items()
        if n >= 8
    ]
    actual = mine_frequent_sequences(frame(spark, rows), 20, piece_events=piece_events)
    assert values(actual) == sorted(expected)


def test_frequent_sequences_do_not_materialize_sessions_per_pattern(spark, monkeypatch):
    rng = random.Random(3)
    original_write = folders._written
    written_row_counts = []
    sequences = [rng.choices("abc", k=11) for _ in range(60)] + [
        list("aaaaaaaaaaabcbc")
    ]
    rows = [
        make_event(n, T0, event_type, str(u))
        for u, sequence in enumerate(sequences)
        for n, event_type in enumerate(sequence)
    ]
    counts = Counter()
    for sequence in sequences:
        counts.update(
            {steps for size in range(1, 12) for steps in combinations(sequence, size)}
        )

    def spy(*args):
        df = original_write(*args)
        written_row_counts.append(df.count())
        return df

    monkeypatch.setattr(folders, "_written", spy)
    actual = mine_frequent_sequences(frame(spark, rows), 50, piece_events=12)
    expected = [
        (">".join(steps), n) for steps, n in counts.items() if 2 * n >= len(sequences)
    ]
    assert values(actual, "pattern", "sessions") == sorted(expected)
    assert sum(written_row_counts) < 3 * len(sequences) + len(expected)
