import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gapwise.llm.corpus import document_key, read_documents
from gapwise.llm.edit_distance import PackedLines
from gapwise.llm.edit_join import EditJoin
from gapwise.llm.line_dedup import COUNT_COLUMNS, _find_first_occurrences, dedup_lines
from tests.compare import values
from tests.llm.made_up import EDGE_CASE_DOCS, create_docs_from_texts, split_words


@cache
def levenshtein(first, second):
    row = list(range(len(second) + 1))
    for char_a in first:
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(second):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def brute_force_dedup(texts, join):
    seen, results = set(), []

    def is_near_duplicate(first, second):
        lengths = sorted([len(first), len(second)])
        comparable = (
            join.min_chars <= lengths[0] and lengths[1] - lengths[0] <= join.max_edits
        )
        return comparable and levenshtein(first, second) <= join.max_edits

    for doc_id, text in enumerate(texts):
        retained_lines, counts = [], Counter()
        for line in text.split("\n"):
            if not split_words(line):
                retained_lines.append(line)
                continue
            if line in seen:
                counts["exact"] += 1
            elif any(is_near_duplicate(line, earlier) for earlier in seen):
                counts["near"] += 1
            else:
                counts["left"] += 1
                retained_lines.append(line)
            seen.add(line)
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                counts.total(),
                counts["exact"],
                counts["near"],
            )
        )
    return results


def mutate_line(rng, line, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        inserted = rng.choice(["", "a", "b", "é", "😀"])
        line = line[:pos] + inserted + line[pos + rng.randint(0, 1) :]
    return line


@settings(max_examples=1_500, deadline=None, database=None)
@given(
    st.text("ab😀", max_size=14), st.integers(0, 6), st.integers(0, 4), st.integers()
)
def test_banded_distance_and_sketch_match_full_levenshtein(
    line, num_edits, max_edits, seed
):
    mutated = mutate_line(random.Random(seed), line, num_edits)
    distance = levenshtein(line, mutated)
    lines = PackedLines([line, mutated])
    assert lines.distances(np.array([0]), np.array([1]), max_edits) == min(
        distance, max_edits + 1
    )
    actual = lines.with_earlier_neighbour(np.zeros(2), np.arange(2), max_edits)
    assert actual.tolist() == ([1] if 0 < distance <= max_edits else [])


@pytest.mark.parametrize(
    "join",
    [
        EditJoin(),
        EditJoin(max_edits=3, min_chars=1),
        EditJoin(min_chars=1, tile_lines=4, refinements=2),
        EditJoin(max_edits=1, min_chars=8, tile_lines=2, refinements=0),
    ],
    ids=["production", "short lines", "refined", "tiled"],
)
def test_matches_brute_force(spark, join):
    rng = random.Random(1)
    base_lines = [
        "".join(rng.choices("abcé ", k=length))
        for length in (1, 3, 7, 19, 20, 21, 26, 33)
    ]
    lines = [
        mutate_line(rng, rng.choice(base_lines), rng.randint(0, 4)) for _ in range(260)
    ]
    lines += [f"posted by admin on {rng.randrange(10**4)}" for _ in range(60)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 8]) for start in range(0, len(lines), 8)]
    expected = brute_force_dedup(texts, join)
    assert sum(row[-1] for row in expected) > 20
    assert (
        values(
            dedup_lines(create_docs_from_texts(spark, texts), join),
            "doc_id",
            "text",
            *COUNT_COLUMNS,
        )
        == expected
    )


def test_fan_out_is_bounded_for_similar_and_dissimilar_templated_lines(
    spark, monkeypatch
):
    rng = random.Random(3)
    original_verify = EditJoin._verify
    row_counts = []
    tokens = ["".join(rng.choices("abcdefgh", k=12)) for _ in range(1_000)]
    texts = [
        f"This page was made for {token}, and may not be copied." for token in tokens
    ]
    texts += [f"Posted by admin as item {i:03} of the news." for i in range(1_000)]

    def spy(join, tiled_df):
        row_counts.append(tiled_df.count())
        return original_verify(join, tiled_df)

    monkeypatch.setattr(EditJoin, "_verify", spy)
    result = dedup_lines(create_docs_from_texts(spark, texts), EditJoin(tile_lines=20))
    assert values(result.where("n_near_repeats > 0"), "doc_id") == list(
        range(1_001, 2_000)
    )
    assert sum(row_counts) < 15 * len(texts)


def test_long_lines_are_compared_without_truncation(spark):
    line = "".join(random.Random(2).choices("abcdef ", k=50_000))
    texts = [line, f"X{line[1:-1]}X", f"Y{line[1:25_000]}Y{line[25_001:-1]}Y"]
    actual = values(
        dedup_lines(create_docs_from_texts(spark, texts)), "doc_id", "n_near_repeats"
    )
    assert actual == [(0, 0), (1, 1), (2, 0)]


def test_line_hashing_codegen_stays_below_jit_method_size_limit(
    spark, sample_tables, capsys
):
    jit_method_size_limit = 8_000
    texts = read_documents(spark, sample_tables).select(
        document_key().alias("document"), "text"
    )
    first_occurrences = _find_first_occurrences(texts, EditJoin())
    first_occurrences.collect()
    first_occurrences.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 1_000 < max(map(int, method_sizes)) < jit_method_size_limit


def test_edge_case_docs_without_duplicate_lines_are_unchanged(odd_docs):
    result = dedup_lines(odd_docs)
    assert result.columns == [*odd_docs.columns, *COUNT_COLUMNS]
    assert Counter(values(result, "doc_id", "text")) == Counter(
        row[:2] for row in EDGE_CASE_DOCS
    )
    assert values(result.where("text is null"), "line", *COUNT_COLUMNS) == [
        ("extra", 0, 0, 0)
    ]


def test_handles_empty_input(no_docs):
    assert dedup_lines(no_docs).count() == 0
