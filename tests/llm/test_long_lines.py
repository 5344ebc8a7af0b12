"""Tests for near-duplicate detection in long lines. All lines and mutations are synthetic."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from gapwise.llm import long_lines, queries
from gapwise.llm.edit_distance import PackedLines, passes_bigram_filter
from gapwise.llm.line_dedup import dedup_lines
from tests.compare import values
from tests.llm.made_up import create_docs_from_texts, prose
from tests.llm.test_line_dedup import mutate_line


def levenshtein(first, second):
    offsets = np.arange(len(second) + 1)
    code_points = np.array([ord(char) for char in second])
    row = offsets
    for char in first:
        costs = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(costs - offsets) + offsets
    return row[-1]


def test_removes_near_duplicate_paragraph_with_one_word_replaced(spark, tmp_path):
    words = prose(1, 60).split()
    original = " ".join(words)
    edited = " ".join([*words[:30], "zeppelin", *words[31:]])
    docs = create_docs_from_texts(spark, [original, edited, prose(2)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for result in (
        queries.deduplicated_lines(spark, str(tmp_path)),
        corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path)),
    ):
        assert values(result, "doc_id", "text") == [
            (0, original),
            (1, ""),
            (2, prose(2)),
        ]


def test_edit_distance_threshold_is_uncapped_and_exact(spark):
    line = "".join(random.Random(2).choices("abcdef ", k=20_000))

    def substitute(replacement):
        return "".join(
            replacement if pos % 20 == 10 else char for pos, char in enumerate(line)
        )

    docs = create_docs_from_texts(
        spark, [line, substitute("X"), substitute("Y")[:-1] + "Y", line + "Z" * 1_052]
    )
    actual = values(dedup_lines(docs, queries.CLOSE_LINES), "doc_id", "n_near_repeats")
    assert actual == [(0, 0), (1, 1), (2, 0), (3, 1)]


def test_wide_bands_and_bigram_filter_agree_with_full_levenshtein():
    rng = random.Random(4)
    for _ in range(600):
        line = "".join(rng.choices("ab😀", k=rng.choice([0, 3, 12, 300])))
        mutated = mutate_line(rng, line, rng.choice([1, 4, 90]))
        distance = levenshtein(line, mutated)
        lines = PackedLines([line, mutated])
        max_edits = np.arange(max(0, distance - 2), distance + 2)
        is_match = lines.are_within(
            np.zeros_like(max_edits), np.ones_like(max_edits), max_edits
        )
        assert is_match.tolist() == (distance <= max_edits).tolist()
        assert passes_bigram_filter(*lines.profiles()[:, None], distance)


def test_batched_comparisons_match_full_levenshtein():
    rng = random.Random(5)
    originals = [
        "".join(rng.choices("ab😀", k=rng.choice([0, 2, 5, 12, 90])))
        for _ in range(1_500)
    ]
    mutated = [mutate_line(rng, line, rng.choice([1, 3, 6, 40])) for line in originals]
    distances = np.array(list(map(levenshtein, originals, mutated)))
    indices = np.arange(len(originals))
    for delta in (-2, -1, 0, 1):
        max_edits = (distances + delta).clip(0)
        is_match = PackedLines(originals + mutated).are_within(
            indices, indices + len(originals), max_edits
        )
        assert is_match.tolist() == (distances <= max_edits).tolist()


@pytest.mark.parametrize("changes", [{}, {"edit_percent": 12, "tile_chars": 700}])
def test_matches_brute_force(spark, changes):
    rng = random.Random(1)
    join = replace(queries.CLOSE_LINES, **changes)
    base_lines = [
        "".join(rng.choices("abcé ", k=n))
        for n in (20, 25, 57, 60, 62, 79, 111, 158, 200)
    ]
    lines = [
        mutate_line(rng, base, rng.randint(0, 2 + len(base) // 9))
        for base in base_lines * 20
    ]
    texts = list(dict.fromkeys(lines))

    def is_near_duplicate(line, earlier):
        max_edits = max(join.max_edits, len(line) * join.edit_percent // 100)
        min_len, max_len = sorted([len(line), len(earlier)])
        comparable = join.min_chars <= min_len and max_len - min_len <= max_edits
        return comparable and levenshtein(line, earlier) <= max_edits

    expected = [
        n
        for n, line in enumerate(texts)
        if any(is_near_duplicate(line, e) for e in texts[:n])
    ]
    assert 30 < len(expected) < len(texts) - 10
    result = dedup_lines(create_docs_from_texts(spark, texts), join)
    assert values(result.where("n_near_repeats = 1"), "doc_id") == expected


def find_matches_in_single_tile(texts, edit_percent):
    defaults = {"tile": 0, "searches": True, "content": 0, "number": 0}
    rows = [
        dict(defaults, line_id=n, id=n, chars=len(t), line=t)
        for n, t in enumerate(texts)
    ]
    (matches,) = long_lines._search_tiles(
        edit_percent, iter([pa.RecordBatch.from_pylist(rows)])
    )
    return matches["line_id"].to_pylist()


def test_candidate_pairs_are_bounded_for_repeated_phrases(monkeypatch):
    rng = random.Random(6)
    original_open_pairs = long_lines._SegmentIndex._open_pairs
    pair_counts = []
    texts = [
        "".join(rng.choices("abcdefgh", k=300)) + "Buy now. " * 100 for _ in range(20)
    ]
    texts.append(f"Well. {texts[3]}Buy now. ")

    def spy(*args):
        for entries, hits in original_open_pairs(*args):
            pair_counts.append(len(entries))
            yield entries, hits

    monkeypatch.setattr(long_lines._SegmentIndex, "_open_pairs", spy)
    assert find_matches_in_single_tile(texts, 5) == [20]
    assert sum(pair_counts) < 15 * len(texts) ** 2


@pytest.mark.parametrize("percent", [1, 5, 11, 40])
def test_finds_matches_with_only_one_unedited_segment(percent):
    rng, texts = random.Random(percent), []
    for i in range(400):
        alphabet = [chr(0x4E00 + 40 * i + n) for n in range(40)]
        line = rng.choices(alphabet, k=rng.randint(100, 300))
        edited, num_segments = list(line), len(line) * percent // 100 + 1
        for segment in rng.sample(range(num_segments), num_segments - 1):
            start, end = (n * len(line) // num_segments for n in (segment, segment + 1))
            pos = rng.choice([start, end - 1, rng.randrange(start, end)])
            edited[pos] = rng.choice(["", "x", f"x{line[pos]}", f"{line[pos]}x"])
        texts += ["".join(edited), "".join(line)]
    assert find_matches_in_single_tile(texts, percent) == list(range(1, len(texts), 2))


def test_lines_are_replicated_only_to_length_compatible_tiles(spark, monkeypatch):
    rng, row_counts = random.Random(7), []
    texts = ["".join(rng.choices("abcdefgh", k=400 + n)) for n in range(200)]
    position_expr = (
        "struct(struct(doc_id AS id, 0L AS content) AS document, 0 AS number) AS place"
    )
    lines = create_docs_from_texts(spark, texts).selectExpr(
        "doc_id AS line_id", position_expr, "text AS line", "length(text) AS chars"
    )
    original_map_in_arrow = type(lines).mapInArrow

    def spy(df, *args):
        row_counts.append(df.count())
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(lines), "mapInArrow", spy)
    assert long_lines.find_long_near_duplicates(
        lines, 5, 60, tile_chars=5_000
    ).isEmpty()
    assert len(texts) < sum(row_counts) < 7 * len(texts)
