from hashlib import sha256

import pytest
from pyspark.sql.functions import col, flatten, inline

from gapwise.llm.fingerprints import (
    fingerprint,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from tests.compare import get_physical_plan, values
from tests.llm.made_up import EDGE_CASE_DOCS, create_docs_from_texts, prose, split_words

PARAGRAPHS = [prose(seed, 10) for seed in range(200)]


def brute_force_root_hash(text):
    def digest(level, content):
        return sha256(f"{level}:{content}".encode()).hexdigest()

    sections, at_boundary = [], True
    for paragraph in (text or "").split("\n"):
        if at_boundary or paragraph.startswith("#"):
            sections.append("")
        leaf_hash = digest("paragraph", paragraph)
        sections[-1] += leaf_hash
        at_boundary = leaf_hash[0] in "01" or not split_words(paragraph)
    return digest("root", "".join(digest("section", section) for section in sections))


def compare(spark, old, new):
    trees = spark.createDataFrame([(old, new)], "old string, new string").select(
        *(build_merkle_tree(col(side)).alias(side) for side in ("old", "new"))
    )
    pair = col("old"), col("new")
    row = trees.select(
        "*", locate_edits(*pair).alias("edits"), tree_similarity(*pair)
    ).first()
    texts = {"old": old, "new": new}
    return row, [
        (edit.side, texts[edit.side][edit.start : edit.end]) for edit in row.edits
    ]


def test_edge_case_root_hashes_match_brute_force(odd_docs):
    actual = values(fingerprint(odd_docs), "fingerprint")
    assert actual == sorted(brute_force_root_hash(row.text) for row in EDGE_CASE_DOCS)


def test_only_identical_texts_share_a_root_hash(spark):
    texts = ["a\nb", "b\na", "a\n\nb", "a\nb\n", "ab", "a\n# b", "a\nb\nb", "\n", ""]
    roots = values(
        fingerprint(create_docs_from_texts(spark, [*texts, "a\nb", None])),
        "fingerprint",
    )
    assert len(set(roots)) == len(texts)


def test_edits_are_located_and_other_subtrees_are_unchanged(spark):
    edited = [
        *PARAGRAPHS[:20],
        "😀 inserted",
        *PARAGRAPHS[20:150],
        "changed",
        *PARAGRAPHS[151:],
    ]
    row, edits = compare(spark, "\n".join(PARAGRAPHS), "\n".join(edited))
    assert edits == [
        ("new", "😀 inserted"),
        ("new", "changed"),
        ("old", PARAGRAPHS[150]),
    ]
    old_hashes, new_hashes = (
        {section.hash for section in tree.sections} for tree in (row.old, row.new)
    )
    assert len(old_hashes) > 15 and len(new_hashes - old_hashes) <= 4
    assert 0.99 < row[-1] < 1


@pytest.mark.parametrize(
    "old, new, expected",
    [
        ("a", "a", 1),
        (None, "", 1),
        ("a", "", 0),
        ("a\nb", "a\nc", 0.5),
        ("a\nb", "b\na", 7 / 8),
    ],
)
def test_tree_similarity(spark, old, new, expected):
    assert compare(spark, old, new)[0][-1] == expected


def test_similarity_reflects_edit_size_within_a_paragraph(spark):
    text = " ".join(PARAGRAPHS[:100])
    other = " ".join(PARAGRAPHS[100:])
    half = len(text) // 2
    assert compare(spark, text, f"😀 inserted {text}")[0][-1] == pytest.approx(
        0.99, abs=0.01
    )
    assert compare(spark, text, text[:half] + other[:half])[0][-1] == pytest.approx(
        0.5, abs=0.05
    )
    assert compare(spark, text, other)[0][-1] < 0.05


def test_clause_lengths_sum_to_paragraph_length(odd_docs):
    leaves = fingerprint(odd_docs).select(inline(flatten("tree.sections.paragraphs")))
    for leaf in leaves.collect():
        assert sum(clause.n_chars for clause in leaf.clauses) == leaf.end - leaf.start


def test_avoids_python_udfs_and_shuffles_and_handles_empty_input(
    odd_docs, no_docs, capsys
):
    _, plan = get_physical_plan(fingerprint(odd_docs), capsys)
    assert "Python" not in plan and "Exchange" not in plan
    assert fingerprint(no_docs).count() == 0
