"""Merkle trees over paragraphs and sections, in built-in functions only.

A paragraph is a piece of text between line feeds. A section ends after a blank paragraph, before
a ``#`` heading, and after one paragraph in eight, chosen by its hash. Since these boundaries
depend on content and not on position, an insertion changes only the branch that it falls in.

Equal roots mean equal texts. Where roots differ, the differing branches lead to the edits.
A paragraph also carries short hashes of its clauses, which tell how much of it an edit has left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from gapwise.llm.arrays import let_and_release, prefix_scan, runs, total
from gapwise.llm.corpus import has_word, lines, null_to_empty

OLD, NEW = "old", "new"

# A hash in hexadecimal sorts before this with a chance of two in sixteen.
_SECTION_BOUNDARY_THRESHOLD = "2"
# Ends after 64 characters or at punctuation, where the cuts fall in step again after an insertion.
_CLAUSE_PATTERN = r"\P{P}{1,64}+\p{P}*+|\p{P}++"


def fingerprint(docs: DataFrame) -> DataFrame:
    """Add the ``tree`` of each ``text`` and its root as ``fingerprint``; null counts as empty."""
    trees = docs.withColumn("tree", build_merkle_tree(col("text")))
    return trees.withColumn("fingerprint", col("tree.root"))


def build_merkle_tree(text: Column) -> Column:
    """``root``, ``n_chars`` and the ``sections``, each with its ``hash`` and ``paragraphs``.

    A paragraph has a ``hash``, lies from ``start`` up to ``end`` in code points, and consists of
    ``clauses`` (``hash``, ``n_chars``). The empty text, and null, has one empty paragraph.
    """

    def tree(sections: Column) -> Column:
        last = element_at(element_at(sections, -1)["paragraphs"], -1)
        return struct(
            _parent_hash("root", sections).alias("root"),
            last["end"].alias("n_chars"),
            sections.alias("sections"),
        )

    return let_and_release(
        let_and_release(lines(null_to_empty(text)), _build_sections), tree
    )


def locate_edits(old: Column, new: Column) -> Column:
    """The paragraphs that only one of two trees has, as (``side``, ``start``, ``end``).

    ``side`` is ``OLD`` or ``NEW``. Sections that both trees have are not looked into. Text that
    was only moved or repeated changes the root, but need not show here.
    """
    places = transform(
        _diff_paragraphs(old, new), lambda leaf: leaf.dropFields("hash", "clauses")
    )
    return sort_array(places)


def tree_similarity(old: Column, new: Column) -> Column:
    """The share of two texts that no edit has touched: 1 only if they are equal.

    Of an edited paragraph, the line feed counts as touched, and each clause that the other tree's
    edited paragraphs lack.
    """

    def clauses(leaf: Column) -> Column:
        return transform(
            leaf["clauses"], lambda node: _tag_with_side(node, leaf["side"], "n_chars")
        )

    def touched_chars(leaves: Column) -> Column:
        changed = _unmatched_nodes(flatten(transform(leaves, clauses)))
        return total(changed["n_chars"]) + size(leaves)

    differ = (old["root"] != new["root"]).cast("bigint")
    touched = greatest(
        let_and_release(_diff_paragraphs(old, new), touched_chars), differ
    )
    return 1 - touched / (old["n_chars"].cast("bigint") + new["n_chars"] + 2)


def _diff_paragraphs(old: Column, new: Column) -> Column:
    """The paragraphs on one ``side`` only, found by descending into the branches that differ."""

    def sections(tree: Column, side: str) -> Column:
        return transform(
            tree["sections"], lambda node: _tag_with_side(node, lit(side), "paragraphs")
        )

    def paragraphs(section: Column) -> Column:
        side = section["side"]
        fields = ("start", "end", "clauses")
        return transform(
            section["paragraphs"], lambda node: _tag_with_side(node, side, *fields)
        )

    branches = _unmatched_nodes(concat(sections(old, OLD), sections(new, NEW)))
    leaves = _unmatched_nodes(flatten(transform(branches, paragraphs)))
    return when(old["root"] == new["root"], array()).otherwise(leaves)


def _build_sections(paragraphs: Column) -> Column:
    def leaves(stops: Column) -> Column:
        return zip_with(paragraphs, stops, _build_leaf_node)

    def group(nodes: Column) -> Column:
        def opens(index: Column) -> Column:
            return (
                (nodes[index - 1]["hash"] < _SECTION_BOUNDARY_THRESHOLD)
                | ~has_word(paragraphs[index - 1])
                | paragraphs[index].startswith("#")
            )

        return transform(runs(nodes, opens), _build_section_node)

    widths = transform(paragraphs, lambda paragraph: length(paragraph) + 1)
    stops = let_and_release(
        widths, lambda each: prefix_scan(each, lambda left, right: left + right)
    )
    return let_and_release(leaves(stops), group)


def _build_leaf_node(paragraph: Column, stop: Column) -> Column:
    return struct(
        _hash("paragraph", paragraph).alias("hash"),
        (stop - 1 - length(paragraph)).alias("start"),
        (stop - 1).alias("end"),
        transform(
            regexp_extract_all(paragraph, lit(_CLAUSE_PATTERN), 0), _build_clause_node
        ).alias("clauses"),
    )


def _build_clause_node(clause: Column) -> Column:
    return struct(xxhash64(clause).alias("hash"), length(clause).alias("n_chars"))


def _build_section_node(leaves: Column) -> Column:
    return struct(
        _parent_hash("section", leaves).alias("hash"), leaves.alias("paragraphs")
    )


def _hash(level: str, content: Column) -> Column:
    """Naming the level keeps a text from passing for the hashes of another's children."""
    return sha2(concat(lit(f"{level}:"), content), 256)


def _parent_hash(level: str, children: Column) -> Column:
    return _hash(level, array_join(children["hash"], ""))


def _tag_with_side(node: Column, side: Column, *fields: str) -> Column:
    rest = (node[name].alias(name) for name in fields)
    return struct(node["hash"].alias("hash"), side.alias("side"), *rest)


def _unmatched_nodes(nodes: Column) -> Column:
    """The nodes whose hash occurs on one side only."""

    def one_sided(ordered: Column) -> Column:
        alike = runs(
            ordered, lambda index: ordered[index]["hash"] != ordered[index - 1]["hash"]
        )
        return F.filter(
            alike, lambda run: run[0]["side"] == element_at(run, -1)["side"]
        )

    return flatten(let_and_release(sort_array(nodes), one_sided))
