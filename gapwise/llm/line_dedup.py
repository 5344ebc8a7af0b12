"""Remove lines that are exact or near duplicates of an earlier line in the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    first,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from gapwise.llm.arrays import let
from gapwise.llm.corpus import document_key, has_word, lines
from gapwise.llm.edit_join import EditJoin
from gapwise.llm.execution import eager_shuffle_cleanup
from gapwise.llm.long_lines import find_long_near_duplicates
from gapwise.storage.folders import truncate_lineage, scratch_table

COUNT_COLUMNS = ("n_lines", "n_exact_repeats", "n_near_repeats")


def dedup_lines(docs: DataFrame, join: EditJoin = EditJoin()) -> DataFrame:
    """Remove duplicate lines from each document's ``text``.

    A line is dropped if it equals any earlier line, retained or not, or is a near duplicate of one
    as defined by ``join``. Lines are ordered by ``doc_id`` (nulls last), then by line number. The
    first occurrence is therefore retained, and no retained line is a near duplicate of an earlier
    one. Lines without words are always retained. Null text stays null, and a document whose lines
    are all dropped gets empty text. Duplicate rows count as one document and get the same result.

    Adds ``n_lines``, the original number of lines containing a word, and ``n_exact_repeats`` and
    ``n_near_repeats``, the numbers dropped as exact and near duplicates.
    """
    texts = docs.select(document_key().alias("document"), "text")
    with (
        eager_shuffle_cleanup(docs.sparkSession),
        scratch_table(
            _find_first_occurrences(texts, join), "distinct-lines"
        ) as distinct_lines,
        scratch_table(
            _find_candidate_lines(distinct_lines, texts, join), "suspects"
        ) as candidates,
    ):
        near_dups = join.near_repeats(candidates)
        if join.long_from:
            eligible = distinct_lines.where(col("chars") >= join.min_chars)
            long_dups = find_long_near_duplicates(
                eligible, join.edit_percent, join.long_from, join.tile_chars
            )
            near_dups = near_dups.union(long_dups).distinct()
        near_dups = near_dups.withColumn("is_near", lit(True))
        doc_summaries = truncate_lineage(
            distinct_lines.join(near_dups, "line_id", "left")
            .groupBy("place.document")
            .agg(
                collect_list(when(isnull("is_near"), col("place.number"))).alias(
                    "stay"
                ),
                count("is_near").alias("n_near"),
            )
        )
    packed = docs.drop(*COUNT_COLUMNS).select(
        document_key().alias("document"), struct("*").alias("row")
    )
    retained_indices = coalesce("stay", array())
    n_near = zeroifnull("n_near")
    rebuilt = let(
        lines("row.text"), lambda all_lines: _rebuild_text(all_lines, retained_indices)
    )
    n_lines = zeroifnull("outcome.n_lines").cast("bigint")
    return (
        packed.join(doc_summaries, "document", "left")
        .withColumn("outcome", rebuilt)
        .withColumn("row", col("row").withField("text", col("outcome.text")))
        .select(
            "row.*",
            n_lines.alias("n_lines"),
            (n_lines - size(retained_indices) - n_near).alias("n_exact_repeats"),
            n_near.alias("n_near_repeats"),
        )
    )


def _find_first_occurrences(texts: DataFrame, join: EditJoin) -> DataFrame:
    """Return the ``line_id``, first position (``place``) and ``keys`` of each distinct line.

    Materialize the result to make the IDs stable.

    Lines are deduplicated by a 128-bit hash, and map-side aggregation combines copies of a common
    line before the shuffle. The text is not shuffled unless the long-line search needs it, in
    which case ``line`` and ``chars`` are included as well.
    """
    line = col("line")
    value_cols = ("keys", "chars", "line") if join.long_from else ("keys",)
    all_lines = texts.select(
        "document", posexplode(lines("text")).alias("number", "line")
    )
    hashed = join.with_keys(all_lines.where(has_word(line))).select(
        xxhash64(line).alias("high"),
        xxhash64("chars", line).alias("low"),
        struct("document", "number").alias("place"),
        *value_cols,
    )
    distinct = hashed.groupBy("high", "low").agg(
        F.min("place").alias("place"), *(first(name).alias(name) for name in value_cols)
    )
    return distinct.select(
        monotonically_increasing_id().alias("line_id"), "place", *value_cols
    )


def _find_candidate_lines(
    distinct_lines: DataFrame, texts: DataFrame, join: EditJoin
) -> DataFrame:
    """Return the lines whose join keys collide, including their ``line`` and ``place``."""
    keyed = distinct_lines.where(col("keys").isNotNull())
    candidates = join.collisions(keyed).join(keyed.drop("keys", "chars"), "line_id")
    return candidates if join.long_from else _with_line_text(candidates, texts)


def _with_line_text(positions: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the text at each ``place`` and add it as ``line``."""
    positions_by_doc = positions.groupBy("place.document").agg(
        collect_list(struct(*positions.columns)).alias("wanted")
    )

    def fetch_lines(all_lines: Column) -> Column:
        return transform(
            "wanted", lambda x: x.withField("line", all_lines[x["place"]["number"]])
        )

    matched_docs = texts.join(positions_by_doc, "document").dropDuplicates(["document"])
    return matched_docs.select(inline(let(lines("text"), fetch_lines)))


def _rebuild_text(all_lines: Column, retained_indices: Column) -> Column:
    def build_result(blank_indices: Column) -> Column:
        output_lines = transform(
            sort_array(concat(retained_indices, blank_indices)), lambda i: all_lines[i]
        )
        n_lines = array_size(all_lines) - array_size(blank_indices)
        return struct(
            array_join(output_lines, "\n").alias("text"), n_lines.alias("n_lines")
        )

    index_if_blank = transform(all_lines, lambda line, i: when(~has_word(line), i))
    return let(F.filter(index_if_blank, lambda i: i.isNotNull()), build_result)
