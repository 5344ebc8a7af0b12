"""Detect the license of each file using only built-in Spark functions.

License files, and the headers and notices in other files, are matched against templates by TF-IDF
cosine similarity. The vectors are sparse, so a passage is joined only to templates that share a
term with it. A file that declares no license inherits one from the nearest enclosing directory
with a license file.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    explode,
    get,
    inline,
    isnull,
    left,
    length,
    lit,
    log,
    lower,
    max_by,
    md5,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from gapwise.llm.arrays import let, runs
from gapwise.llm.corpus import null_to_empty
from gapwise.llm.license_templates import PROPRIETARY, TEMPLATES
from gapwise.operators.skew import broadcast_if_small
from gapwise.spark import create_literal_df
from gapwise.storage.folders import truncate_lineage, scratch_table

_ADDED = ("license", "similarity", "inherited_from")

_LICENSE_FILE = r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying|copyright)(?:[-._][^/]*)?\z"
# Word frequencies are estimated from a sample of file prefixes. This only affects performance.
_SAMPLE_FILES, _SAMPLE_CHARS = 1_000, 2_000
# Upper bound on the rounding error in a cosine similarity.
_ROUNDING = 1e-6
# Blocks end at blank lines; paragraphs also end at lines containing only comment markers.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_BLOCK_BREAK = r"\n\h*+\r?\n"
_SENTENCE_BREAK = r"\n|[.!?]\h++"
_TERM = r"\p{L}++|[0-9]++(?:\.[0-9]++)*+"


def build_template_table(
    spark: SparkSession, templates: Iterable[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Build the templates DataFrame for :func:`scan_licenses` from (license, text) pairs."""
    rows = [{"license": name, "text": text} for name, text in templates]
    return create_literal_df(spark, rows, "license string, text string")


def scan_licenses(
    files: DataFrame, templates: DataFrame, min_similarity: float = 0.7
) -> DataFrame:
    """Add ``license``, ``similarity`` and ``inherited_from`` columns to each file.

    Notices are matched anywhere in a file. The most similar template is chosen, with ties broken
    by license name. "All rights reserved" has the lowest priority, since many open-source licenses
    begin with it. ``inherited_from`` is the path of the inherited license file, or null if the file
    declares its own license. All three columns are null when there is no match.

    Args:
        files: has ``repository``, ``path`` (``/``-separated) and ``text``. Null text is treated as
            empty and a null path as being in the root directory. Files without a repository do
            not inherit a license.
        templates: any number of (``license``, ``text``) rows; rows with a null are ignored.
    """
    file_key = struct("repository", "path", xxhash64("text").alias("content"))
    index = _TemplateIndex(templates)
    passages = _passages(index.cues(files, min_similarity))
    notices = files.select(file_key.alias("file"), explode(passages).alias("text"))
    with scratch_table(notices.withColumn("passage", md5("text")), "notices") as staged:
        distinct_passages = staged.select("passage", "text").dropDuplicates(["passage"])
        matches = truncate_lineage(
            index.best_matches(distinct_passages, min_similarity)
        )
        declared = truncate_lineage(
            staged.join(matches, "passage")
            .groupBy("file")
            .agg(F.min("match").alias("stated"))
        )
    inherited = truncate_lineage(
        _inheritance(files.select(file_key.alias("file")), declared)
    )
    packed = files.drop(*_ADDED).select(
        struct("*").alias("row"), file_key.alias("file")
    )
    match = coalesce("stated", "nearest.stated")
    return (
        packed.join(broadcast_if_small(declared), "file", "left")
        .withColumn("directory", _directory())
        .join(broadcast_if_small(inherited), "directory", "left")
        .select(
            "row.*",
            match["license"].alias("license"),
            (1 - match["distance"]).alias("similarity"),
            when(isnull("stated"), col("nearest.path")).alias("inherited_from"),
        )
    )


def _passages(cues: Sequence[str]) -> Column:
    """Extract the blocks, paragraphs, sentences and whole license files that contain a cue word."""

    def has_cue(text: Column) -> Column:
        return exists(_tokenize(text), lambda word: word.isin(*cues))

    def extract_passages(text: Column) -> Column:
        full_text = when(col("path").rlike(_LICENSE_FILE), array(text)).otherwise(
            array()
        )
        parts = (
            split(text, sep)
            for sep in (_BLOCK_BREAK, _PARAGRAPH_BREAK, _SENTENCE_BREAK)
        )
        return when(
            has_cue(text), array_distinct(F.filter(concat(full_text, *parts), has_cue))
        )

    return let(lower("text"), extract_passages)


def _tokenize(text: Column) -> Column:
    us_spelling = replace(lower(text), lit("licenc"), lit("licens"))
    normalized = regexp_replace(us_spelling, r"\.(?<=[0-9]\.)0\b", "")
    return regexp_extract_all(normalized, lit(_TERM), 0)


def _term_weights(texts: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per unigram or bigram ``term`` with sublinear ``frequency``."""

    def add_bigrams(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return sort_array(
            concat(words, F.filter(bigrams, lambda bigram: bigram.isNotNull()))
        )

    def compute_frequencies(terms: Column) -> Column:
        return transform(
            runs(terms, lambda index: terms[index] != terms[index - 1]),
            lambda run: struct(
                run[0].alias("term"), (1 + log(size(run))).alias("frequency")
            ),
        )

    words = _tokenize(col("text"))
    other_cols = (name for name in texts.columns if name != "text")
    return texts.select(
        *other_cols, inline(let(let(words, add_bigrams), compute_frequencies))
    )


class _TemplateIndex:
    """Inverted index of L2-normalized TF-IDF vectors, with one row per template and term."""

    def __init__(self, templates: DataFrame) -> None:
        unique_templates = truncate_lineage(
            templates.select("license", "text").dropna().distinct()
        )
        self._count = unique_templates.count()
        template_key = struct("license", md5("text").alias("wording"))
        terms = _term_weights(
            unique_templates.select(template_key.alias("template"), "text")
        )
        term_idf = truncate_lineage(
            terms.groupBy("term").agg(self._idf(count("*")).alias("idf"))
        )
        self._rarity = broadcast_if_small(term_idf)
        self._postings = truncate_lineage(
            self._unit_vectors(terms, "template", "expected")
        )

    def cues(self, files: DataFrame, min_similarity: float) -> list[str]:
        """Return the cue words; a passage needs one to reach ``min_similarity`` with any template.

        This is prefix filtering: cosine similarity is bounded by the norm of the template vector
        restricted to the shared terms. Each template contributes its words, rarest in ``files``
        first, until the terms made up of its remaining words cannot reach the threshold.
        """
        sample = files.select(left("text", lit(_SAMPLE_CHARS)).alias("text"))
        words = sample.limit(_SAMPLE_FILES).select(
            explode(_tokenize(col("text"))).alias("word")
        )
        rank = struct(zeroifnull("count"), -length("word"), "word")
        most_common_first = Window.partitionBy("template").orderBy(desc("rarest"))
        prefix_terms = (
            self._postings.withColumn("word", explode(split("term", " ")))
            .join(words.groupBy("word").count(), "word", "left")
            .groupBy("template", "term", "expected")
            .agg(F.min(rank).alias("rarest"))
            .withColumn(
                "reach", sqrt(F.sum(col("expected") ** 2).over(most_common_first))
            )
            .where(col("reach") >= min_similarity - _ROUNDING)
        )
        return sorted(
            word for (word,) in prefix_terms.select("rarest.word").distinct().collect()
        )

    def best_matches(self, passages: DataFrame, min_similarity: float) -> DataFrame:
        """Return the best ``match`` for each matching ``passage``; better matches sort first."""
        similarities = (
            self._unit_vectors(_term_weights(passages), "passage", "found")
            .join(broadcast_if_small(self._postings), "term")
            .groupBy("passage", "template")
            .agg(F.round(F.sum(col("found") * col("expected")), 9).alias("cosine"))
            .where(col("cosine") >= min_similarity)
        )
        match = struct(
            (col("template.license") == PROPRIETARY).alias("gives_way"),
            (1 - col("cosine")).alias("distance"),
            col("template.license").alias("license"),
        )
        return similarities.groupBy("passage").agg(F.min(match).alias("match"))

    def _idf(self, doc_freq: Column) -> Column:
        return 1 + log((1 + self._count) / (1 + doc_freq))

    def _unit_vectors(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """Compute L2-normalized TF-IDF weights for each ``key``.

        Out-of-vocabulary terms contribute only to the norm, using the maximum IDF.
        """
        weight = col("frequency") * coalesce("idf", self._idf(lit(1)))
        known_term = when(
            col("idf").isNotNull(), struct("term", weight.alias("weight"))
        )
        return (
            rows.join(self._rarity, "term", "left")
            .groupBy(key)
            .agg(
                F.sum(weight * weight).alias("squares"),
                collect_list(known_term).alias("known"),
            )
            .select(key, "squares", inline("known"))
            .select(key, "term", (col("weight") / sqrt("squares")).alias(name))
        )


def _directory() -> Column:
    """Build the directory key of a ``file``: its ``repository`` and path components (``steps``)."""
    parts = regexp_extract_all(
        null_to_empty("file.path"), lit("(?<![^/])[^/]++(?=/)"), 0
    )
    normalized = array_remove(parts, ".")
    return struct(col("file.repository").alias("repository"), normalized.alias("steps"))


def _inheritance(files: DataFrame, declared: DataFrame) -> DataFrame:
    """Find the ``nearest`` license file in each ``directory`` or its ancestors, if there is one."""
    is_license_file = (
        col("file.path").rlike(_LICENSE_FILE) & col("file.repository").isNotNull()
    )
    directory_licenses = truncate_lineage(
        declared.where(is_license_file)
        .groupBy(_directory().alias("ancestor"))
        .agg(F.min(struct("stated", col("file.path").alias("path"))).alias("grant"))
    )
    directory = col("directory")
    parts = col("directory.steps")
    return (
        files.select(_directory().alias("directory"))
        .distinct()
        .withColumn("depth", explode(sequence(lit(0), size(parts))))
        .withColumn(
            "ancestor", directory.withField("steps", F.slice(parts, 1, col("depth")))
        )
        .join(directory_licenses, "ancestor")
        .groupBy("directory")
        .agg(max_by("grant", "depth").alias("nearest"))
    )
