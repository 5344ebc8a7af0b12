"""Queries that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from gapwise.llm import bpe, corpus
from gapwise.llm.edit_join import EditJoin
from gapwise.llm.fertility import Vocabularies
from gapwise.llm.line_dedup import dedup_lines
from gapwise.llm.mixing import assign_cyclic_weights, plan_mix
from gapwise.llm.pii import detect_pii, fit_span_model
from gapwise.llm.quality import QUALITY_METRICS, evaluate_quality
from gapwise.llm.simhash import near_duplicate_groups
from gapwise.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from gapwise.llm.url_filter import (
    ALLOW,
    BLOCK,
    HOST_WITH,
    apply_url_rules,
    is_domain_rule,
    build_rule_table,
)

SITE_RULES = (
    (BLOCK, "net/"),
    (ALLOW, "example.net/en/"),
    (BLOCK, "example.com/de/"),
    (ALLOW, "org/fr/"),
)
# Hostname keywords typical of gambling, drug, loan and adult spam.
SPAM_WORDS = "bets betting casino cialis jackpot payday pills poker porn viagra warez xxx".split()
# Block spam hosts and non-content paths on any site. These apply only when no site rule matches.
PATTERN_RULES = (
    *((BLOCK, HOST_WITH + word) for word in SPAM_WORDS),
    (BLOCK, "*/wp-admin/"),
    (BLOCK, "*/wp-login.php"),
    (BLOCK, "*/cgi-bin/"),
    (BLOCK, "*/ads/"),
    (BLOCK, "*/*/ads/"),
    (BLOCK, "*/cart/"),
    (BLOCK, "*/checkout/"),
)

CLOSE_LINES = EditJoin(max_edits=2, edit_percent=5)

SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2.0

TOXIC_FROM = 0.7
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

_RULE_BASED_KINDS = ("email", "ip", "card", "phone")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an allow/block verdict for each page URL, with the deciding site rule or pattern."""
    rules = build_rule_table(spark, SITE_RULES + PATTERN_RULES)
    verdicts = apply_url_rules(
        corpus.read_pages(spark, data_dir).select("page_id", "url"), rules
    )
    is_site_rule = is_domain_rule(col("rule"))
    return verdicts.select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("pattern"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove document lines that are within two edits, or 5% of their length, of earlier lines."""
    return dedup_lines(
        corpus.read_documents(spark, data_dir).select("doc_id", "text"), CLOSE_LINES
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Flag each document as kept or rejected by length, repetition and tokeniser fertility."""
    verdicts = evaluate_quality(
        corpus.read_documents(spark, data_dir), Vocabularies.read(tokenizer_dir)
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "script",
        *QUALITY_METRICS,
        "outside",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate words per document for a mix with a 150% budget and up to two epochs per source."""
    docs = corpus.read_documents(spark, data_dir)
    mix_plan = plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "repetitions"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    codec = production_codec(tokenizer_dir)
    encoded = bpe.encode(corpus.read_documents(spark, data_dir), codec, packed=True)
    keep_cols = ("doc_id", "n_tokens", "ids_sha256")
    decoded = bpe.decode(
        encoded.withColumn("ids_sha256", sha2("token_ids", 256)), codec, keep_cols
    )
    return decoded.select(*keep_cols, sha2("decoded", 256).alias("decoded_sha256"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's minimum id, at Hamming radius 3."""
    groups = near_duplicate_groups(corpus.read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the ``certain`` spans."""

    def serialize_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_certain_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    docs = corpus.read_documents(spark, data_dir).select("doc_id", "text")
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return detect_pii(docs, fit_span_model(docs)).select(
        "doc_id",
        *(count_certain_spans(kind).alias(f"n_{kind}") for kind in _RULE_BASED_KINDS),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained without the held-out labels."""
    docs = corpus.read_documents(spark, data_dir)
    scored = score_toxicity(docs, toxicity_model(docs, data_dir))
    predicted = (col("score") >= TOXIC_FROM).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a model on ``docs`` using the labels in ``data_dir``, excluding the held-out split."""
    return train_toxicity(
        docs, corpus.read_labels(docs.sparkSession, data_dir).where(~is_held_out())
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic one-third split reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def production_codec(tokenizer_dir: str | None = None) -> bpe.Codec:
    """Load the multilingual byte-level BPE codec used to encode the output corpus."""
    return bpe.Codec(
        bpe.read_ranks(corpus.resolve_tokenizer_path(VOCABULARY, tokenizer_dir))
    )
