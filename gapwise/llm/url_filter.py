"""URL filtering with allow and block rules, using only built-in Spark functions.

Each rule is indexed by one literal token that every matching URL must contain: the one that is
rarest among the input URLs. URLs are joined to candidate rules on that token, and only those
rules' regexes are evaluated. Cost scales with the number of candidates, not the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    ltrim,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    struct,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from gapwise.llm.corpus import ascii_lower, null_to_empty
from gapwise.operators.skew import broadcast_if_small
from gapwise.spark import create_literal_df
from gapwise.storage.folders import truncate_lineage

ALLOW, BLOCK = "allow", "block"
ANY_HOST = "*"
HOST_WITH = "~"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TOKEN = "[A-Za-z0-9]+"
# Skip tokens next to a wildcard or at the end of a rule's path: they may be part of a longer token.
_WHOLE_TOKEN = "(?<=[^A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
# Added to every URL, as the fallback join key for rules with no other token.
_CATCH_ALL_TOKEN = ""


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build rules for :func:`apply_url_rules` from pairs like ``("block", "example.com/ads/")``."""
    rows = []
    for action, rule in rules:
        host, slash, path = rule.partition("/")
        rows.append({"action": action, "host": host, "path": slash + path})
    return create_literal_df(spark, rows, "action string, host string, path string")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the winning ``rule`` and the ``verdict``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path, where
    ``*`` is a wildcard. The rule's host may also be ``*`` to match any host, or ``~word`` to match
    hosts containing that whole word. Domain rules take precedence over host patterns, then longer
    rules over shorter ones, then block over allow. If no rule matches, ``rule`` is null and the
    verdict is ``default``. A URL that is null or has no ``://`` gets an empty host and path.

    Args:
        pages: DataFrame with ``page_id`` and ``url`` columns.
        rules: any number of (``action``, ``host``, ``path``) rows. A null path is treated as empty.
            Rules with a null host, or an action other than ``ALLOW`` or ``BLOCK``, are ignored.
    """
    url = null_to_empty("url")
    page_key = struct("page_id", "url")
    url_parts = {
        "host": ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)),
        "path": regexp_extract(url, _HOST_AND_PATH, 2),
    }
    parsed = pages.drop("rule", "verdict").withColumns(url_parts)
    url_tokens = parsed.select(
        page_key.alias("page"),
        concat("host", "path").alias("location"),
        explode(_extract_url_tokens(_TOKEN)).alias("token"),
    )
    rule_index = broadcast_if_small(index_rules(rules, url_tokens.select("token")))
    best_matches = (
        url_tokens.join(rule_index, "token")
        .where(rlike("location", "expression"))
        .groupBy("page")
        .agg(F.max("precedence").alias("winner"))
    )
    keyed_pages = parsed.select(struct("*").alias("own"), page_key.alias("page"))
    return keyed_pages.join(best_matches, "page", "left").select(
        "own.*",
        col("winner.rule").alias("rule"),
        coalesce("winner.action", lit(default)).alias("verdict"),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return one row per rule: its rarest ``token``, regex ``expression`` and ``precedence``."""
    valid_rules = rules.where(
        col("host").isNotNull() & col("action").isin(ALLOW, BLOCK)
    ).select(
        "action", ascii_lower("host").alias("host"), null_to_empty("path").alias("path")
    )
    rule_tokens = truncate_lineage(
        valid_rules.withColumn("token", explode(_extract_url_tokens(_WHOLE_TOKEN)))
    )
    candidate_tokens = broadcast_if_small(rule_tokens.select("token"))
    token_counts = truncate_lineage(
        url_tokens.join(candidate_tokens, "token", "semi").groupBy("token").count()
    )
    token_sort_key = struct(zeroifnull("count"), -length("token"), "token")
    rule = concat("host", "path")
    precedence = struct(
        is_domain_rule(rule).alias("names_host"),
        length(rule).alias("length"),
        "action",
        rule.alias("rule"),
    )
    return truncate_lineage(
        rule_tokens.join(token_counts, "token", "left")
        .groupBy("action", "host", "path")
        .agg(min_by("token", token_sort_key).alias("token"))
        .select(
            "token",
            _build_rule_regex().alias("expression"),
            precedence.alias("precedence"),
        )
    )


def is_domain_rule(rule: Column) -> Column:
    """Return whether a rule targets a specific domain rather than a host pattern."""
    return (substring_index(rule, "/", 1) != ANY_HOST) & ~rule.startswith(HOST_WITH)


def _extract_url_tokens(path_token_pattern: str) -> Column:
    """Return the distinct tokens of ``host`` and ``path``, prefixing path tokens with a slash."""
    host_tokens = regexp_extract_all("host", lit(_TOKEN), 0)
    path_tokens = regexp_extract_all("path", lit(path_token_pattern), 0)
    prefixed_tokens = transform(path_tokens, lambda token: concat(lit("/"), token))
    return array_distinct(
        concat(host_tokens, prefixed_tokens, array(lit(_CATCH_ALL_TOKEN)))
    )


def _build_rule_regex() -> Column:
    """Build a regex matching a host followed by a path. Atomic groups prevent backtracking."""
    host = col("host")
    escaped_host = regexp_replace(ltrim(host, lit(HOST_WITH)), r"\p{Punct}", r"\\$0")
    escaped_path = regexp_replace("path", r"[\p{Punct}&&[^*]]", r"\\$0")
    domain_regex = concat(lit(r"(?:[^/]*\.)?"), escaped_host, lit("(?![^/])"))
    word_regex = concat(
        lit("(?>[^/]*?(?<![a-z0-9])"), escaped_host, lit("(?![a-z0-9]))[^/]*+")
    )
    return concat(
        lit(r"(?s)\A"),
        when(host == ANY_HOST, "[^/]*+")
        .when(host.startswith(HOST_WITH), word_regex)
        .otherwise(domain_regex),
        lit("(?>"),
        replace(escaped_path, lit("*"), lit(")(?>.*?")),
        lit(")"),
    )
