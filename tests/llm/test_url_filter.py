import random
import re

from pyspark.sql.functions import explode, lit

from gapwise.llm.url_filter import index_rules, apply_url_rules, build_rule_table
from gapwise.operators import skew
from tests.compare import get_physical_plan, values
from tests.llm.made_up import with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string"


def brute_force_filter_url(url, rules):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (url_match[1].lower(), url_match[2]) if url_match else ("", "")
    matching_rules = []
    for action, rule in rules:
        domain, slash, rule_path = rule.partition("/")
        pattern = ".*".join(map(re.escape, (slash + rule_path).split("*")))
        generic_domains = ["*", *(f"~{word}" for word in re.findall("[a-z0-9]+", host))]
        host_matches = domain in generic_domains or f".{host}".endswith(f".{domain}")
        if host_matches and re.match(pattern, path, re.S):
            matching_rules.append(
                (domain not in generic_domains, len(rule), action, rule)
            )
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return host, path, rule, verdict


def test_matches_brute_force_with_and_without_broadcast(spark, monkeypatch):
    rng = random.Random(3)

    def make_host_and_path(path_parts):
        host = ".".join(
            rng.choices(["a", "ab", "x-y", "net", "é"], k=rng.randint(1, 3))
        )
        return host + "/" + "".join(rng.choices(path_parts, k=rng.randint(0, 4)))

    path_parts = ["en", "e", "/", "/", ".", "(", "+", "\\E"]
    rules = [
        (rng.choice(["allow", "block"]), make_host_and_path([*path_parts, "*"]))
        for _ in range(150)
    ]
    rules += [("block", "*/*en/"), ("allow", "*/e"), ("block", "a.net")]
    rules += [("block", "~a"), ("allow", "~y/e"), ("block", "~b")]
    urls = [
        f"http://{make_host_and_path(path_parts)}{rng.choice(['', '?/en/', '#x'])}"
        for _ in range(800)
    ]
    pages_df = spark.createDataFrame(enumerate(urls), PAGES_SCHEMA)
    expected = [
        (page_id, url, *brute_force_filter_url(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert len({row[4] for row in expected}) > 25
    assert values(apply_url_rules(pages_df, build_rule_table(spark, rules))) == expected
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    assert values(apply_url_rules(pages_df, build_rule_table(spark, rules))) == expected


def test_edge_case_urls_and_rule_tie_breaking(spark, capsys):
    rules = [
        ("block", "NET/"),
        ("allow", "site.net/en/"),
        ("allow", "t.org/"),
        ("block", "t.org/"),
    ]
    cases = [
        (None, "https://WWW.Site.net/en/x?q", "site.net/en/", "allow"),
        (1, None, None, "allow"),
        (2, "site.net/en/", None, "allow"),
        (3, "http://site.net", None, "allow"),
        (4, "http://mysite.net/en/", "net/", "block"),
        (4, "http://mysite.net/en/", "net/", "block"),
        (5, "http://site.net/EN/" + "a/" * 50_000, "net/", "block"),
        (6, "http://site.net:80/en/", None, "allow"),
        (7, "http://t.org/", "t.org/", "block"),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[:2] for case in cases], PAGES_SCHEMA)
    )
    verdicts_df = apply_url_rules(pages_df, build_rule_table(spark, rules))
    assert values(verdicts_df, "page_id", "url", "rule", "verdict") == cases
    assert not any(
        "Python" in name or "NestedLoop" in name
        for name in get_physical_plan(verdicts_df, capsys)[0]
    )


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens = ["", "", "", "com", "com", "shop", "shop", "/ads"]
    tokens_df = spark.range(1).select(explode(lit(tokens)))
    rules_df = build_rule_table(
        spark, [("block", "shop.com/ads/ban"), ("block", "*/x*")]
    )
    index_df = index_rules(rules_df, tokens_df.toDF("token"))
    assert values(index_df, "precedence.rule", "token") == [
        ("*/x*", ""),
        ("shop.com/ads/ban", "/ads"),
    ]


def test_empty_pages_and_empty_rules(spark):
    pages_df = spark.createDataFrame([(1, "http://a.org/")], PAGES_SCHEMA)
    assert values(
        apply_url_rules(pages_df, build_rule_table(spark, []), "block"), "verdict"
    ) == ["block"]
    assert (
        apply_url_rules(
            pages_df.limit(0), build_rule_table(spark, [("block", "org/")])
        ).count()
        == 0
    )
