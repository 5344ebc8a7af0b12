"""Check query-specific columns against hand-computed results. All personal data is synthetic."""

from collections import Counter
from hashlib import sha256

import duckdb

from gapwise.llm import corpus, expected_sql, queries
from tests.compare import values
from tests.llm.made_up import Doc, create_docs_from_texts, create_docs_df


def write_table_folder(df, folder, table_name="documents"):
    df.write.parquet(f"{folder}/{table_name}.parquet")
    return str(folder)


def test_url_verdicts(spark, tmp_path):
    cases = {
        "http://A.Example.NET/en/1?x": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
            None,
        ),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block", None),
        "http://example.org/fr/ads/": (
            "example.org",
            "/fr/ads/",
            "org/fr/",
            "allow",
            None,
        ),
        "http://example.org/es/ads/": (
            "example.org",
            "/es/ads/",
            None,
            "block",
            "*/*/ads/",
        ),
        "http://example.com#/de/": ("example.com", "", None, "allow", None),
        "http://top-casino.example": (
            "top-casino.example",
            "",
            None,
            "block",
            "~casino",
        ),
        "http://alphabets.example/bets": (
            "alphabets.example",
            "/bets",
            None,
            "allow",
            None,
        ),
        "http://poker.example.org/fr/": (
            "poker.example.org",
            "/fr/",
            "org/fr/",
            "allow",
            None,
        ),
        None: ("", "", None, "allow", None),
    }
    pages_df = spark.createDataFrame(enumerate(cases), "page_id bigint, url string")
    actual_df = queries.url_verdicts(
        spark, write_table_folder(pages_df, tmp_path, "pages")
    )
    assert [row[1:] for row in values(actual_df)] == list(cases.values())


def test_url_verdicts_match_reference_sql(spark, sample_tables, tmp_path):
    edge_case_urls = [
        None,
        "",
        "example.net",
        "x://NET",
        "x://net/",
        "x://a.org/fr/ads/",
        "x://xxx.io/cart/",
    ]
    edge_case_df = spark.createDataFrame(
        [(None, url, None) for url in edge_case_urls * 2], corpus.PAGES_SCHEMA
    )
    pages_df = corpus.read_pages(spark, sample_tables).union(edge_case_df)
    actual_df = queries.url_verdicts(
        spark, write_table_folder(pages_df, tmp_path, "pages")
    )
    with duckdb.connect() as connection:
        expected = connection.register("pages", pages_df.toArrow()).sql(
            expected_sql.URL_VERDICTS_SQL
        )
        assert actual_df.columns == expected.columns
        assert Counter(values(actual_df)) == Counter(expected.fetchall())


def test_personal_data(spark, tmp_path):
    docs_df = create_docs_from_texts(
        spark, ["😀 192.0.2.1 Dr Ada Quell a@b.example", None]
    )
    high_confidence_spans = "email:25:36,ip:2:11"
    assert values(
        queries.personal_data(spark, write_table_folder(docs_df, tmp_path))
    ) == [
        (
            0,
            1,
            1,
            0,
            0,
            sha256(high_confidence_spans.encode()).hexdigest(),
            f"{high_confidence_spans},person:15:24",
        ),
        (1, 0, 0, 0, 0, sha256().hexdigest(), ""),
    ]


def test_source_mix(spark, tmp_path):
    rows = [
        Doc(1, "w", source="a"),
        Doc(2, "w " * 3, source="b"),
        Doc(3, "w " * 4, source=None),
    ]
    actual_df = queries.source_mix(
        spark, write_table_folder(create_docs_df(spark, rows), tmp_path)
    )
    assert values(actual_df) == [
        (1, 1, 1, 2.0, 2, 2),
        (2, 3, 3, 10 / 3, 3, 1),
        (3, 4, 4, 20 / 3, 8, 2),
    ]


def test_deduplicated_lines(spark, tmp_path):
    line = "All the news that fits, we print"
    docs_df = create_docs_from_texts(
        spark, [f"{line}\nyes\n\nyes", f"yet\n{line}!!\n{line}"]
    )
    actual_df = queries.deduplicated_lines(spark, write_table_folder(docs_df, tmp_path))
    assert values(actual_df) == [(0, f"{line}\nyes\n", 3, 1, 0), (1, "yet", 3, 1, 1)]
