"""Tests that the range join selects the same rule for each URL as a brute-force search. All URLs are synthetic."""

import random

import pytest

from shelfprice.llm import queries, queries_sql
from shelfprice.llm.url_filter import judge_urls
from tests.llm.corpora import with_conflicting_columns
from tests.llm.sql import assert_matches_sql
from tests.support.frames import assert_same_rows

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "host string, path string, verdict string"


def test_edge_case_urls(spark):
    long_path = "/en/" + "x" * 100_000
    cases = [
        (None, "", "", None, "allow"),
        ("example.net/en/", "", "", None, "allow"),
        ("://", "", "", None, "allow"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://example.net?x=/en/", "example.net", "", None, "allow"),
        (
            "HTTP://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.network/", "example.network", "/", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "a\n://É.org/fr/\n/http://example.com/de/",
            "É.org",
            "/fr/\n/http://example.com/de/",
            "org/fr/",
            "allow",
        ),
        (
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
    ]
    rows = [*enumerate(cases), (3, cases[3]), (None, cases[3])]
    pages = with_conflicting_columns(
        spark.createDataFrame(
            [(page_id, case[0]) for page_id, case in rows], PAGE_SCHEMA
        )
    )
    invalid_rules = [(None, "", "block"), ("", "", "block"), ("org", "/", None)]
    rules = spark.createDataFrame([*queries.URL_RULES, *invalid_rules], RULE_SCHEMA)
    assert_same_rows(
        judge_urls(pages, rules), [(page_id, *case[1:]) for page_id, case in rows]
    )


def test_nested_and_tied_rules_across_ranges_with_skewed_host(spark):
    rng = random.Random(4)

    def generate_host():
        return ".".join(
            rng.choice(["a", "b", "ab", "a-", "é"]) for _ in range(rng.randint(1, 4))
        )

    def generate_path():
        return "/" + "".join(rng.choice("ab/") for _ in range(rng.randrange(5)))

    rules = [
        (
            generate_host(),
            rng.choice([generate_path(), generate_path(), None]),
            rng.choice(["allow", "block"]),
        )
        for _ in range(300)
    ]
    urls = [
        (page_id, generate_host() if page_id % 3 else "a.b", generate_path())
        for page_id in range(900)
    ]
    expected = []
    for page_id, url_host, url_path in urls:
        matching_rules = [
            (
                len(rule_host + (path_prefix or "")),
                len(rule_host),
                verdict,
                rule_host + (path_prefix or ""),
            )
            for rule_host, path_prefix, verdict in rules
            if f".{url_host}".endswith(f".{rule_host}")
            and url_path.startswith(path_prefix or "")
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        expected.append((page_id, url_host, url_path, rule, verdict))
    pages = spark.createDataFrame(
        [(page_id, f"https://{host}{path}") for page_id, host, path in urls],
        PAGE_SCHEMA,
    )
    assert_same_rows(
        judge_urls(pages, spark.createDataFrame(rules, RULE_SCHEMA), default="block"),
        expected,
    )


@pytest.mark.parametrize("rows", [[], [(1, "http://example.net/")]])
def test_empty_tables(spark, rows):
    verdicts_df = judge_urls(
        spark.createDataFrame(rows, PAGE_SCHEMA), spark.createDataFrame([], RULE_SCHEMA)
    )
    assert_same_rows(verdicts_df, [(1, "example.net", "/", None, "allow")][: len(rows)])


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.url_verdicts(spark, sample_dir), sample_dir, queries_sql.URL_VERDICTS
    )
