"""Tests for boilerplate removal based on the fraction of a host's pages that contain each line."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfprice.llm import queries
from shelfprice.llm.documents import url_host
from shelfprice.llm.line_dedup import drop_boilerplate_lines, extract_visible_text
from tests.llm.corpora import with_conflicting_columns
from tests.support.frames import assert_same_rows, get_query_plan

PAGE_SCHEMA = "page_id long, host string, text string"


def brute_force_dedup(rows, max_ratio=0.3, min_pages=2):
    def split_lines(text):
        return text.split("\n") if text else []

    pages_by_host = defaultdict(set)
    for _, host, text in rows:
        pages_by_host[host].add(
            tuple(
                dict.fromkeys(
                    line.strip() for line in split_lines(text) if line.strip()
                )
            )
        )
    counts_by_host = {
        host: Counter(line for page in pages for line in page)
        for host, pages in pages_by_host.items()
    }
    expected = []
    for page_id, host, text in rows:
        page_counts = [
            counts_by_host[host][line.strip()] if host else 0
            for line in split_lines(text)
        ]
        retained_lines = [
            line
            for line, count in zip(split_lines(text), page_counts)
            if count < min_pages or count / len(pages_by_host[host]) <= max_ratio
        ]
        expected.append(
            (
                page_id,
                host,
                len(page_counts),
                len(page_counts) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return expected


def test_drops_only_lines_above_per_host_ratio(spark):
    large_host_rows = [
        (n, "big", f"story {n}" + "\nmenu" * (n < 4) + "\nquote" * (n < 3))
        for n in range(10)
    ]
    small_host_rows = [
        (10, "small", "menu\nmenu\nmenu\nquote"),
        (11, "small", " quote\r\n\nnews"),
    ]
    cleaned = drop_boilerplate_lines(
        spark.createDataFrame(large_host_rows + small_host_rows, PAGE_SCHEMA)
    )
    texts = {row.page_id: row.text for row in cleaned.collect()}
    assert [texts[page_id] for page_id in (0, 3, 10, 11)] == [
        "story 0\nquote",
        "story 3",
        "menu\nmenu\nmenu",
        "\nnews",
    ]


def test_edge_cases_match_brute_force(spark):
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (3, "a", "\n \n"),
        (4, "a", f"{long_text}\nfooter"),
        (None, "a", "x\nfooter"),
    ]
    rows += [(5, "b", "only\npage")] * 3
    rows += [
        (6, None, "same\n1"),
        (7, None, "same\n2"),
        (8, "", "same\n1"),
        (9, "", "same"),
    ]
    cleaned = drop_boilerplate_lines(
        with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    ).collect()
    assert_same_rows(cleaned, brute_force_dedup(rows))
    assert sum(row.n_dropped for row in cleaned) == 2


def test_handles_long_pages_of_mostly_boilerplate(spark):
    boilerplate = "\n".join(f"entry {i}" for i in range(50_000))
    pages = spark.createDataFrame(
        [(n, "a", f"top {n}\n{boilerplate}\nend {n}") for n in range(3)], PAGE_SCHEMA
    )
    expected = [(n, "a", 50_002, 50_000, f"top {n}\nend {n}") for n in range(3)]
    assert_same_rows(drop_boilerplate_lines(pages), expected)


def test_skewed_host_is_salted(spark, all_keys_hot):
    rows = [
        (n, "hot" if n % 3 else f"site{n % 12}", f"top\nbody {n}\nad {n % 2}")
        for n in range(300)
    ]
    cleaned = drop_boilerplate_lines(spark.createDataFrame(rows, PAGE_SCHEMA))
    assert "_salt" in get_query_plan(cleaned)
    assert_same_rows(cleaned, brute_force_dedup(rows))


def test_empty_table(spark):
    assert (
        drop_boilerplate_lines(spark.createDataFrame([], PAGE_SCHEMA)).collect() == []
    )


def test_extracts_visible_text(spark):
    html = (
        '<!DOCTYPE html><title>Title</title><STYLE>p{}</style><script>var t="</p>";</script><!-- <p>note -->'
        '<ul><li><a href="/">Home</a></li></ul><p> One <B>bold</B> word,<br>1 < 2 &amp;lt; &copy;</p><script>open'
    )
    (text,) = spark.range(1).select(extract_visible_text(F.lit(html))).first()
    assert text == "Title\nHome\nOne bold word,\n1 < 2 &lt; ©"


def test_query_matches_brute_force_without_python_udfs(spark, sample_dir):
    pages = queries.read_corpus_table(spark, sample_dir, "pages")
    texts = pages.select(
        "page_id", url_host(F.col("url")), extract_visible_text(F.col("html"))
    ).collect()
    cleaned = queries.pages_without_boilerplate(spark, sample_dir)
    assert not any(
        operator in get_query_plan(cleaned)
        for operator in ("Python", "Arrow", "Pandas")
    )
    assert_same_rows(cleaned, brute_force_dedup(texts, 0.05, 3))
    assert not cleaned.filter("n_dropped > 0").isEmpty()
