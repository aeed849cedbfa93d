"""Tests that the tree merge finds the same duplicate groups as brute-force text comparison."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfprice.llm import queries, queries_sql
from shelfprice.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.corpora import DOCUMENT_SCHEMA, make_edge_case_documents, generate_text
from tests.llm.sql import assert_matches_sql
from tests.support.frames import assert_same_rows


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        sort_key = -len(text or ""), doc_id is None, doc_id or 0
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((*sort_key, doc_id))
    return [
        (
            row[-1],
            min(group)[-1],
            len(group),
            rank == 0,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, group in groups.items()
        for rank, row in enumerate(sorted(group))
    ]


def test_edge_cases_match_brute_force(odd_docs):
    assert_same_rows(
        exact_duplicates(odd_docs).drop("doc_key"),
        brute_force_dedup(make_edge_case_documents()),
    )


@pytest.mark.parametrize("fan_in", [2, 3, 16])
def test_merges_hot_key_across_partitions_at_any_tree_depth(spark, monkeypatch, fan_in):
    monkeypatch.setattr("shelfprice.llm.exact_dedup.ENTRIES_PER_PARTITION", 80)
    rows = [
        (n, generate_text(n % 90 if n % 3 else "hot", 4) + " " * (n % 7), "a")
        for n in range(600)
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(9)
    assert_same_rows(
        exact_duplicates(docs, fan_in).drop("doc_key"), brute_force_dedup(rows)
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(F, "sha2", lambda text, bits: F.lit("ab" * 32))
    docs = spark.createDataFrame(
        [(1, "left", "a"), (2, "rite", "a"), (3, "le ft", "a")], DOCUMENT_SCHEMA
    )
    assert_same_rows(
        exact_duplicates(docs).select("doc_id", "keep_id"), [(1, 3), (2, 2), (3, 3)]
    )


def test_drop_duplicates_keeps_one_row_per_group_and_preserves_schema(odd_docs):
    deduplicated_docs = drop_exact_duplicates(odd_docs)
    assert deduplicated_docs.dtypes == odd_docs.dtypes
    assert_same_rows(
        deduplicated_docs.select("doc_id"),
        [(row[0],) for row in brute_force_dedup(make_edge_case_documents()) if row[3]],
    )


def test_empty_table(no_docs):
    assert drop_exact_duplicates(no_docs).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    groups = queries.exact_duplicate_groups(spark, sample_dir)
    assert_matches_sql(groups, sample_dir, queries_sql.EXACT_DUPLICATE_GROUPS)
