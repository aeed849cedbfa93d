"""Tests that the Chosen Path similarity join finds the same groups as a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfprice.llm import queries
from shelfprice.llm.near_dedup import drop_near_duplicates, near_duplicates
from shelfprice.llm.shingles import (
    Forest,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    find_connected_components,
    make_edge_case_documents,
    generate_text,
    min_non_null_id,
    tokenize,
)
from tests.support.frames import assert_same_rows, read_table_rows


def get_shingles(text):
    words = tokenize(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def is_similar(left, right):
    overlap = len(left & right)
    return overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap)


def brute_force_dedup(rows):
    shingle_sets = [get_shingles(row[1]) for row in rows]
    edges = (
        pair
        for pair in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[pair[0]], shingle_sets[pair[1]])
    )
    component_ids = [
        min_non_null_id(rows[member][0] for member in component)
        for component in find_connected_components(len(rows), edges)
    ]
    return [
        (row[0], len(shingles), component_id, component_id == row[0])
        for row, shingles, component_id in zip(rows, shingle_sets, component_ids)
    ]


def assert_groups_are_exact(spark, texts, **settings):
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    actual = (
        near_duplicates(spark.createDataFrame(rows, DOCUMENT_SCHEMA), **settings)
        .drop("doc_key")
        .collect()
    )
    assert_same_rows(actual, brute_force_dedup(rows))
    return [row.component_id for row in sorted(actual)]


def test_edge_case_rows(odd_docs):
    assert_same_rows(
        near_duplicates(odd_docs).drop("doc_key"),
        brute_force_dedup(make_edge_case_documents()),
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(prefix, start, num_shingles):
        return " ".join(
            f"{prefix}{index}" for index in range(start, start + num_shingles + 4)
        )

    texts = [
        make_text("a", 0, 75),
        make_text("a", 0, 100),
        make_text("b", 0, 74),
        make_text("b", 0, 100),
    ]
    texts += [make_text("c", 10 * step, 100) for step in range(12)]
    assert assert_groups_are_exact(spark, texts) == [0, 0, 2, 3] + [4] * 12


@pytest.mark.parametrize("settings", [{}, {"leaf_size": 6, "block_shingles": 3000}])
def test_skewed_nodes_do_not_lose_matches(spark, settings):
    hot_text = generate_text("hot", 200)
    loose_text = generate_text("loose", 200)
    template = generate_text("template", 60)
    texts = [replace_random_words(hot_text, seed, 1) for seed in range(150)] + [
        replace_random_words(loose_text, seed, 4 + seed % 4) for seed in range(80)
    ]
    templated = [f"{template} {generate_text(seed, 45)}" for seed in range(120)]
    texts += templated + [replace_random_words(text, 0, 2) for text in templated[:40]]
    component_ids = assert_groups_are_exact(spark, texts, **settings)
    assert component_ids.count(0) == 150 and len(set(component_ids)) > 120


def test_forest_meets_target_recall_at_similarity_threshold():
    num_pairs = 1500
    texts = [
        " ".join(f"p{pair}w{word}" for word in range(size + 4))
        for pair in range(num_pairs)
        for size in (60, 80)
    ]
    signatures = compute_minhash_signatures(compute_shingle_sets(pa.array(texts), 5))
    assert (signatures[0::2] == signatures[1::2]).mean() == pytest.approx(
        0.75, abs=0.005
    )
    for recall in (0.8, 0.995):
        forest = Forest.for_recall(0.75, recall)
        rows, nodes = forest.descend(signatures, np.full(len(texts), 7), forest.trees)
        candidate_rows = set(
            rows[rows % 2 == 0][np.isin(nodes[rows % 2 == 0], nodes[rows % 2 == 1])]
        )
        assert (
            sum(
                forest.promising(signatures[row], signatures[[row + 1]])[0]
                for row in candidate_rows
            )
            >= recall * num_pairs
        )


def test_drop_near_duplicates_keeps_one_full_row_per_group(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    expected = [1, 2, 3, 4, 7, 8, 9, 10, 12, 13, 13, None, None, -(2**63)]
    assert_same_rows(deduped_df.select("doc_id"), [(doc_id,) for doc_id in expected])


def test_empty_table(no_docs):
    assert near_duplicates(no_docs).collect() == []


def test_query_on_sample_data(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir), brute_force_dedup(rows)
    )
