"""Tests that source mixing meets its per-source targets and follows the curriculum schedule."""

from collections import Counter, defaultdict

import pytest

from shelfprice.llm import queries
from shelfprice.llm.mixing import apply_mix_plan, plan_mix
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    generate_text,
    tokenize,
)
from tests.support.frames import assert_same_rows, read_table_rows

SCHEDULE_SCHEMA = "source string, weights array<double>"


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source for source, share in shares.items() if share > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | shares
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_meets_targets(plan, rows):
    expected = [(doc_id, len(tokenize(text)), source) for doc_id, text, source in rows]
    assert_same_rows([(row.doc_id, row.size, row.source) for row in plan], expected)
    by_source = defaultdict(list)
    for row in plan:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            row.taken in (0, row.size, 2 * row.size, 3 * row.size)
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_edge_case_rows(odd_docs):
    plan = queries.plan_curriculum(odd_docs)
    assert_meets_targets(plan.collect(), make_edge_case_documents())
    mixed_df = apply_mix_plan(odd_docs, plan)
    assert mixed_df.dtypes == odd_docs.dtypes
    expected = [
        (row.doc_id, row.source) for row in plan.collect() for _ in row.positions
    ]
    assert_same_rows(mixed_df.select("doc_id", "source"), expected)


def test_plan_redistributes_excess_and_is_independent_of_partitioning(spark):
    sources = ["a"] * 2 + ["b"] * 20 + ["c"] * 330 + ["d"] * 55 + [None] * 9
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 20), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    plan = queries.plan_curriculum(docs).collect()
    assert_meets_targets(plan, rows)
    assert {row.source for row in plan if row.target == 3 * row.source_size} == {
        "a",
        "b",
        "d",
        None,
    }
    assert sorted(queries.plan_curriculum(docs.repartition(7)).collect()) == sorted(
        plan
    )


def test_positions_follow_inverse_cdf_and_determine_document_order(spark):
    schedule = {
        "fading": [2.0, 0.0],
        "late": [0.0, 0.0, 4.0],
        "steady": [1.0],
        "never": [None, -1.0],
    }
    cdfs = {
        "fading": lambda x: 2 * x - x**2,
        "late": lambda x: (2 * x - 1) ** 2,
        "steady": lambda x: x,
    }
    sources = [*schedule, "unscheduled"]
    docs = spark.createDataFrame(
        [(n, "word", sources[n % 5]) for n in range(500)], DOCUMENT_SCHEMA
    )
    plan = plan_mix(
        docs, spark.createDataFrame(schedule.items(), SCHEDULE_SCHEMA), share=0.9
    )
    samples = sorted(
        (position, row.doc_id, row.source)
        for row in plan.collect()
        for position in row.positions
    )
    assert Counter(source for *_, source in samples) == dict.fromkeys(cdfs, 150)
    for name, cdf in cdfs.items():
        assert [
            cdf(position) for position, _, source in samples if source == name
        ] == pytest.approx([(word_index + 0.5) / 150 for word_index in range(150)])
    assert min(position for position, _, source in samples if source == "late") > 0.5
    assert [row.doc_id for row in apply_mix_plan(docs, plan).collect()] == [
        doc_id for _, doc_id, _ in samples
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_empty_table_or_null_text(spark, rows):
    plan = queries.plan_curriculum(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    assert_same_rows(plan.select("target", "taken"), [(0.0, 0)] * len(rows))


def test_query_on_sample_data(spark, sample_dir):
    plan = queries.source_mix(spark, sample_dir).collect()
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(sample_dir, "documents")
    ]
    assert_meets_targets(plan, rows)
    positions = [
        2 if row.first_position is None else row.first_position for row in plan
    ]
    assert positions == sorted(positions)
