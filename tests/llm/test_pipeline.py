"""Tests that each pipeline stage takes effect and clean documents reach the output. All texts are synthetic."""

import pytest

import corpus_pipeline
from shelfprice.scaling.workspace import materialize
from tests.llm.corpora import DOCUMENT_SCHEMA, replace_random_words, generate_text
from tests.support.frames import assert_same_rows

CLEAN = range(100)
TOXIC = range(100, 140)
EXACT_COPIES = range(140, 160)
NEAR_COPIES = range(160, 180)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = [generate_text(doc_id, 120) for doc_id in CLEAN]
    texts += [f"{generate_text(doc_id, 60)} you worthless idiot" for doc_id in TOXIC]
    texts += [texts[doc_id % 7] for doc_id in EXACT_COPIES]
    texts += [
        replace_random_words(texts[doc_id % 9], doc_id, 1) for doc_id in NEAR_COPIES
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, text, "abc"[doc_id % 3]) for doc_id, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(130)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def run_stages(spark, docs, corpus_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, corpus_dir))
    return results


def collect_doc_ids(docs):
    return sorted(row.doc_id for row in docs.select("doc_id").collect())


def test_toxic_and_duplicate_documents_are_dropped_at_expected_stage(spark, corpus_dir):
    results = run_stages(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    assert collect_doc_ids(results["toxicity"]) == [*CLEAN, *EXACT_COPIES, *NEAR_COPIES]
    assert collect_doc_ids(results["exact_dedup"]) == [*CLEAN, *NEAR_COPIES]
    assert collect_doc_ids(results["near_dedup"]) == [*CLEAN]
    assert_same_rows(
        results["mixing"].groupBy("source").count(), [("a", 62), ("b", 25), ("c", 12)]
    )
    assert (
        collect_doc_ids(corpus_pipeline.run(spark, corpus_dir))
        == collect_doc_ids(results["packing"])
        == collect_doc_ids(results["mixing"])
    )


def test_edge_case_rows_preserve_schema_until_packing(spark, odd_docs, corpus_dir):
    *stage_outputs, pieces = run_stages(spark, odd_docs, corpus_dir).values()
    assert all(docs.dtypes == odd_docs.dtypes for docs in stage_outputs)
    assert [docs.count() for docs in stage_outputs[:3]] == [20, 13, 11]
    assert_same_rows(
        pieces.filter("start = 0").select("doc_id"), stage_outputs[-1].select("doc_id")
    )


def test_empty_table(spark, no_docs, corpus_dir):
    assert all(
        result.isEmpty() for result in run_stages(spark, no_docs, corpus_dir).values()
    )
