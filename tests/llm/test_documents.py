"""Tests that filtering a corpus by stored keep/drop decisions shuffles the documents only once."""

from pyspark.sql import functions as F

from shelfprice.llm.documents import doc_key, filter_kept_documents
from shelfprice.scaling.workspace import materialize
from tests.llm.corpora import DOCUMENT_SCHEMA
from tests.support.frames import assert_same_rows, get_query_plan


def test_documents_and_decisions_are_each_shuffled_once(spark, without_broadcasts):
    rows = [(1, "stays", "a"), (None, None, "a"), (2, "goes", "b")]
    docs = materialize(spark.createDataFrame(rows * 2, DOCUMENT_SCHEMA))
    filtered_docs = filter_kept_documents(
        docs,
        materialize(docs.select(doc_key(), (F.col("source") == "a").alias("kept"))),
    )
    assert get_query_plan(filtered_docs).count(") Exchange") == 2
    assert_same_rows(filtered_docs, rows[:2])
