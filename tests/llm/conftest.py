"""Corpus fixtures shared across test modules."""

import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(
        spark.createDataFrame(make_edge_case_documents(), DOCUMENT_SCHEMA)
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENT_SCHEMA)
