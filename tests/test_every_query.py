"""Cross-cutting tests for the built-in queries."""

import pytest

from shelfprice.plans import lookups
from shelfprice.schemas import TABLE_SCHEMAS
from tests.support.awkward_tables import write_table
from tests.support.frames import get_query_plan


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(folder / f"{name}.parquet", name, [])
    return str(folder)


def test_lookup_pushes_down_filter_and_broadcasts_stores(spark, sample_dir):
    plan = get_query_plan(lookups.lookup_barcode(spark, sample_dir, "0012"))
    assert "EqualTo(id_producto,0012)" in plan and "BroadcastHashJoin" in plan


def test_literal_search_pushes_down_filter_and_uses_top_k_sort(spark, sample_dir):
    plan = get_query_plan(lookups.search_description(spark, sample_dir, "yerba"))
    assert (
        "StringContains(productos_descripcion,yerba)" in plan
        and "TakeOrderedAndProject" in plan
    )


def test_feed_to_documents_avoids_python_udfs_and_cross_joins(spark, sample_dir):
    plan = get_query_plan(lookups.feed_to_documents(spark, sample_dir))
    assert "partial_min" in plan
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )
