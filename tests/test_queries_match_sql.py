"""Tests that each query expressible in plain SQL returns the same result as its reference SQL."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from shelfprice.plans.registry import all_queries
from tests.support.frames import assert_same_rows, run_sql

# Together, these queries cover every join type, with string, date, numeric and composite join keys.
JOIN_HEAVY_QUERIES = [
    "answer_search_requests",
    "basket_cheapest_store",
    "cheaper_substitutes",
    "lookup_as_of",
    "orphan_products",
    "similar_descriptions",
    "stream_session_baskets",
]


def get_reference_sql(name):
    """Return the query's reference SQL from its sibling `_sql` module, or None if it has none."""
    sql_module_name = f"{all_queries()[name].__module__}_sql"
    return find_spec(sql_module_name) and getattr(
        import_module(sql_module_name), name.upper(), None
    )


def assert_matches_sql(spark, data_dir, name):
    columns, expected = run_sql(data_dir, get_reference_sql(name))
    result_df = all_queries()[name](spark, data_dir)
    assert result_df.columns == columns
    assert expected
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if get_reference_sql(name)]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(spark, data_dir, name)


@pytest.mark.parametrize("name", JOIN_HEAVY_QUERIES)
def test_salting_does_not_change_results(spark, awkward_dir, all_keys_hot, name):
    assert_matches_sql(spark, awkward_dir, name)
