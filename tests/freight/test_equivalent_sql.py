"""Check that every freight query with reference SQL returns the same rows as that SQL does in DuckDB."""

import importlib
import inspect
import pkgutil

import pytest

import assayer.freight
from assayer.freight.equivalents import load_equivalent_sql
from tests.comparison import assert_matches_reference_sql

QUERIES = [
    pytest.param(function, id=name)
    for module in pkgutil.walk_packages(assayer.freight.__path__, "assayer.freight.")
    for name, function in inspect.getmembers(
        importlib.import_module(module.name), inspect.isfunction
    )
    if function.__module__ == module.name and load_equivalent_sql(function)
]


@pytest.mark.parametrize("query", QUERIES)
def test_matches_reference_sql_on_edge_cases(spark, odd_dir, query):
    assert_matches_reference_sql(query, spark, odd_dir)


@pytest.mark.parametrize("query", QUERIES)
def test_matches_reference_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_reference_sql(query, spark, empty_dir)
