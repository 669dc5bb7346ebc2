"""Check that each query with a SQL equivalent returns the same columns, types and rows as that SQL in DuckDB."""

import importlib
import importlib.util

import pytest

from tests.support.awkward import make_edge_case_catalog
from tests.support.build import write_catalog
from tests.support.compare import assert_matches_sql
from tunelake import registry


def _queries_with_sql():
    for package in registry.PACKAGES:
        if importlib.util.find_spec(f"tunelake.{package}.sql"):
            sql_module = importlib.import_module(f"tunelake.{package}.sql")
            for name, query in registry.get_package_queries(package).items():
                if statement := getattr(sql_module, name.upper(), None):
                    yield pytest.param(query, statement, id=name)


pytestmark = pytest.mark.parametrize(("query", "statement"), list(_queries_with_sql()))


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_catalog(tmp_path_factory.mktemp("awkward"), **make_edge_case_catalog())


def test_matches_sql_on_sample_catalog(spark, tiny_dir, query, statement):
    assert_matches_sql(query(spark, tiny_dir), tiny_dir, statement)


@pytest.mark.usefixtures("no_broadcast")
def test_matches_sql_on_edge_cases_with_salted_joins(
    spark, awkward_dir, query, statement
):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, statement)
