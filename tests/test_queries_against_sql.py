"""Check every query that can be expressed in SQL against its reference SQL."""

import importlib
import pkgutil

import pytest

from formbook import plans
from tests.compare import assert_matches_sql


def discover_queries_with_sql():
    module_names = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        query_module = importlib.import_module(f"formbook.plans.{name}")
        for attr_name, sql in vars(
            importlib.import_module(f"formbook.plans.{name}_sql")
        ).items():
            query = getattr(query_module, attr_name.lower(), None)
            if (
                attr_name.isupper()
                and getattr(query, "__module__", None) == query_module.__name__
            ):
                yield pytest.param(query, sql, id=query.__name__)


pytestmark = pytest.mark.parametrize(
    ("query", "sql"), list(discover_queries_with_sql())
)


def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


def test_query_matches_reference_sql_without_auto_broadcast(
    spark, awkward_dir, settings, query, sql
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)
