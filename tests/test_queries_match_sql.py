"""Compare each query that has a full SQL equivalent against that reference SQL on the sample tables."""

import importlib
from collections.abc import Iterator

import pytest

from tests.support import assert_matches_sql, run_query
from weirhouse.jobs.commands import find_queries


def _queries_with_sql() -> Iterator:
    for name, query in find_queries().items():
        sql_module = importlib.import_module("..expected_sql", query.__module__)
        if statement := getattr(sql_module, name.upper(), None):
            yield pytest.param(query, statement, id=name)


@pytest.mark.parametrize(("query", "statement"), list(_queries_with_sql()))
def test_query_matches_sql(spark, data_dir, sql, query, statement):
    assert_matches_sql(run_query(query, spark, data_dir), sql.sql(statement))
