"""Tests that compare each built-in query with its equivalent SQL."""

import re

import pytest

from tallyframe.queries import all_queries, equivalent_sql
from tests.helpers import assert_matches_sql

QUERIES = {
    name: query for name, query in all_queries().items() if equivalent_sql(query)
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(spark, tables, name, executed_steps):
    query = QUERIES[name]
    assert_matches_sql(query(spark, tables), equivalent_sql(query), tables)
    steps = "\n".join(executed_steps())
    assert "FileScan" in steps
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", steps)
