"""Verify that every exact query matches its SQL definition."""

import pytest

from tests.comparison import assert_tables_equal, run_sql
from viewtally.catalog import QUERIES
from viewtally.definitions import get_sql_definition

EXACT_QUERIES = [name for name, query in QUERIES.items() if get_sql_definition(query)]
INEXACT_QUERIES = [name for name in QUERIES if name not in EXACT_QUERIES]


@pytest.mark.parametrize("data", ["sample_folder", "odd_folder"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_sql_definition(spark, request, name, data):
    folder = request.getfixturevalue(data)
    query = QUERIES[name]
    assert_tables_equal(
        query(spark, folder), run_sql(get_sql_definition(query), folder)
    )


@pytest.mark.parametrize("name", INEXACT_QUERIES)
def test_inexact_query_returns_no_rows_for_empty_input(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).collect() == []
