"""Test that corpus queries expressible in SQL match their reference SQL definitions."""

import pytest

from tests.comparison import assert_tables_equal, run_sql
from viewtally.definitions import get_sql_definition
from viewtally.llm import queries


@pytest.mark.parametrize(
    "query", [queries.repeated_words, queries.nearest_vectors, queries.near_copy_groups]
)
def test_query_matches_sql_definition(spark, sample_folder, query):
    assert_tables_equal(
        query(spark, sample_folder), run_sql(get_sql_definition(query), sample_folder)
    )
