"""Tests that every query with reference SQL returns exactly the same rows as that SQL in DuckDB."""

import pytest

from millrace.queries.catalog import all_queries, get_reference_sql
from tests.support import to_multiset, connect_duckdb

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}

# These queries must fail on empty input, which is covered by their own tests.
QUERIES_REQUIRING_INPUT = {
    "events_refine_job",
    "customers_snapshot_job",
    "customers_refine_job",
    "events_upsert",
}

CASES = [
    (folder, name)
    for folder in ("sample_data", "awkward", "empty")
    for name in QUERIES_WITH_SQL
    if folder != "empty" or name not in QUERIES_REQUIRING_INPUT
]


@pytest.mark.parametrize(("folder", "name"), CASES)
def test_query_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    query = QUERIES_WITH_SQL[name]
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(get_reference_sql(query))
        actual_df = query(spark, data_dir)
        assert actual_df.columns == expected.columns
        assert to_multiset(actual_df) == to_multiset(expected.fetchall())
