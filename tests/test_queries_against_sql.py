"""Compare each built-in query that has an exact result with its DuckDB reference SQL on edge-case data."""

from importlib import import_module

import pytest

from aftercast.queries import analyses_sql, learned_sql, trends_sql
from aftercast.queries.listing import discover_queries
from tests.support import assert_matches_sql, run_sql

QUERIES = discover_queries()

SQL_OVERRIDES = {
    "approx_frequent_keys": analyses_sql.FREQUENT_KEYS,
    "learned_blend_weights": learned_sql.BLEND_WEIGHTS,
}
# These reference queries return all rows but omit estimated, fitted and free-form columns.
PARTIAL_COLUMN_SQL = {
    "dq_trend_checks": trends_sql.TREND_VERDICTS,
    "learned_challenger_forecast": learned_sql.CHALLENGER_BENCHMARKS,
    "learned_winner_choice": learned_sql.DECIDED_TEST_ROWS,
    "learned_error_segments": learned_sql.ERROR_PROFILES,
}
APPROXIMATE_QUERIES = {
    "approx_error_quantiles",
    "approx_feed_cardinality",
    "keyed_actuals_anomalies",
    "learned_actuals_anomalies",
}


def get_reference_sql(query_name):
    sql_module = import_module(f"{QUERIES[query_name].__module__}_sql")
    return SQL_OVERRIDES.get(query_name) or getattr(sql_module, query_name.upper())


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - PARTIAL_COLUMN_SQL.keys() - APPROXIMATE_QUERIES)
)
def test_query_matches_reference_sql(spark, odd_dir, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), get_reference_sql(name), odd_dir)


@pytest.mark.parametrize("name", PARTIAL_COLUMN_SQL)
def test_exact_columns_match_reference_sql(spark, odd_dir, name):
    query = QUERIES[name]
    columns, _ = run_sql(PARTIAL_COLUMN_SQL[name], odd_dir)
    assert_matches_sql(
        query(spark, odd_dir).select(*columns), PARTIAL_COLUMN_SQL[name], odd_dir
    )
