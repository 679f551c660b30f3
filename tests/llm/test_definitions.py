"""Tests that queries expressible in SQL return the same rows as their SQL definitions."""

import duckdb
import pytest

from driftgauge.llm import definitions, queries
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.near_duplicates, definitions.NEAR_DUPLICATES_SQL),
        (queries.benchmark_overlap, definitions.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["near_duplicates", "benchmark_overlap"],
)
def test_query_matches_sql_definition(spark, sample_tables, query, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_tables}/{table}.parquet").create_view(
                table
            )
        assert_same_rows(
            query(spark, sample_tables).toArrow(), connection.sql(sql).to_arrow_table()
        )
