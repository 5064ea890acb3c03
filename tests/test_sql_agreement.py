"""Test jobs that have an equivalent SQL query against that query's results in DuckDB."""

from __future__ import annotations

import duckdb
import pytest

from fundloom.plans import (
    landing,
    landing_sql,
    managers,
    managers_sql,
    prices,
    prices_sql,
)
from fundloom.sources.tables import SCHEMAS, table_path
from tests.support.compare import assert_rows_equal

SQL_BY_JOB = {
    prices.unit_value_load: prices_sql.LOADED_PRICE_LINES_SQL,
    prices.unit_value_upsert: prices_sql.CURRENT_PRICES_SQL,
    prices.unit_value_lookup_reconcile: prices_sql.PRICE_ID_FINDINGS_SQL,
    prices.unit_value_daily_returns: prices_sql.DAILY_RETURNS_SQL,
    prices.unit_value_gap_fill: prices_sql.WEEKDAY_PRICES_SQL,
    managers.manager_trailer_reconcile: managers_sql.DELIVERY_CHECKS_SQL,
    managers.manager_lookup_load: managers_sql.CURRENT_MANAGERS_SQL,
    managers.manager_roster_changes: managers_sql.ROSTER_CHANGES_SQL,
    landing.landing_file_pick: landing_sql.SELECTED_FILES_SQL,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(run, tables, job):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = table_path(tables.folder, name)
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')"
            )
        expected = connection.sql(SQL_BY_JOB[job])
        actual_df = run(job)
        assert actual_df.columns == list(expected.columns)
        assert_rows_equal(actual_df, expected.fetchall())
