"""Each job against its independent DuckDB formulation, on the sf0.01 tables."""

from __future__ import annotations

import pytest
from oracle import compare, duckdb_rows

from shelfwise.plans import expected_sql, jobs

PARAMETERS = {"WEEK", "RUN_DATE", "RUN_DATE_TEXT"}
NAMES = sorted(
    n.lower() for n in vars(expected_sql) if n.isupper() and not n.startswith("_") and n not in PARAMETERS
)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_expected_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    cols, expected = duckdb_rows(sf001, getattr(expected_sql, name.upper()))
    assert list(df.columns) == cols
    problem = compare([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem
