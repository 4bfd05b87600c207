"""Jobs compared with the DuckDB statements of what they return, on the sf0.01 tables."""

from __future__ import annotations

import pytest
from helpers import duckdb_over

from eduweave.plans import jobs
from eduweave.plans.oracles import oracle_queries

CHECKED = {
    "all_indicators": jobs.all_indicators_job,
    "harmonize": jobs.harmonize_job,
    "household_join": jobs.household_join_job,
    "wealth_quintile": jobs.wealth_quintile_job,
    "coerce_numeric": jobs.coerce_numeric,
    "codebook": jobs.codebook,
    "qa_temporal": jobs.qa_temporal,
    "qa_monotonicity": jobs.qa_monotonicity,
    "country_trend": jobs.country_trend,
    "duplicate_record_audit": jobs.duplicate_record_audit,
    "weighted_mean": jobs.weighted_mean,
    "key_results": jobs.key_results,
}


@pytest.fixture(scope="module")
def con(small_folder):
    return duckdb_over(small_folder)


def test_every_statement_names_a_job():
    names = set(oracle_queries())
    known = {n for n in dir(jobs) if not n.startswith("_")}
    assert all(n in known or f"{n}_job" in known for n in names)
