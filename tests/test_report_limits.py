"""Equity gaps at exactly their limits, chart series and coverage, worked out by hand."""

from __future__ import annotations

import builders

from eduweave.operators.reports import (
    equity_urban_gap, equity_wealth_gap, estimate_coverage, series_completion_by_level, series_literacy_by_wealth,
)


def cell(indicator, level, group, value, estimate, n=200):
    return {"indicator": indicator, "level": level, "group": group, "group_value": value, "estimate": estimate,
            "n_unweighted": n}


def test_gaps_of_exactly_the_limit_count(spark):
    df = builders.estimates(spark, [
        cell("oosr", "primary", "wealth", "q1", 0.35), cell("oosr", "primary", "wealth", "q5", 0.30),
        cell("attendance", "primary", "wealth", "q1", 0.3499), cell("attendance", "primary", "wealth", "q5", 0.30),
        cell("oosr", "primary", "urban", "rural", 0.10), cell("oosr", "primary", "urban", "urban", 0.13),
        cell("attendance", "primary", "urban", "rural", 0.1001), cell("attendance", "primary", "urban", "urban", 0.13)])
    wealth, urban = equity_wealth_gap(df).collect(), equity_urban_gap(df).collect()
    assert [(r["indicator"], r["gap_points"], r["direction"]) for r in wealth] == [("oosr", 5.0, "higher")]
    assert [(r["indicator"], r["gap_points"], r["direction"]) for r in urban] == [("oosr", 3.0, "lower")]


def test_series_and_coverage(spark):
    df = builders.estimates(spark, [
        cell("completion", "primary", "total", "total", 0.75, 90),
        cell("completion", "upper_secondary", "total", "total", 0.25, 400),
        cell("completion", "primary", "sex", "male", 0.5, 500),
        cell("literacy", "youth_15_24", "wealth", "q2", 0.5, 70),
        cell("literacy", "adult_15plus", "wealth", "q2", 0.75, 300)])
    levels = series_completion_by_level(df).orderBy("level_order").collect()
    assert [(r["level"], r["percent"]) for r in levels] == [("primary", 75.0), ("upper_secondary", 25.0)]
    assert [r["percent"] for r in series_literacy_by_wealth(df).collect()] == [50.0]
    # Only the primary total is a headline; the larger samples are of other cells.
    assert [tuple(r)[1:] for r in estimate_coverage(df).collect()] == [(90, 2, 3)]
