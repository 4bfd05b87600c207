"""Stored history, crossed groups, cohorts, recode sets and codes outside the codebook."""

from __future__ import annotations

import tempfile

import builders
from builders import TEXT_SURVEY
from pyspark.sql import functions as F

from eduweave.operators.audit import undocumented_codes
from eduweave.operators.catalog import catalog_report
from eduweave.operators.harmonize import harmonize, survey_readiness, survey_settings
from eduweave.operators.indicators import all_indicators, completion_by_cohort, intersectional_estimates
from eduweave.operators.recode import codes_to_null


def person(**cells):
    return {"wgt": 1, "age": 8, "sex": 1, "attend": 1, "urbrur": 1, "windex5": 1} | cells


def test_crossed_groups_leave_out_persons_without_a_value(spark):
    rows = [person(sex=2, urbrur=2, attend=2)] * 4 + [person(sex=2, urbrur=2, attend=1, wgt=4)]
    rows += [person(windex5=None)] * 5 + [person(windex5=2)] * 4
    tables = builders.tables(spark, [TEXT_SURVEY | {"indicators": "attendance"}], rows)
    settings = survey_settings(tables.catalog)
    got = intersectional_estimates(harmonize(tables, settings), settings.table).collect()
    cells = {(r["sex"], r["location"], r["wealth"]): (r["estimate"], r["n_unweighted"]) for r in got}
    assert cells == {
        ("female", "rural", "all"): (0.5, 5), ("female", "all", "q1"): (0.5, 5), ("all", "rural", "q1"): (0.5, 5),
        ("female", "rural", "q1"): (0.5, 5), ("male", "urban", "all"): (1.0, 9)}


def test_cohorts_reach_back_from_the_indicators_own_year(spark):
    rows = [person(age=14, grade=6)] * 9 + [person(age=16, grade=5)]
    rows += [person(age=17, grade=5)] * 10 + [person(age=20, grade=6)] * 9
    tables = builders.tables(spark, [TEXT_SURVEY | {"indicators": "completion"}], rows)
    settings = survey_settings(tables.catalog)
    got = completion_by_cohort(harmonize(tables, settings), settings.table).filter("level = 'primary'").collect()
    # The cohort of ages 20 to 22 has nine rows only.
    assert {(r["reference_year"], r["estimate"], r["n_unweighted"]) for r in got} == {(2023, 0.9, 10), (2020, 0.0, 10)}


def test_users_add_a_recode_set_by_family(spark):
    new = TEXT_SURVEY | {"survey_name": "Mics7", "indicators": "attendance"}
    other = TEXT_SURVEY | {"survey_name": "OTHER", "indicators": "attendance"}
    rows = [person(attend=1)] * 10 + [person(attend=" 8.0")] * 10
    tables = builders.tables(spark, [new, other], rows)  # both surveys read one file

    def totals(settings):
        got = all_indicators(harmonize(tables, settings), settings.table).filter(F.col("group") == "total").collect()
        return {r["survey_id"]: (r["estimate"], r["n_unweighted"]) for r in got}

    plain = survey_settings(tables.catalog)
    assert totals(plain) == {"TST_2023_OTHER": (0.5, 20)}
    added = survey_settings(tables.catalog, {"MICS": codes_to_null({"Attend": [8], "absent": [1]})})
    assert totals(added) == {"TST_2023_OTHER": (0.5, 20), "TST_2023_Mics7": (1.0, 10)}
    status = {s: {r["survey_id"]: r["status"] for r in survey_readiness(tables, settings).collect()}["TST_2023_Mics7"]
              for s, settings in (("plain", plain), ("added", added))}
    assert status == {"plain": "unsupported_family", "added": "ok"}


def test_codes_outside_the_codebook(spark):
    labels = spark.createDataFrame(
        [("f", " SEX", None, [(1, "m")]), ("f", "sex", None, [(2, None)]), ("f", "age", None, None),
         ("f", "name", None, [(1, "x")]), ("g", "sex", None, [(1, "m")])],
        "source_file string, variable string, label string, value_labels array<struct<code:bigint,label:string>>")
    rows = [("f", 1, 5.0, "a"), ("f", 0, 5.0, "b"), ("f", 0, 5.0, None), ("f", None, 5.0, "c"), ("f", 2, 5.0, "c"),
            ("g", 1, 1.0, None), ("unlabelled", 7, 1.0, None)]
    frame = spark.createDataFrame(rows, "source_file string, Sex int, age double, name string")
    assert [tuple(r) for r in undocumented_codes(labels, frame, frame.limit(0)).collect()] == [("f", "sex", 0, 2, 0.5)]


def test_catalog_report_lists_each_rule_once(spark):
    bad = TEXT_SURVEY | {"country_iso3": "LONG", "survey_year": "x", "urban_value": "y"}
    got = catalog_report(builders.catalog(spark, [TEXT_SURVEY, {"country_iso3": "# note"}, {}, bad])).collect()
    assert [(r["line_no"], r["errors"]) for r in sorted(got)] == [(1, []), (4, ["BAD_INTEGER", "BAD_ISO3"])]
