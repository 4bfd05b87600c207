"""Weighted means, cells, suppression and indicator universes."""

from __future__ import annotations

import builders
from builders import TEXT_SURVEY
from pyspark.sql import functions as F

from eduweave.operators.harmonize import harmonize, survey_settings
from eduweave.operators.indicators import (
    all_indicators,
    cell_estimates,
    fixed_universe_specs,
    person_profiles,
    suppress_small_cells,
    weighted_mean,
)


def test_weighted_mean_ignores_unusable_rows(spark):
    df = spark.createDataFrame([(1.0, 1.0), (0.0, 3.0), (1.0, 0.0), (1.0, -2.0), (1.0, None),
                                (1.0, float("nan")), (None, 5.0)], "y double, w double")
    df = df.withColumn("w", F.nanvl("w", F.lit(None).cast("double")))
    assert df.select(weighted_mean(F.col("y"), F.col("w"))).first()[0] == 0.25
    empty = df.filter("w <= 0")
    assert empty.select(weighted_mean(F.col("y"), F.col("w"))).first()[0] is None


def _one_survey(spark, rows, **cfg):
    t = builders.tables(spark, [dict(TEXT_SURVEY, **cfg)], rows)
    s = survey_settings(t.catalog)
    return t, s, harmonize(t, s)


def test_cells_count_all_weights_and_suppress(spark):
    # Ten primary-age children: four boys, six girls; one weight is zero.
    rows = [{"age": 8, "sex": "1", "attend": "1", "wgt": "1"} for _ in range(3)]
    rows += [{"age": 8, "sex": "1", "attend": "2", "wgt": "0"}]
    rows += [{"age": 8, "sex": "2", "attend": "1" if i % 2 else "2", "wgt": "2"} for i in range(6)]
    t, s, h = _one_survey(spark, rows, indicators="attendance")
    cells = cell_estimates(person_profiles(h), fixed_universe_specs(s.table, "attendance", "primary", 6, 11))
    got = {(r["group"], r["group_value"]): (r["estimate"], r["n_unweighted"]) for r in cells.collect()}
    assert got[("total", "total")] == (9 / 15, 10)
    assert got[("sex", "male")] == (1.0, 4)
    assert got[("sex", "female")] == (0.5, 6)
    kept = {(r["group"], r["group_value"]) for r in suppress_small_cells(cells).collect()}
    assert ("sex", "male") not in kept and ("sex", "female") in kept and ("total", "total") in kept


def test_universe_under_ten_rows_is_dropped(spark):
    rows = [{"age": 8, "sex": "1", "attend": "1", "wgt": "1"} for _ in range(9)]
    _, s, h = _one_survey(spark, rows, indicators="attendance")
    assert all_indicators(h, s.table).count() == 0


def test_completion_literacy_repetition_universes(spark):
    rows = []
    # Completion at primary: age 14 with grade 5 (not complete) and 6 (complete).
    rows += [{"age": 14, "grade": "5", "wgt": "1", "attend": "2", "sex": "1"} for _ in range(5)]
    rows += [{"age": 14, "grade": "6", "wgt": "1", "attend": "2", "sex": "2"} for _ in range(5)]
    # Literacy: ages 24, 25, 99 and 100.
    for age in (24, 25, 99, 100):
        rows += [{"age": age, "literacy": "1", "wgt": "1", "attend": "2", "sex": "1"} for _ in range(10)]
    # Repetition: attending eight-year-olds in grades 1 (repeating) and 2 (not).
    rows += [{"age": 8, "grade": "1", "attend": "1", "wgt": "1", "sex": "1"} for _ in range(5)]
    rows += [{"age": 8, "grade": "2", "attend": "1", "wgt": "3", "sex": "2"} for _ in range(5)]
    _, s, h = _one_survey(spark, rows)
    est = {(r["indicator"], r["level"], r["group"], r["group_value"]): (r["estimate"], r["n_unweighted"])
           for r in all_indicators(h, s.table).collect()}
    assert est[("completion", "primary", "total", "total")] == (0.5, 10)
    assert est[("literacy", "youth_15_24", "total", "total")][1] == 10
    assert est[("literacy", "adult_15plus", "total", "total")][1] == 30
    assert est[("repetition", "primary", "total", "total")] == (0.25, 10)


def test_attendance_and_out_of_school_sum_to_one(spark, small_folder):
    from eduweave.sources.tables import SurveyTables
    t = SurveyTables.from_folder(spark, small_folder)
    s = survey_settings(t.catalog)
    est = all_indicators(harmonize(t, s), s.table)
    key = ["survey_id", "level", "group", "group_value"]
    att = est.filter("indicator = 'attendance'").select(*key, F.col("estimate").alias("a"), F.col("n_unweighted").alias("na"))
    oos = est.filter("indicator = 'oosr'").select(*key, F.col("estimate").alias("o"), F.col("n_unweighted").alias("no"))
    both = att.join(oos, key)
    assert both.count() == att.count() > 0
    assert both.filter("na != no or abs(a + o - 1) > 0.00011").count() == 0


def test_scaling_weights_changes_nothing(spark):
    rows = [{"age": 7 + i % 5, "sex": str(1 + i % 2), "attend": str(1 + i % 3 // 2), "wgt": str(0.5 + i % 4),
             "urbrur": str(1 + i % 2), "windex5": str(1 + i % 5)} for i in range(60)]
    scaled = [dict(r, wgt=str(float(r["wgt"]) * 8)) for r in rows]
    _, s1, h1 = _one_survey(spark, rows, indicators="oosr")
    _, s2, h2 = _one_survey(spark, scaled, indicators="oosr")
    a = sorted(tuple(r) for r in all_indicators(h1, s1.table).collect())
    b = sorted(tuple(r) for r in all_indicators(h2, s2.table).collect())
    assert a == b and len(a) > 5


def test_multi_survey_run_equals_single_runs(spark):
    rows_a = [{"source_file": "raw/a.csv", "resp_id": i, "age": 6 + i % 6, "sex": str(1 + i % 2),
               "attend": str(1 + i % 3 // 2), "wgt": str(1 + i % 3)} for i in range(40)]
    rows_b = [{"source_file": "raw/b.csv", "resp_id": 100 + i, "age": 6 + i % 6, "sex": str(1 + i % 2),
               "attend": str(1 + i % 4 // 3), "wgt": "1"} for i in range(30)]
    cat_a = dict(TEXT_SURVEY, file_path="raw/a.csv", survey_year="2020", indicators="oosr")
    cat_b = dict(TEXT_SURVEY, file_path="raw/b.csv", survey_year="2021", indicators="oosr,attendance")

    def run(cats, rows):
        t = builders.tables(spark, cats, rows)
        s = survey_settings(t.catalog)
        return sorted(tuple(r) for r in all_indicators(harmonize(t, s), s.table).collect())

    assert run([cat_a, cat_b], rows_a + rows_b) == sorted(run([cat_a], rows_a) + run([cat_b], rows_b))
