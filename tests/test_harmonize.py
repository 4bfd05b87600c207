"""Coercion, recodes and the canonical person table."""

from __future__ import annotations

import builders
from builders import TEXT_SURVEY
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eduweave.functions.numeric import as_integer, as_number, as_text, fixed_decimals, round_half_even
from eduweave.operators.harmonize import harmonize
from eduweave.operators.recode import recode_attendance, recode_grade, recode_urban


def test_number_coercion(spark):
    df = spark.createDataFrame([(v,) for v in ["7", "7.0", "7.5", "x", " 2", "NaN", "", None, "-1"]], "v string")
    rows = df.select(as_integer(as_number(F.col("v"), T.StringType()), "smallint").alias("i"),
                     as_number(F.col("v"), T.StringType()).alias("n")).collect()
    assert [r["i"] for r in rows] == [7, 7, None, None, 2, None, None, None, -1]
    assert [r["n"] for r in rows][:3] == [7.0, 7.0, 7.5]


def test_text_of_codes(spark):
    df = spark.createDataFrame([(1.0, 3, " A b "), (2.5, None, None)], "d double, l long, s string")
    rows = df.select(as_text(F.col("d"), T.DoubleType()).alias("d"), as_text(F.col("l"), T.LongType()).alias("l"),
                     as_text(F.col("s"), T.StringType()).alias("s")).collect()
    assert (rows[0]["d"], rows[0]["l"], rows[0]["s"]) == ("1", "3", " A b ")
    assert (rows[1]["d"], rows[1]["l"], rows[1]["s"]) == ("2.5", None, None)


def test_rounding_and_message_decimals(spark):
    df = spark.createDataFrame([(1 / 32,), (0.00005,), (0.2625,), (1.5,)], "x double")
    rows = df.select(round_half_even(F.col("x"), 4).alias("r"), fixed_decimals(F.col("x"), 3).alias("t"),
                     fixed_decimals(F.col("x"), 4).alias("t4")).collect()
    assert rows[0]["r"] == 0.0312
    assert rows[1]["r"] == 0.0
    assert [r["t"] for r in rows] == ["%.3f" % v for v in (1 / 32, 0.00005, 0.2625, 1.5)]
    assert rows[3]["t4"] == "1.5000"


def test_recodes(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, 2, 3, 8, 9, 12, 13, 29, 30, 98, None]], "v long")
    rows = df.select(recode_attendance(F.col("v"), T.LongType()).alias("a"),
                     recode_grade(F.col("v"), T.LongType()).alias("g"),
                     recode_urban(F.col("v"), T.LongType()).alias("u")).collect()
    assert [r["a"] for r in rows] == [None, 1, 0, 0, None, None, None, None, None, None, None, None]
    assert [r["g"] for r in rows] == [0, 1, 2, 3, 8, 9, 12, 12, 12, None, None, None]
    assert [r["u"] for r in rows] == [0, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, None]


def _survey(name, year, sexes):
    return (dict(TEXT_SURVEY, survey_name=name, survey_year=str(year), file_path=f"raw/{name}.csv"),
            [{"source_file": f"raw/{name}.csv", "resp_id": 1000 * year + i, "sex": s, "age": 10, "wgt": 1,
              "attend": 1} for i, s in enumerate(sexes)])


def test_sex_coding_per_survey(spark):
    parts = [_survey("A", 2020, ["0", "1", None]), _survey("B", 2021, ["1", "2"]), _survey("C", 2022, ["1", "1"]),
             _survey("D", 2019, ["1", "9"])]
    t = builders.tables(spark, [p[0] for p in parts], [r for p in parts for r in p[1]])
    got = {}
    for r in harmonize(t).collect():
        got.setdefault(r["survey_id"], []).append(r["_sex"])
    assert sorted(got["TST_2020_A"], key=str) == sorted([1, 2, None], key=str)
    assert sorted(got["TST_2021_B"]) == [1, 2]
    assert sorted(got["TST_2022_C"]) == [2, 2]
    assert sorted(got["TST_2019_D"]) == [1, 9]


def test_flags_wealth_and_missing_variables(spark):
    cat = [dict(TEXT_SURVEY, urban_value=None),
           dict(TEXT_SURVEY, survey_year="2024", file_path="raw/b.csv", age_var="not_there")]
    rows = [{"attend": "1", "literacy": "9", "urbrur": "1", "windex5": "5", "age": "9", "wgt": "1", "sex": "1"},
            {"attend": "2", "literacy": "1", "urbrur": "2", "windex5": "99", "age": "9", "wgt": "1", "sex": "2"},
            {"attend": "DK", "literacy": None, "urbrur": None, "windex5": "2.5", "age": "9", "wgt": "1", "sex": "1"},
            {"source_file": "raw/b.csv", "attend": "1", "age": "9", "wgt": "1", "sex": "1"}]
    out = harmonize(builders.tables(spark, cat, rows)).orderBy("person_key").collect()
    assert [r["survey_id"] for r in out] == ["TST_2023_TEST2023"] * 3
    assert [r["_attending"] for r in out] == [1, 0, None]
    assert [r["_literate"] for r in out] == [0, 1, None]
    assert [r["_urban"] for r in out] == [0, 0, None]          # no urban code: every value is 0
    assert [r["_wealth"] for r in out] == [5, None, None]
