"""Small survey tables built in the tests (all values made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eduweave.operators.catalog import CATALOG_FIELDS
from eduweave.sources.tables import SurveyTables

ROSTER_COLUMNS = ["hh_id", "line_no", "wgt", "age", "sex", "attend", "grade", "edlevel", "literacy",
                  "urbrur", "windex5", "ethnic", "strata", "psu"]
PERSON_COLUMNS = [("person_uid", T.LongType()), ("source_file", T.StringType()), ("uqnr", T.LongType()),
                  ("personnr", T.IntegerType()), ("age", T.DoubleType()), ("sex", T.LongType()),
                  ("edu_attend", T.LongType()), ("education", T.LongType()), ("edu_grde", T.LongType()),
                  ("population", T.LongType()), ("geotype", T.LongType()), ("stratum", T.StringType()),
                  ("psu", T.LongType()), ("person_wgt", T.DoubleType()), ("lit_read", T.LongType()),
                  ("disab", T.LongType()), ("received_at", T.TimestampType())]
ASSETS = ["hwl_assets_tv", "hwl_assets_fridge", "hwl_assets_estove", "hwl_assets_washm",
          "hwl_assets_comp", "hwl_assets_ac", "hwl_assets_microw", "hwl_assets_geyser",
          "hwl_assets_paytv", "hwl_assets_vac", "hwl_assets_dishw", "hwl_assets_freezer"]

TEXT_SURVEY = {
    "country_iso3": "TST", "country_name": "Testland", "survey_year": "2023", "survey_name": "TEST2023",
    "survey_type": "HHS", "file_path": "raw/tst.csv", "file_format": "csv", "weight_var": "wgt",
    "strata_var": "strata", "psu_var": "psu", "age_var": "age", "sex_var": "sex",
    "school_attendance_var": "attend", "school_attendance_value_yes": "1", "highest_grade_var": "grade",
    "highest_level_var": "edlevel", "literacy_var": "literacy", "literacy_value_literate": "1",
    "urban_rural_var": "urbrur", "urban_value": "1", "wealth_quintile_var": "windex5",
    "ethnicity_var": "ethnic", "indicators": "oosr,attendance,completion,literacy,repetition",
}


def catalog(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw control-file rows: every field text, missing fields blank (null)."""
    schema = T.StructType([T.StructField("line_no", T.LongType())] +
                          [T.StructField(f, T.StringType()) for f in CATALOG_FIELDS])
    data = [[i + 1] + [r.get(f) for f in CATALOG_FIELDS] for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schema)


def roster(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Text-layout person rows; ``resp_id`` and ``source_file`` plus text cells."""
    schema = T.StructType([T.StructField("resp_id", T.LongType()), T.StructField("source_file", T.StringType())]
                          + [T.StructField(c, T.StringType()) for c in ROSTER_COLUMNS]
                          + [T.StructField("received_at", T.TimestampType())])
    data = [[r.get("resp_id", i + 1), r.get("source_file", "raw/tst.csv")]
            + [None if r.get(c) is None else str(r.get(c)) for c in ROSTER_COLUMNS] + [r.get("received_at")]
            for i, r in enumerate(rows)]
    return spark.createDataFrame(data, schema)


def persons(spark: SparkSession, rows: list[dict]) -> DataFrame:
    schema = T.StructType([T.StructField(n, t) for n, t in PERSON_COLUMNS])
    return spark.createDataFrame([[r.get(n) for n, _ in PERSON_COLUMNS] for r in rows], schema)


def households(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = [("uqnr", T.LongType()), ("source_file", T.StringType())] + [(a, T.LongType()) for a in ASSETS] + \
           [("hh_size", T.LongType()), ("received_at", T.TimestampType())]
    schema = T.StructType([T.StructField(n, t) for n, t in cols])
    return spark.createDataFrame([[r.get(n) for n, _ in cols] for r in rows], schema)


def history(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = [("survey_id", T.StringType()), ("country_iso3", T.StringType()), ("survey_year", T.IntegerType()),
            ("indicator", T.StringType()), ("level", T.StringType()), ("group", T.StringType()),
            ("group_value", T.StringType()), ("estimate", T.DoubleType()), ("n_unweighted", T.LongType())]
    schema = T.StructType([T.StructField(n, t) for n, t in cols])
    return spark.createDataFrame([[r.get(n) for n, _ in cols] for r in rows], schema)


def tables(spark: SparkSession, catalog_rows: list[dict], roster_rows: list[dict] | None = None,
           person_rows: list[dict] | None = None, household_rows: list[dict] | None = None,
           history_rows: list[dict] | None = None) -> SurveyTables:
    labels = spark.createDataFrame([], "source_file string, variable string, label string, "
                                       "value_labels array<struct<code:bigint,label:string>>")
    return SurveyTables(catalog=catalog(spark, catalog_rows), persons=persons(spark, person_rows or []),
                        households=households(spark, household_rows or []),
                        roster=roster(spark, roster_rows or []), labels=labels,
                        history=history(spark, history_rows or []))


def estimates(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A long estimates table (defaults fill the identifiers)."""
    base = {"survey_id": "TST_2023_TEST2023", "country_iso3": "TST", "survey_year": 2023,
            "group": "total", "group_value": "total", "n_unweighted": 200}
    return history(spark, [dict(base, **r) for r in rows])
