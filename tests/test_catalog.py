"""Catalog parsing, validation, selection and specs."""

from __future__ import annotations

from builders import TEXT_SURVEY, catalog

from eduweave.operators.catalog import (
    catalog_filter,
    catalog_inventory,
    catalog_load,
    catalog_validate,
    indicator_specs,
    valid_catalog,
    variable_map,
)


def test_load_trims_defaults_and_ids(spark):
    raw = catalog(spark, [
        {"country_iso3": "## a comment line"},
        {},
        dict(TEXT_SURVEY, country_iso3=" tst ", age_primary_min=" ", indicators="oosr, attendance ,oosr,,",
             notes=None),
    ])
    rows = catalog_load(raw).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["country_iso3"] == "TST"
    assert r["survey_id"] == "TST_2023_TEST2023"
    assert r["age_primary_min"] == 6 and r["age_upper_secondary_max"] == 17
    assert r["school_attendance_value_yes"] == 1
    assert r["indicators"] == ["oosr", "attendance"]
    assert r["notes"] == ""


def test_validate_reports_every_rule(spark):
    raw = catalog(spark, [
        dict(TEXT_SURVEY, survey_year="20l8"),                                   # bad integer
        dict(TEXT_SURVEY, country_iso3="TSTX", survey_year="2019"),              # iso3 length
        dict(TEXT_SURVEY, file_format="xlsx", survey_year="2020"),               # format
        dict(TEXT_SURVEY, indicators="oosr,numeracy", survey_year="2021"),       # unknown indicator
        dict(TEXT_SURVEY, literacy_value_literate=None, survey_year="2022"),     # literacy code
        dict(TEXT_SURVEY, weight_var=None, survey_year="2015"),                  # missing field
        dict(TEXT_SURVEY, survey_year="2014"),
        dict(TEXT_SURVEY, survey_year="2014", notes="listed twice"),
        dict(TEXT_SURVEY, file_format=".CSV", survey_year="2013"),               # valid
    ])
    found = {(r["line_no"], r["code"], r["field"]) for r in catalog_validate(raw).collect()}
    assert found == {
        (1, "BAD_INTEGER", "survey_year"),
        (2, "BAD_ISO3", "country_iso3"),
        (3, "BAD_FORMAT", "file_format"),
        (4, "UNKNOWN_INDICATOR", "indicators"),
        (5, "LITERACY_CONFIG", "literacy_value_literate"),
        (6, "MISSING_FIELD", "weight_var"),
        (7, "DUPLICATE_SURVEY", "survey_id"),
        (8, "DUPLICATE_SURVEY", "survey_id"),
    }
    valid = valid_catalog(raw).collect()
    assert [r["line_no"] for r in valid] == [9]
    assert valid[0]["format"] == "csv" and valid[0]["layout"] == "text"


def test_filter_is_case_insensitive_and_keeps_all_indicators(spark):
    raw = catalog(spark, [
        dict(TEXT_SURVEY, country_iso3="aaa", indicators="oosr,literacy"),
        dict(TEXT_SURVEY, country_iso3="BBB", indicators="oosr"),
        dict(TEXT_SURVEY, country_iso3="CCC", indicators="literacy"),
    ])
    valid = valid_catalog(raw)
    kept = catalog_filter(valid, ["AAA", "bbb"], ["literacy"]).collect()
    assert [(r["country_iso3"], r["indicators"]) for r in kept] == [("AAA", ["oosr", "literacy"])]
    assert catalog_filter(valid).count() == 3
    inv = catalog_inventory(valid).filter("country_iso3 = 'AAA'").collect()[0]
    assert inv["indicators"] == "oosr, literacy" and inv["file_format"] == "csv"


def test_specs_follow_custom_bands(spark):
    raw = catalog(spark, [dict(TEXT_SURVEY, age_primary_min="7", age_primary_max="12",
                               age_lower_secondary_min="13", age_lower_secondary_max="15",
                               age_upper_secondary_min="16", age_upper_secondary_max="18")])
    specs = {(r["indicator"], r["level"]): (r["age_min"], r["age_max"], r["min_grade"])
             for r in indicator_specs(valid_catalog(raw)).collect()}
    assert specs[("oosr", "primary")] == (7, 12, None)
    assert specs[("completion", "primary")] == (15, 17, 6)
    assert specs[("completion", "lower_secondary")] == (18, 20, 9)
    assert specs[("completion", "upper_secondary")] == (21, 23, 12)
    assert specs[("literacy", "adult_15plus")] == (15, 99, None)
    assert specs[("repetition", "primary")] == (7, 12, None)
    assert len(specs) == 12


def test_variable_map_marks_sex_configured(spark):
    raw = catalog(spark, [dict(TEXT_SURVEY, disability_var=None)])
    rows = {r["concept"]: r for r in variable_map(valid_catalog(raw)).collect()}
    assert rows["sex"]["configured"] is True
    assert rows["disability"]["configured"] is False and rows["disability"]["variable"] is None
    assert rows["attendance"]["code"] == 1 and rows["weight"]["code"] is None
