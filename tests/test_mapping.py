"""Suggested settings for sources whose columns have other names and another order."""

from __future__ import annotations

import random

from eduweave.operators.mapping import draft_lines, suggested_variables, value_kind

CONCEPTS = ["age", "sex", "urban", "psu", "attendance"]
# Made up for the test: which column of each source holds which concept.
ORDERS = {"AAA": "abcde", "BBB": "ebdac", "CCC": "cdeab", "DDD": "badce"}


def people(seed: int) -> list[dict]:
    """300 people in units of five, who share their location but not their sex."""
    rng, rows = random.Random(seed), []
    for unit in range(60):
        urban = rng.choice("12")
        for _ in range(5):
            age = rng.randrange(90)
            rows.append({"age": f" {age}.0" if unit % 2 else str(age), "sex": rng.choice("12"), "urban": urban,
                         "psu": str(100 + unit), "attendance": rng.choice("112") if 5 < age < 25 else None})
    return rows


def sources(spark):
    rows = []
    for i, (country, order) in enumerate(ORDERS.items()):
        for person in people(i):
            cells = dict(zip(order, (person[concept] for concept in CONCEPTS), strict=True))
            rows.append([country + ".csv", *(cells[name] for name in "abcde")])
    rows = spark.createDataFrame(rows, "source_file string, a string, b string, c string, d string, e string")
    surveys = spark.createDataFrame([(f"{c}_1", f"{c}.csv", c) for c in [*ORDERS, "EEE"]],
                                    "survey_id string, source_file string, country_iso3 string")
    return rows, surveys


def test_unmapped_source_is_mapped_by_its_values(spark):
    rows, surveys = sources(spark)
    # DDD is new: it has no settings. EEE has none either, and no rows.
    known = [(f"{country}_1", concept, f" {name.upper()}") for country, order in ORDERS.items() if country != "DDD"
             for concept, name in zip(CONCEPTS, order, strict=True)]
    mapped = spark.createDataFrame(known, "survey_id string, concept string, variable string")
    found = suggested_variables(spark, rows, surveys, mapped, list("abcde"))
    drafts = {(row["survey_id"], row["concept"]): row for row in found.collect()}
    expected = {(f"{country}_1", concept): name for country, order in ORDERS.items()
                for concept, name in zip(CONCEPTS, order, strict=True)}
    assert {key: row["variable"] for key, row in drafts.items()} == expected
    assert all(0 < row["score"] <= 1 for row in drafts.values())

    fields = ["country_name", "survey_year", "survey_name", "survey_type", "file_path", "file_format"]
    lines = draft_lines(found, surveys.selectExpr("survey_id", "country_iso3", *(f"'x' AS {f}" for f in fields))).collect()
    line = next(row for row in lines if row["country_iso3"] == "DDD")
    assert len(lines) == 4
    assert (line["age_var"], line["urban_rural_var"], line["literacy_var"]) == ("b", "d", None)


def test_a_country_teaches_its_own_surveys_nothing(spark):
    rows, surveys = sources(spark)
    mapped = spark.createDataFrame([("AAA_1", "age", "a")], "survey_id string, concept string, variable string")
    found = suggested_variables(spark, rows, surveys, mapped, list("abcde")).collect()
    assert {row["survey_id"] for row in found} == {"BBB_1", "CCC_1", "DDD_1"}


def test_kinds_of_values(spark):
    cells = [None, " ", " 7", "07", "7.0", "7.25", "100", "H12", "São Tomé 2"]
    rows = spark.createDataFrame([(i, cell) for i, cell in enumerate(cells)], "i int, cell string")
    kinds = [row["kind"] for row in rows.select("i", value_kind(rows["cell"]).alias("kind")).orderBy("i").collect()]
    assert kinds == ["blank", "blank", "7", "7", "7", "decimal", "999", "a99", "a.a.9"]
