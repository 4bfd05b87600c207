"""Drafts of the control-file settings of sources that nobody has mapped yet.

What a column holds shows in its values: how often each code occurs, how many
cells are blank, what its texts look like. Each column of a source is compared
with the columns that mapped surveys of other countries use for each concept.
Names are never compared, so a source may call its columns anything.

Two columns can hold the same codes in about the same shares, as sex and
location do. They are told apart by whether people of one sampling unit share
the value. The column of sampling units is itself suggested first.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eduweave.operators.catalog import CONCEPT_FIELDS
from eduweave.session import stored

SUGGESTION = "survey_id string, concept string, variable string, score double"
SURVEY_FIELDS = ["country_iso3", "country_name", "survey_year", "survey_name", "survey_type", "file_path", "file_format"]


def value_kind(cell: Column) -> Column:
    """One of a few hundred kinds of values: each whole number below 100, others by their shape."""
    text = F.regexp_replace(cell.cast("string"), r"^\s+|\s+$", "")
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, r"[^\p{L}\d]+", "."), r"\p{L}+", "a"), r"\d", "9")
    return (F.when(F.coalesce(text, F.lit("")) == "", "blank")
            .when(text.rlike(r"^\d{1,2}(\.0+)?$"), text.cast("double").cast("int").cast("string"))
            .when(text.rlike(r"^[+-]?\d*\.\d+$"), "decimal")
            .otherwise(F.left(shape, F.lit(6))))


def _cells(rows: DataFrame, variables: list[str], *beside: str) -> DataFrame:
    """(source_file, ..., variable, kind) of every cell."""
    cells = [F.struct(F.lit(name.lower()).alias("variable"), value_kind(F.col(name)).alias("kind")) for name in variables]
    return rows.select("source_file", *beside, F.inline(F.array(*cells)))


def kind_shares(rows: DataFrame, variables: list[str]) -> DataFrame:
    """(source_file, variable, kind, share): what each column of each source holds."""
    counts = _cells(rows, variables).groupBy("source_file", "variable", "kind").agg(F.count("*").alias("n"))
    total = counts.groupBy("source_file", "variable").agg(F.sum("n").alias("total"))
    return counts.join(total, ["source_file", "variable"]).select(
        "source_file", "variable", "kind", (F.col("n") / F.col("total")).alias("share"))


def shared_in_units(rows: DataFrame, variables: list[str], units: DataFrame, shares: DataFrame) -> DataFrame:
    """The same columns as ``shares``: how far people of one sampling unit share a value, and how far not.

    ``units`` names the column of sampling units of each source. 1 means that a unit
    has only one value, 0 that values are as mixed in it as in the whole source.
    """
    unit = F.coalesce(*(F.when(F.col("unit_variable") == name.lower(), F.col(name).cast("string")) for name in variables))
    # One row per source: bounded by the catalog.
    placed = rows.join(F.broadcast(units), "source_file").withColumn("unit_value", unit)
    counts = _cells(placed, variables, "unit_value").groupBy("source_file", "variable", "unit_value", "kind").agg(
        F.count("*").alias("n"))
    most = counts.groupBy("source_file", "variable", "unit_value").agg(F.max("n").alias("most"), F.sum("n").alias("n"))
    within = most.groupBy("source_file", "variable").agg((F.sum("most") / F.sum("n")).alias("within"))
    overall = shares.groupBy("source_file", "variable").agg(F.max("share").alias("overall"))
    same = F.when(F.col("overall") >= 1, 1.0).otherwise((F.col("within") - F.col("overall")) / (1 - F.col("overall")))
    return within.join(overall, ["source_file", "variable"]).withColumn("same", same).select(
        "source_file", "variable", F.inline(F.array(
            F.struct(F.lit("shared in unit").alias("kind"), F.col("same").alias("share")),
            F.struct(F.lit("mixed in unit").alias("kind"), (1 - F.col("same")).alias("share")))))


def likeness(shares: DataFrame, surveys: DataFrame, mapped: DataFrame) -> DataFrame:
    """(survey_id, concept, variable, score): the overlap of each column with what a concept's columns hold.

    A survey is compared with the average of the mapped surveys of other countries.
    """
    own = surveys.join(mapped, "survey_id").join(shares, ["source_file", "variable"])
    own = own.groupBy("country_iso3", "concept", "kind").agg(F.sum("share").alias("own"))
    # Some concepts by a few hundred kinds, whatever the number of surveys.
    every = own.groupBy("concept", "kind").agg(F.sum("own").alias("every"))
    counts = surveys.join(mapped, "survey_id").join(shares.select("source_file", "variable").distinct(),
                                                    ["source_file", "variable"])
    counts = counts.groupBy("country_iso3", "concept").agg(F.count("*").alias("own_n"))
    every = every.join(counts.groupBy("concept").agg(F.sum("own_n").alias("every_n")), "concept")
    pairs = surveys.select("survey_id", "source_file", "country_iso3").join(shares, "source_file")
    pairs = pairs.join(F.broadcast(every), "kind").join(own, ["country_iso3", "concept", "kind"], "left")
    pairs = pairs.join(counts, ["country_iso3", "concept"], "left")
    others = F.col("every_n") - F.coalesce("own_n", F.lit(0))
    usual = (F.col("every") - F.coalesce("own", F.lit(0.0))) / others
    return pairs.where(others > 0).groupBy("survey_id", "concept", "variable").agg(
        F.sum(F.least("share", F.greatest(usual, F.lit(0.0)))).alias("score"))


def _assigned(pairs: pd.DataFrame) -> pd.DataFrame:
    """One survey's concepts and columns, paired off from the surest on."""
    taken, rows = set(), []
    for row in pairs.sort_values(["score", "concept", "variable"], ascending=[False, True, True]).itertuples(index=False):
        if not {("concept", row.concept), ("variable", row.variable)} & taken:
            taken |= {("concept", row.concept), ("variable", row.variable)}
            rows.append((row.survey_id, row.concept, row.variable, min(row.score, 1.0)))
    return pd.DataFrame(rows, columns=["survey_id", "concept", "variable", "score"])


def suggested_variables(spark: SparkSession, rows: DataFrame, surveys: DataFrame, mapped: DataFrame,
                        variables: list[str]) -> DataFrame:
    """For each survey and concept the column that most likely holds it, with a ``score`` from 0 to 1.

    ``rows`` holds the records of all sources, and ``variables`` names the columns to choose from.
    ``surveys`` (survey_id, source_file, country_iso3) lists new and mapped surveys, and ``mapped``
    (survey_id, concept, variable) the known settings. A survey's own country teaches it nothing, so a mapped
    survey gets the draft that it would have got as a new one. A column serves one concept at most. Surveys
    without rows, and concepts that no other country has mapped, get no suggestion.
    """
    mapped = mapped.withColumn("variable", F.lower(F.btrim("variable"))).where("variable IS NOT NULL")
    shares = stored(spark, kind_shares(rows, variables), "column-values")
    first = stored(spark, likeness(shares, surveys, mapped), "likeness")
    units = surveys.join(first.where("concept = 'psu'"), "survey_id").groupBy("source_file").agg(
        F.max_by("variable", F.struct("score", "variable")).alias("unit_variable"))
    within = stored(spark, shared_in_units(rows, variables, units, shares), "unit-values")
    second = likeness(within, surveys, mapped).withColumnRenamed("score", "within")
    # Where no sampling units are known, values alone decide.
    score = F.col("score") * F.coalesce("within", F.lit(1.0))
    pairs = first.join(second, ["survey_id", "concept", "variable"], "left").withColumn("score", score).drop("within")
    # A survey has no more pairs than concepts times columns.
    return pairs.groupBy("survey_id").applyInPandas(_assigned, SUGGESTION)


def draft_lines(suggestions: DataFrame, catalog: DataFrame) -> DataFrame:
    """One control-file line per survey with suggestions: what is known of the survey, and the suggested columns."""
    settings = suggestions.groupBy("survey_id").agg(*(
        F.max(F.when(F.col("concept") == concept, F.col("variable"))).alias(field) for concept, field in CONCEPT_FIELDS))
    return catalog.select("survey_id", *SURVEY_FIELDS).join(settings, "survey_id").drop("survey_id")
