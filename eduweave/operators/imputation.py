"""Missing answers filled in from comparable respondents (hot deck).

A person without an answer gets that of a donor: someone of the same survey, age and sex,
and if there is one, of the same location and wealth too. Donors and receivers are
numbered within their group, and receiver number r takes donor number r modulo the number of
donors, so donors serve evenly. A group is numbered in blocks, so that even a very
large one is never gathered in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eduweave.session import stored

#: Canonical columns that are filled.
FILLED = ["_attending", "_highest_grade"]
WIDE = ["survey_id", "variable", "_age", "_sex"]
NARROW = [*WIDE, "_urban", "_wealth"]
BLOCKS = 32


def numbered(rows: DataFrame, group: list[str]) -> DataFrame:
    """``rows`` with their ``number`` from 0 within ``group`` and the group's ``size``, in an order that their keys alone decide."""
    rows = rows.withColumn("_block", F.pmod(F.xxhash64("person_key"), F.lit(BLOCKS)))
    whole = Window.partitionBy(*group)
    sizes = rows.groupBy(*group, "_block").agg(F.count("*").alias("_n")).select(
        *group, "_block", (F.sum("_n").over(whole.orderBy("_block")) - F.col("_n")).alias("_before"),
        F.sum("_n").over(whole).alias("size"))
    place = F.row_number().over(Window.partitionBy(*group, "_block").orderBy("person_key"))
    return (rows.withColumn("_place", place).join(sizes, [*group, "_block"])
            .withColumn("number", F.col("_before") + F.col("_place") - 1).drop("_block", "_place", "_before"))


def imputed_answers(canonical: DataFrame) -> DataFrame:
    """(survey_id, person_key, variable, donor_key, value) for each missing answer that a donor can fill.

    Rows that repeat a survey's person are one person. Persons of unknown age or sex neither give nor
    receive, and filled answers are never passed on. Among persons with the same possible donors, these serve equally often, give or take one.
    """
    persons = canonical.dropDuplicates(["survey_id", "person_key"]).filter("_age IS NOT NULL AND _sex IS NOT NULL")
    answers = F.array(*(F.struct(F.lit(name).alias("variable"), F.col(name).cast("int").alias("value")) for name in FILLED))
    # Unknown location and wealth are values of their own.
    answers = stored(canonical.sparkSession, persons.select(
        "survey_id", "person_key", "_age", "_sex", *(F.coalesce(name, F.lit(-1)).alias(name) for name in ("_urban", "_wealth")),
        F.inline(answers)), "answers")
    donors, receivers = answers.filter("value IS NOT NULL"), answers.filter("value IS NULL").drop("value")

    close = donors.select(*NARROW).distinct()
    parts = [(NARROW, receivers.join(close, NARROW, "left_semi")), (WIDE, receivers.join(close, NARROW, "left_anti"))]
    found = []
    for group, served in parts:
        deck = numbered(donors.select(*group, "person_key", "value"), group).withColumnRenamed("person_key", "donor_key")
        sizes = deck.filter("number = 0").select(*group, F.col("size").alias("donors"))
        served = numbered(served.select(*group, "person_key"), group).join(sizes, group)
        served = served.withColumn("number", F.col("number") % F.col("donors")).drop("size")
        found.append(served.join(deck.drop("size"), [*group, "number"]).select(
            "survey_id", "person_key", "variable", "donor_key", "value"))
    return reduce(DataFrame.unionByName, found)


def completed_persons(canonical: DataFrame, imputed: DataFrame) -> DataFrame:
    """The canonical person table, repeated rows included, with answers filled and ``<column>_filled`` where they were."""
    values = imputed.groupBy("survey_id", "person_key").agg(
        *(F.max(F.when(F.col("variable") == name, F.col("value"))).alias(f"new{name}") for name in FILLED))
    rows = canonical.join(values, ["survey_id", "person_key"], "left")
    marks = {f"{name}_filled": F.col(name).isNull() & F.col(f"new{name}").isNotNull() for name in FILLED}
    rows = rows.withColumns(marks)
    types = dict(canonical.dtypes)
    return rows.withColumns({name: F.coalesce(name, F.col(f"new{name}").cast(types[name])) for name in FILLED}).select(
        *canonical.columns, *marks)
