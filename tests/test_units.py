"""Sums by sampling unit: dealt out by the number of persons, and passed on by stratum."""

from __future__ import annotations

import builders
from pyspark.sql import functions as F

from eduweave.operators import audit, sizing
from eduweave.operators.harmonize import harmonize, survey_settings


def test_standard_errors_store_strata_not_persons(spark, monkeypatch):
    rows = [{"age": 6 + i % 6, "sex": 1 + i // 2 % 2, "attend": 1 + i % 3 // 2, "wgt": 1 + i % 7, "strata": f"S{i % 2}", "psu": f"P{i}"}
            for i in range(300)]
    tables, sizes, stored = builders.tables(spark, [dict(builders.TEXT_SURVEY, indicators="attendance")], rows), [], audit.stored

    def counted(*args):
        found = stored(*args)
        sizes.append(found.count())
        return found

    monkeypatch.setattr(audit, "stored", counted)
    settings = survey_settings(tables.catalog)
    errors = audit.design_standard_errors(harmonize(tables, settings), settings.table).collect()
    # The whole and each sex, in two strata.
    assert sizes == [6 * len({row["level"] for row in errors})]
    assert {row["n_psu"] for row in errors if row["group"] == "total"} == {300}


def test_persons_are_dealt_in_more_tasks_the_more_there_are(spark, monkeypatch):
    monkeypatch.setattr(sizing, "PERSONS_PER_TASK", 10)
    persons = spark.range(400).select((F.col("id") % 80).alias("unit"))
    parts = sizing.dealt(persons, "unit").withColumn("part", F.spark_partition_id())
    assert parts.groupBy("unit").agg(F.countDistinct("part").alias("n")).filter("n > 1").count() == 0
    assert parts.rdd.getNumPartitions() == 40
