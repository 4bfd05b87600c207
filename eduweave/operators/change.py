"""Why a country's rate moved between two surveys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eduweave.operators.catalog import indicator_specs
from eduweave.operators.indicators import MIN_UNIVERSE, person_profiles, spec_outcomes
from eduweave.session import stored

LEVEL = ["survey_id", "indicator", "level"]
GROUPS = ["_sex", "_urban", "_wealth"]


def change_decomposition(canonical: DataFrame, valid: DataFrame) -> DataFrame:
    """Each total estimate against that of the country's latest earlier survey, with the change in two parts.

    ``composition_effect`` is what changed because groups, by sex, location and wealth, grew or shrank, and ``rate_effect`` because the
    rates within them changed. They add up to ``change``. A group that one survey lacks has no share there and the
    other one's rate. Of several surveys in the latest earlier year, the one with the greatest ``survey_id`` counts.
    """
    profiles = person_profiles(canonical, dict(zip(("sex", "urban", "wealth"), GROUPS, strict=True)))
    weight = F.coalesce("_sw", F.lit(0.0))
    groups = stored(canonical.sparkSession, spec_outcomes(profiles, indicator_specs(valid)).groupBy(*LEVEL, *GROUPS).agg(
        F.sum("_n").alias("n"), F.sum(weight).alias("w"), F.sum(weight * F.col("_y")).alias("wy")), "groups")
    totals = groups.groupBy(*LEVEL).agg(*(F.sum(name).alias(f"t_{name}") for name in ("n", "w", "wy")))
    totals = totals.filter((F.col("t_n") >= MIN_UNIVERSE) & (F.col("t_w") > 0)).withColumn("rate", F.col("t_wy") / F.col("t_w"))
    # One row for each survey of the catalog, whose size was checked.
    totals = totals.join(F.broadcast(valid.select("survey_id", "country_iso3", "survey_year")), "survey_id")
    earlier = Window.partitionBy("country_iso3", "indicator", "level").orderBy("survey_year").rangeBetween(
        Window.unboundedPreceding, -1)
    pairs = totals.withColumn("previous", F.max(F.struct("survey_year", "survey_id", "rate", "t_w")).over(earlier))
    pairs = stored(canonical.sparkSession, pairs.filter("previous IS NOT NULL").select(
        *LEVEL, F.col("previous.survey_id").alias("previous_survey_id"), (F.col("rate") - F.col("previous.rate")).alias("change"),
        F.col("t_w").alias("w2"), F.col("previous.t_w").alias("w1")), "pairs")

    own = groups.filter("w > 0").select(*LEVEL, *GROUPS, "w", (F.col("wy") / F.col("w")).alias("r"))
    before = own.withColumnRenamed("survey_id", "previous_survey_id").join(
        pairs.select(*LEVEL, "previous_survey_id", "w1"), ["previous_survey_id", "indicator", "level"])
    after = own.join(pairs.select(*LEVEL, "w2"), LEVEL)
    sides = before.select(*LEVEL, *GROUPS, (F.col("w") / F.col("w1")).alias("s1"), F.col("r").alias("r1")).unionByName(
        after.select(*LEVEL, *GROUPS, (F.col("w") / F.col("w2")).alias("s2"), F.col("r").alias("r2")), allowMissingColumns=True)
    both = sides.groupBy(*LEVEL, *GROUPS).agg(*(F.max(name).alias(name) for name in ("s1", "s2", "r1", "r2")))
    both = both.fillna(0.0, ["s1", "s2"]).withColumns({"r1": F.coalesce("r1", "r2"), "r2": F.coalesce("r2", "r1")})
    effects = both.groupBy(*LEVEL).agg(
        F.sum(F.expr("(s2 - s1) * (r1 + r2) / 2")).alias("composition_effect"),
        F.sum(F.expr("(r2 - r1) * (s1 + s2) / 2")).alias("rate_effect"))
    return pairs.join(effects, LEVEL).select(*LEVEL, "previous_survey_id", "change", "composition_effect", "rate_effect")
