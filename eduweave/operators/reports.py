"""Publication tables built from the long estimates table.

Estimates hold a few rows per survey, indicator, level and subgroup, so these
are small reshapes: map lookups against the publication vocabulary, a pivot
with an explicit, size-checked list of columns, and windows over a survey's
handful of gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eduweave.functions.labels import (
    INDICATOR_LABEL,
    INDICATOR_NAME,
    LEVEL_NAME,
    LEVEL_ORDER,
    SCHOOL_LEVELS,
    SCOPE_CODE,
    SUBGROUP_TYPE,
    SUBGROUP_VALUE,
    WIDE_STEM,
    lookup,
    pair_key,
    position,
)
from eduweave.functions.numeric import round_half_even

WIDE_META = ["country_code", "country_name", "survey_name", "survey_type", "year",
             "subgroup_type", "subgroup_value", "generated_date", "tool_version"]
SCOPE_COLUMNS = ["survey_id", "country_code", "country_name", "survey_name", "survey_type", "year",
                 "indicator_code", "indicator_label", "subgroup_type", "subgroup_value", "value",
                 "n_unweighted", "generated_date", "tool_version"]
# Number of equity gaps a methodological note highlights per survey.
HIGHLIGHTS = 8
WEALTH_GAP_POINTS = 5.0
URBAN_GAP_POINTS = 3.0


def _survey_labels(estimates: DataFrame, valid: DataFrame) -> DataFrame:
    ids = valid.select("survey_id", F.col("country_name"), "survey_name", "survey_type")
    # One row per catalog survey, whose size was checked.
    return estimates.join(F.broadcast(ids), "survey_id")


def _subgroup_columns():
    return (F.coalesce(lookup(SUBGROUP_TYPE, F.col("group")), F.col("group")).alias("subgroup_type"),
            F.coalesce(lookup(SUBGROUP_VALUE, pair_key(F.col("group"), F.col("group_value"))),
                       F.col("group_value")).alias("subgroup_value"))


def export_scope(estimates: DataFrame, valid: DataFrame, generated_date: str,
                 tool_version: str) -> DataFrame:
    """One report-ready row per estimate: indicator code and label, subgroup type and value, percent.

    Indicator-levels without a code are dropped; unmapped subgroups keep their
    raw text. ``value`` is the estimate in percent, rounded to 4 places.
    """
    il = pair_key(F.col("indicator"), F.col("level"))
    df = _survey_labels(estimates, valid).withColumn("indicator_code", lookup(SCOPE_CODE, il))
    sub_type, sub_value = _subgroup_columns()
    return (df.filter(F.col("indicator_code").isNotNull())
            .select("survey_id", F.col("country_iso3").alias("country_code"), "country_name",
                    "survey_name", "survey_type", F.col("survey_year").alias("year"),
                    "indicator_code",
                    F.coalesce(lookup(INDICATOR_LABEL, il),
                               F.concat_ws(", ", "indicator", "level")).alias("indicator_label"),
                    sub_type, sub_value,
                    round_half_even(F.col("estimate") * 100, 4).alias("value"),
                    "n_unweighted",
                    F.lit(generated_date).alias("generated_date"),
                    F.lit(tool_version).alias("tool_version")))


def export_wide(estimates: DataFrame, valid: DataFrame, generated_date: str,
                tool_version: str) -> DataFrame:
    """One row per survey and subgroup, with a percent and a count column per indicator-level.

    The columns are the same for all surveys: ``{stem}`` (percent, 2 places)
    and ``{stem}_n``, in report order after the metadata columns. Every
    subgroup has a row; indicator-levels without a stem are dropped.
    """
    stem = lookup(WIDE_STEM, pair_key(F.col("indicator"), F.col("level")))
    cells = _survey_labels(estimates, valid).withColumn("_stem", stem).filter(F.col("_stem").isNotNull())
    sub_type, sub_value = _subgroup_columns()
    values = []
    for name in WIDE_STEM.values():
        here = F.col("_stem") == name
        values += [F.first(F.when(here, round_half_even(F.col("estimate") * 100, 2)), ignorenulls=True).alias(name),
                   F.first(F.when(here, F.col("n_unweighted")), ignorenulls=True).alias(f"{name}_n")]
    return (cells.select(
        "survey_id", F.col("country_iso3").alias("country_code"), "country_name", "survey_name",
        "survey_type", F.col("survey_year").alias("year"), sub_type, sub_value,
        F.lit(generated_date).alias("generated_date"), F.lit(tool_version).alias("tool_version"),
        "group", "group_value", "_stem", "estimate", "n_unweighted")
        .groupBy("survey_id", *WIDE_META, "group", "group_value").agg(*values).drop("group", "group_value"))


def indicator_tables(estimates: DataFrame) -> DataFrame:
    """Estimates by survey, indicator, level and subgroup, as published one table per indicator."""
    return estimates.select("survey_id", "indicator", "level", "group", "group_value",
                            "estimate", "n_unweighted")


def series_oosr_by_sex(estimates: DataFrame) -> DataFrame:
    """Out-of-school percent by level and sex, in level order, for charts."""
    gv = F.col("group_value")
    sex = F.concat(F.upper(F.substring(gv, 1, 1)), F.substring(gv, 2, 1 << 20))
    return (estimates.filter((F.col("indicator") == "oosr") & (F.col("group") == "sex"))
            .select("survey_id", "level", position(SCHOOL_LEVELS, F.col("level")).alias("level_order"),
                    sex.alias("sex"), (F.col("estimate") * 100).alias("percent")))


def series_completion_by_level(estimates: DataFrame) -> DataFrame:
    """Total completion percent by level, in level order, for charts."""
    return (estimates.filter((F.col("indicator") == "completion") & (F.col("group") == "total"))
            .select("survey_id", "level", position(SCHOOL_LEVELS, F.col("level")).alias("level_order"),
                    (F.col("estimate") * 100).alias("percent")))


def series_literacy_by_wealth(estimates: DataFrame) -> DataFrame:
    """Youth literacy percent by wealth quintile, for charts."""
    return (estimates.filter((F.col("indicator") == "literacy") & (F.col("level") == "youth_15_24")
                             & (F.col("group") == "wealth"))
            .select("survey_id", F.upper("group_value").alias("quintile"),
                    (F.col("estimate") * 100).alias("percent")))


def key_results(estimates: DataFrame) -> DataFrame:
    """Headline totals with readable indicator and level names, percent to one place and n."""
    return (estimates.filter(F.col("group") == "total")
            .select("survey_id", "indicator", "level",
                    F.coalesce(lookup(INDICATOR_NAME, F.col("indicator")), F.col("indicator")).alias("indicator_name"),
                    F.coalesce(lookup(LEVEL_NAME, F.col("level")), F.col("level")).alias("level_name"),
                    round_half_even(F.col("estimate") * 100, 1).alias("percent"),
                    "n_unweighted")
            .orderBy("survey_id", "indicator", "level"))


def _gap(estimates: DataFrame, group: str, a: str, b: str, min_points: float) -> DataFrame:
    pairs = (estimates.filter(F.col("group") == group)
             .groupBy("survey_id", "indicator", "level")
             .agg(F.max(F.when(F.col("group_value") == a, F.col("estimate"))).alias(a),
                  F.max(F.when(F.col("group_value") == b, F.col("estimate"))).alias(b)))
    # Estimates have four decimals, so a gap of exactly the limit isn't lost to binary fractions.
    points = round_half_even(F.abs(F.col(a) - F.col(b)) * 100, 2)
    return (pairs.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (points >= min_points))
            .select("survey_id", "indicator", "level", a, b, points.alias("gap_points"),
                    F.when(F.col(a) > F.col(b), "higher").otherwise("lower").alias("direction")))


def equity_wealth_gap(estimates: DataFrame, min_points: float = WEALTH_GAP_POINTS) -> DataFrame:
    """Poorest-versus-richest quintile gaps of at least ``min_points`` points, direction for the poorest."""
    return _gap(estimates, "wealth", "q1", "q5", min_points)


def equity_urban_gap(estimates: DataFrame, min_points: float = URBAN_GAP_POINTS) -> DataFrame:
    """Rural-versus-urban gaps of at least ``min_points`` points, direction for rural areas."""
    return _gap(estimates, "urban", "rural", "urban", min_points)


def equity_highlights(estimates: DataFrame, valid: DataFrame, limit: int = HIGHLIGHTS) -> DataFrame:
    """The first ``limit`` gaps per survey in report order (not the largest).

    Order: the indicator's position in the survey's catalog list, the level
    order, then wealth before urban.
    """
    gaps = (equity_wealth_gap(estimates).select("survey_id", "indicator", "level", "gap_points",
                                                "direction", F.lit("wealth").alias("kind"))
            .unionByName(equity_urban_gap(estimates).select(
                "survey_id", "indicator", "level", "gap_points", "direction", F.lit("urban").alias("kind"))))
    lists = valid.select("survey_id", "indicators")
    # One row per catalog survey, whose size was checked.
    ordered = gaps.join(F.broadcast(lists), "survey_id")
    order = Window.partitionBy("survey_id").orderBy(
        F.array_position("indicators", F.col("indicator")), position(LEVEL_ORDER, F.col("level")),
        F.when(F.col("kind") == "wealth", 0).otherwise(1))
    return (ordered.withColumn("rank", F.row_number().over(order).cast("int"))
            .filter(F.col("rank") <= limit)
            .select("survey_id", "rank", "indicator", "level", "kind", "gap_points", "direction"))


def estimate_coverage(estimates: DataFrame) -> DataFrame:
    """Per survey: the largest headline sample and the counts of total and disaggregated estimates."""
    total = F.col("group") == "total"
    headline = total & F.col("level").isin("primary", "youth_15_24")
    return (estimates.groupBy("survey_id")
            .agg(F.max(F.when(headline, F.col("n_unweighted"))).cast("long").alias("max_n"),
                 F.count(F.when(total, 1)).alias("n_total"),
                 F.count(F.when(~total, 1)).alias("n_disaggregated")))
