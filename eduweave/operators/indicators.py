"""Weighted, disaggregated education indicators for all surveys in one plan.

The plan never expands person rows per indicator. Persons are first reduced
to *profiles*: one row per survey and combination of age, the outcome inputs
and the subgroup dimensions, with the row count and the sum of positive
weights. The number of profiles depends on the value domains, not on the
number of persons, so the partial aggregate collapses the microdata before the
only shuffle. Profiles then join the indicator specs (a broadcast: a few rows
per survey) on survey and age window, get their outcome, fan out to the
subgroup cells and aggregate again.

Estimates follow the weighted-mean rule: sum(w*y) / sum(w) over rows with a
known outcome and a positive weight. Cell counts (``n_unweighted``) count every
row of the universe, whatever its weight.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eduweave.functions.numeric import round_half_even
from eduweave.operators.catalog import indicator_specs

# Subgroup dimensions of the default cells: group name -> canonical column.
DEFAULT_DIMENSIONS = {"sex": "_sex", "urban": "_urban", "wealth": "_wealth", "ethnicity": "_ethnicity"}
# Every dimension the engine can break estimates down by.
ALL_DIMENSIONS = dict(DEFAULT_DIMENSIONS, disability="_disability")

# Suppression limits: smallest universe, smallest subgroup cell.
MIN_UNIVERSE = 10
MIN_CELL = 5

# Ages in a completion cohort, and the oldest age looked at.
COHORT_AGES = 3
OLDEST_AGE = 99

ESTIMATE_COLUMNS = ["survey_id", "country_iso3", "survey_year", "indicator", "level",
                    "group", "group_value", "estimate", "n_unweighted"]
CELL_COLUMNS = ["survey_id", "indicator", "level", "group", "group_value", "estimate", "n_unweighted"]

_PROFILE_INPUTS = ["_age", "_attending", "_highest_grade", "_literate"]


def group_label(group: str, col: Column) -> Column:
    """Text label of a subgroup value; null values get no label (and no cell)."""
    if group == "sex":
        return F.when(col == 1, "male").when(col == 2, "female").otherwise(col.cast("string"))
    if group == "urban":
        return F.when(col == 1, "urban").when(col == 0, "rural").otherwise(col.cast("string"))
    if group == "wealth":
        return F.concat(F.lit("q"), col.cast("string"))
    if group == "disability":
        return (F.when(col == 1, "with_disability").when(col == 0, "without_disability")
                .otherwise(col.cast("string")))
    return col.cast("string")


def weighted_mean(outcome: Column, weight: Column) -> Column:
    """Aggregate: sum(w*y)/sum(w) over rows with a non-null outcome and w > 0; null if none."""
    usable = outcome.isNotNull() & (weight > 0)
    num = F.sum(F.when(usable, weight * outcome))
    den = F.sum(F.when(usable, weight))
    return F.when(den > 0, num / den)


def person_profiles(canonical: DataFrame, dimensions: dict[str, str] = DEFAULT_DIMENSIONS) -> DataFrame:
    """Persons with a known weight reduced to counts and positive-weight sums per profile."""
    keys = ["survey_id"] + _PROFILE_INPUTS + sorted(set(dimensions.values()))
    w = F.col("_weight")
    return (canonical.filter(w.isNotNull())
            .groupBy(*keys)
            .agg(F.count("*").alias("_n"), F.sum(F.when(w > 0, w)).alias("_sw")))


def outcome_rule(indicator: Column) -> tuple[Column, Column]:
    """(row is in the universe, outcome 0/1) of a profile for its indicator."""
    att, grade, lit, age = (F.col("_attending"), F.col("_highest_grade"),
                            F.col("_literate"), F.col("_age"))
    in_universe = (F.when(indicator.isin("oosr", "attendance"), att.isNotNull())
                   .when(indicator == "completion", grade.isNotNull())
                   .when(indicator == "literacy", lit.isNotNull())
                   .when(indicator == "repetition", (att == 1) & grade.isNotNull())
                   .otherwise(F.lit(False)))
    outcome = (F.when(indicator == "oosr", 1 - att)
               .when(indicator == "attendance", att)
               .when(indicator == "completion", (grade >= F.col("min_grade")).cast("int"))
               .when(indicator == "literacy", lit)
               .when(indicator == "repetition", (grade < age - F.col("age_min")).cast("int")))
    return in_universe, outcome


def spec_outcomes(profiles: DataFrame, specs: DataFrame) -> DataFrame:
    """Profiles in the universe of each indicator and level that their survey requests, with the outcome ``_y``."""
    # Specs hold a few rows per catalog survey, whose size was checked.
    specs = specs.withColumnRenamed("survey_id", "_spec_survey")
    joined = profiles.join(
        F.broadcast(specs),
        (profiles["survey_id"] == specs["_spec_survey"])
        & profiles["_age"].between(specs["age_min"], specs["age_max"]),
    ).drop("_spec_survey")
    in_universe, y = outcome_rule(F.col("indicator"))
    return joined.filter(in_universe).withColumn("_y", y)


def profile_estimates(profiles: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: the rows behind the profiles and the weighted mean of ``_y``."""
    weight = F.sum("_sw")
    weighted = F.sum(F.when(F.col("_y") == 1, F.coalesce(F.col("_sw"), F.lit(0.0))).otherwise(F.lit(0.0)))
    return profiles.groupBy(*keys).agg(
        F.sum("_n").alias("n_unweighted"), F.when(weight > 0, weighted / weight).alias("estimate"))


def cell_estimates(profiles: DataFrame, specs: DataFrame,
                   dimensions: dict[str, str] = DEFAULT_DIMENSIONS) -> DataFrame:
    """Unrounded, unsuppressed cells: total plus one cell per value of each dimension.

    Returns survey_id, indicator, level, group, group_value, estimate,
    n_unweighted and universe_n (the total cell's count).
    """
    cells = [F.struct(F.lit("total").alias("group"), F.lit("total").alias("group_value"))]
    cells += [F.struct(F.lit(g).alias("group"), group_label(g, F.col(c)).alias("group_value"))
              for g, c in dimensions.items()]
    fanned = (spec_outcomes(profiles, specs).select("survey_id", "indicator", "level", "_n", "_sw", "_y",
                                                    F.inline(F.array(*cells)))
              .filter(F.col("group_value").isNotNull()))
    universe = Window.partitionBy("survey_id", "indicator", "level")
    return (profile_estimates(fanned, ["survey_id", "indicator", "level", "group", "group_value"])
            .withColumn("universe_n",
                        F.max(F.when(F.col("group") == "total", F.col("n_unweighted"))).over(universe))
            .select("survey_id", "indicator", "level", "group", "group_value", "estimate",
                    "n_unweighted", "universe_n"))


def suppress_small_cells(cells: DataFrame, min_universe: int = MIN_UNIVERSE,
                         min_cell: int = MIN_CELL) -> DataFrame:
    """Drop universes under ``min_universe`` rows, subgroup cells under ``min_cell`` and empty estimates."""
    if "universe_n" not in cells.columns:
        universe = Window.partitionBy(*[c for c in ("survey_id", "indicator", "level") if c in cells.columns])
        cells = cells.withColumn(
            "universe_n", F.max(F.when(F.col("group") == "total", F.col("n_unweighted"))).over(universe))
    keep = ((F.col("universe_n") >= min_universe)
            & ((F.col("group") == "total") | (F.col("n_unweighted") >= min_cell))
            & F.col("estimate").isNotNull())
    return cells.filter(keep).drop("universe_n")


def published_cells(canonical: DataFrame, specs: DataFrame,
                    dimensions: dict[str, str] = DEFAULT_DIMENSIONS) -> DataFrame:
    """Suppressed cells with estimates rounded to 4 places, ties to even."""
    return publishable(cell_estimates(person_profiles(canonical, dimensions), specs, dimensions))


def publishable(cells: DataFrame) -> DataFrame:
    """The cells left after suppression, with estimates rounded to 4 places."""
    return (suppress_small_cells(cells)
            .withColumn("estimate", round_half_even(F.col("estimate"), 4))
            .select(*CELL_COLUMNS))


def indicator(canonical: DataFrame, valid: DataFrame, name: str) -> DataFrame:
    """One indicator for every survey requesting it, with default cells."""
    specs = indicator_specs(valid).filter(F.col("indicator") == name)
    return published_cells(canonical, specs)


def all_indicators(canonical: DataFrame, valid: DataFrame) -> DataFrame:
    """Every requested indicator of every survey in one long table, stamped and rounded.

    An indicator listed twice is computed once; a survey with nothing
    qualifying has no rows.
    """
    cells = published_cells(canonical, indicator_specs(valid))
    ids = valid.select("survey_id", "country_iso3", "survey_year")
    # One row per catalog survey: a broadcast of bounded size.
    return cells.join(F.broadcast(ids), "survey_id").select(*ESTIMATE_COLUMNS)


def intersectional_estimates(canonical: DataFrame, valid: DataFrame) -> DataFrame:
    """Every requested indicator for groups crossed by two or all three of sex, location and wealth.

    The dimension left out of a two-way crossing is 'all'. A person with a null
    in a crossed dimension is in no cell of that crossing. Small cells are
    suppressed like those of single dimensions.
    """
    labels = {"sex": group_label("sex", F.col("_sex")), "location": group_label("urban", F.col("_urban")),
              "wealth": group_label("wealth", F.col("_wealth"))}
    profiles = person_profiles(canonical, {"sex": "_sex", "location": "_urban", "wealth": "_wealth"})
    crossings = [(), *combinations(labels, 2), tuple(labels)]
    cells = [F.struct(*((label if name in crossed else F.lit("all")).alias(name) for name, label in labels.items()))
             for crossed in crossings]
    fanned = spec_outcomes(profiles, indicator_specs(valid)).select(
        "survey_id", "indicator", "level", "_n", "_sw", "_y", F.inline(F.array(*cells))).dropna(subset=list(labels))
    whole = F.concat(*labels) == "allallall"
    universe = F.max(F.when(whole, F.col("n_unweighted"))).over(
        Window.partitionBy("survey_id", "indicator", "level"))
    kept = (profile_estimates(fanned, ["survey_id", "indicator", "level", *labels])
            .withColumn("universe_n", universe)
            .filter(~whole & (F.col("universe_n") >= MIN_UNIVERSE) & (F.col("n_unweighted") >= MIN_CELL)
                    & F.col("estimate").isNotNull()))
    ids = valid.select("survey_id", "country_iso3", "survey_year")
    return kept.join(F.broadcast(ids), "survey_id").select(
        "survey_id", "country_iso3", "survey_year", "indicator", "level", *labels,
        round_half_even(F.col("estimate"), 4).alias("estimate"), "n_unweighted")


def completion_by_cohort(canonical: DataFrame, valid: DataFrame) -> DataFrame:
    """Completion rates of the past, from the older cohorts of each survey that requests completion.

    A cohort spans three ages, like the indicator's own universe.
    ``reference_year`` is when it had those ages; in the survey's own year the
    rates are those of the indicator. Cohorts under 10 rows are dropped.
    """
    specs = indicator_specs(valid).filter(F.col("indicator") == "completion").withColumn("age_max", F.lit(OLDEST_AGE))
    cohort = F.floor((F.col("_age") - F.col("age_min")) / COHORT_AGES).cast("int")
    rows = spec_outcomes(person_profiles(canonical, {}), specs).withColumn("_cohort", cohort)
    kept = profile_estimates(rows, ["survey_id", "level", "_cohort"]).filter(
        (F.col("n_unweighted") >= MIN_UNIVERSE) & F.col("estimate").isNotNull())
    ids = valid.select("survey_id", "country_iso3", "survey_year")
    return kept.join(F.broadcast(ids), "survey_id").select(
        "survey_id", "country_iso3", "level",
        (F.col("survey_year") - COHORT_AGES * F.col("_cohort")).cast("int").alias("reference_year"),
        round_half_even(F.col("estimate"), 4).alias("estimate"), "n_unweighted")


def fixed_universe_specs(canonical_surveys: DataFrame, indicator_name: str, level: str,
                         age_min: int, age_max: int) -> DataFrame:
    """A spec table applying one fixed age window to every listed survey."""
    return canonical_surveys.select(
        "survey_id", F.lit(indicator_name).alias("indicator"), F.lit(level).alias("level"),
        F.lit(age_min).cast("int").alias("age_min"), F.lit(age_max).cast("int").alias("age_max"),
        F.lit(None).cast("int").alias("min_grade"))


def survey_weighted_mean(canonical: DataFrame, outcome: str = "_attending") -> DataFrame:
    """Per survey: weighted mean of ``outcome`` and the number of usable rows."""
    y, w = F.col(outcome), F.col("_weight")
    usable = y.isNotNull() & (w > 0)
    return (canonical.groupBy("survey_id")
            .agg(weighted_mean(y, w).alias("estimate"),
                 F.count(F.when(usable, 1)).alias("n_usable")))
