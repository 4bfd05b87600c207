"""How far estimates can be trusted, and steadier ones for small areas.

All of it rests on sums by stratum and primary sampling unit (PSU), which Spark
takes from the persons once. No later step depends on the number of persons.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eduweave.operators.catalog import indicator_specs
from eduweave.operators.indicators import MIN_CELL, MIN_UNIVERSE, spec_outcomes
from eduweave.operators.sizing import dealt
from eduweave.session import stored

LEVEL = ["survey_id", "indicator", "level"]
PERSON = ["survey_id", "_age", "_attending", "_highest_grade", "_literate"]
Z_95 = 1.96
#: Parts in which the persons without a PSU are summed.
SHARES = 64
#: Kinds of equity gaps: the groups compared, as conditions on a person.
GAPS = {"wealth": ("_wealth = 1", "_wealth = 5"), "urban": ("_urban = 0", "_urban = 1")}
AREA_SCHEMA = ("survey_id string, indicator string, level string, stratum string, direct double, estimate double, "
               "n_unweighted long")


def shrinkage(direct: np.ndarray, variance: np.ndarray) -> tuple[float, float]:
    """(mean, spread) of the true rates that make the ``direct`` ones, with their ``variance``, most likely.

    Rates are taken to be normal around the mean with variance ``spread``, and direct ones normal around these.
    """
    def mean(spread: np.ndarray) -> np.ndarray:
        weight = 1 / (spread[:, None] + variance)
        return (weight * direct).sum(1) / weight.sum(1)

    def cost(spread: np.ndarray) -> np.ndarray:
        total = spread[:, None] + variance
        return (np.log(total) + (direct - mean(spread)[:, None]) ** 2 / total).sum(1)

    # The likelihood can have several peaks, so it is searched all over, then more and more closely around the best.
    most = max(float(np.ptp(direct)) ** 2, 1e-12)
    points = np.concatenate([[0.0], np.geomspace(most * 1e-9, most, 400)])
    for _ in range(12):
        best = int(np.argmin(cost(points)))
        points = np.linspace(points[max(best - 1, 0)], points[min(best + 1, len(points) - 1)], 41)
    spread = points[[int(np.argmin(cost(points)))]]
    return float(mean(spread)[0]), float(spread[0])


def _areas(level: pd.DataFrame) -> pd.DataFrame:
    """The strata of one survey, indicator and level."""
    rate = level["wy"].sum() / level["w"].sum()
    strata = level.dropna(subset=["stratum"])
    direct = strata["wy"] / strata["w"]
    if 0 < rate < 1 and len(strata):
        variance = rate * (1 - rate) * strata["ww"] / strata["w"] ** 2
        mean, spread = shrinkage(direct.to_numpy(), variance.to_numpy())
        estimate = (spread * direct + variance * mean) / (spread + variance)
    else:
        estimate = rate
    found = strata[[*LEVEL, "stratum", "n_unweighted"]].assign(direct=direct, estimate=estimate)
    return found[[field.split()[0] for field in AREA_SCHEMA.split(", ")]]


def small_area_estimates(canonical: DataFrame, valid: DataFrame) -> DataFrame:
    """Every requested indicator by design stratum: the stratum's own rate, ``direct``, and a steadier ``estimate``.

    The fewer respondents a stratum has, the more it is drawn towards the mean of all strata; how much depends on how far the strata
    of the level differ beyond chance. Only rows with a positive weight count. Persons without a stratum count for the whole level alone. Levels
    with under 10 rows are left out. A level's strata, one row each, are fitted in one task.
    """
    w = F.col("_weight")
    profiles = canonical.filter(w > 0).groupBy(*PERSON, "_strata").agg(
        F.count("*").alias("_n"), F.sum(w).alias("_sw"), F.sum(w * w).alias("_sww"))
    sums = spec_outcomes(profiles, indicator_specs(valid)).groupBy(*LEVEL, F.col("_strata").alias("stratum")).agg(
        F.sum("_n").alias("n_unweighted"), F.sum("_sw").alias("w"), F.sum("_sww").alias("ww"),
        F.sum(F.col("_sw") * F.col("_y")).alias("wy"))
    enough = sums.groupBy(*LEVEL).agg(F.sum("n_unweighted").alias("n")).filter(F.col("n") >= MIN_UNIVERSE)
    return sums.join(enough, LEVEL, "left_semi").groupBy(*LEVEL).applyInPandas(_areas, AREA_SCHEMA)


def equity_gap_errors(canonical: DataFrame, valid: DataFrame, z: float = Z_95) -> DataFrame:
    """Every gap between the poorest and richest fifth, and between rural and urban areas, with a standard error.

    The error shows how the gap moves when each PSU in turn is left out and the others of its stratum stand in for it. A gap is
    ``significant`` if it exceeds ``z`` standard errors. Gaps exist where both groups have a published estimate. A missing
    stratum or PSU is one of its own. A stratum with a single PSU adds nothing to the error.
    """
    def named(column: str) -> Column:
        return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit(""))

    w = F.col("_weight")
    # A PSU's persons meet in one task, which sums them up there. Those without a PSU can be a whole survey, so they are spread.
    persons = canonical.filter(w.isNotNull()).select(
        *PERSON, "_wealth", "_urban", named("_strata").alias("stratum"), named("_psu").alias("psu"),
        F.when(F.col("_psu").isNull(), F.pmod(F.xxhash64("person_key"), F.lit(SHARES))).alias("share"),
        F.lit(1).alias("_n"), F.when(w > 0, w).otherwise(0.0).alias("_sw"), (w > 0).cast("int").alias("_used"))
    rows = spec_outcomes(dealt(persons, "survey_id", "stratum", "psu", "share"), indicator_specs(valid))
    kinds = F.array(*(F.struct(F.lit(kind).alias("kind"), F.coalesce(F.expr(one), F.lit(False)).alias("in1"),
                               F.coalesce(F.expr(other), F.lit(False)).alias("in2")) for kind, (one, other) in GAPS.items()))
    rows = rows.select(*LEVEL, "stratum", "psu", "share", "_n", "_sw", "_used", "_y", F.inline(kinds))
    # For each side: weight, weight of those with the outcome, rows with a positive weight, all rows.
    measures = {f"{name}{side}": F.sum(F.when(F.col(f"in{side}"), value).otherwise(0)) for side in (1, 2) for name, value in {
        "w": F.col("_sw"), "wy": F.col("_sw") * F.col("_y"), "used": F.col("_used"), "n": F.col("_n")}.items()}
    level, names = [*LEVEL, "kind"], list(measures)
    sums = stored(canonical.sparkSession, rows.groupBy(*level, "stratum", "psu", "share").agg(
        *(value.alias(name) for name, value in measures.items()), F.sum("_n").alias("n")), "gap-units")
    spread = sums.filter("share IS NOT NULL").groupBy(*level, "stratum", "psu").agg(
        *(F.sum(name).alias(name) for name in [*names, "n"]))
    psus = sums.filter("share IS NULL").drop("share").unionByName(spread)
    strata = psus.groupBy(*level, "stratum").agg(*(F.sum(name).alias(f"s_{name}") for name in names),
                                                 F.sum("n").alias("s_n"), F.count("*").alias("h"))
    whole = strata.groupBy(*level).agg(*(F.sum(f"s_{name}").alias(f"t_{name}") for name in names), F.sum("s_n").alias("t_n"))
    published = (F.col("t_n") >= MIN_UNIVERSE) & (F.least("t_n1", "t_n2") >= MIN_CELL) & (F.least("t_used1", "t_used2") > 0)
    whole = whole.filter(published).withColumn("gap", F.expr("t_wy1 / t_w1 - t_wy2 / t_w2"))

    def without(name: str) -> str:
        return f"(t_{name} - s_{name} + (s_{name} - {name}) * h / (h - 1))"

    each = psus.join(strata.filter("h > 1").join(whole, level), [*level, "stratum"])
    rate = [F.expr(f"try_divide({without(f'wy{side}')}, {without(f'w{side}')})") for side in (1, 2)]
    known = (F.col("t_used1") > F.col("used1")) & (F.col("t_used2") > F.col("used2"))
    moved = F.when(known, rate[0] - rate[1] - F.col("gap")).otherwise(0.0)
    variance = each.groupBy(*level).agg(F.sum((F.col("h") - 1) / F.col("h") * moved * moved).alias("variance"))
    found = whole.join(variance, level, "left").withColumn("standard_error", F.sqrt(F.coalesce("variance", F.lit(0.0))))
    return found.select(*level, "gap", "standard_error", (F.abs("gap") > z * F.col("standard_error")).alias("significant"))
