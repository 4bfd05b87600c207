"""Survey weights adjusted to known shares of the population.

The weights of each survey are multiplied by one factor for each category that a
person is in, such that the weighted shares of all categories are as known.
The factors only depend on sums over the combinations of categories, a dozen for each survey. These
sums are fitted in turn until all shares hold. Persons are read once for the sums
and once more to get their new weights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eduweave.operators.catalog import indicator_specs
from eduweave.operators.indicators import CELL_COLUMNS, cell_estimates, person_profiles, suppress_small_cells
from eduweave.session import stored

#: Known shares of the population by dimension and category.
POPULATION_SHARES = {
    "sex": {"male": 0.49, "female": 0.51},
    "age": {"0-14": 0.35, "15-64": 0.58, "65+": 0.07},
    "location": {"urban": 0.45, "rural": 0.55},
}
TOLERANCE = 1e-10
MAX_ROUNDS = 10_000
REPORT_SCHEMA = "survey_id string, calibrated boolean, unused array<string>"


def categories() -> dict[str, Column]:
    """Each dimension's category of a canonical person row; null if unknown."""
    sex, age, urban = F.col("_sex"), F.col("_age"), F.col("_urban")
    return {"sex": F.when(sex == 1, "male").when(sex == 2, "female"),
            "age": F.when(age.between(0, 14), "0-14").when(age.between(15, 64), "15-64").when(age >= 65, "65+"),
            "location": F.when(urban == 1, "urban").when(urban == 0, "rural")}


def fitted_factors(weights: np.ndarray, codes: list[np.ndarray], shares: list[np.ndarray]) -> np.ndarray | None:
    """For each combination, the factor that gives all categories their shares; None if there is none.

    ``codes`` holds each combination's category in every dimension. Where only zeros would give the shares, the fit keeps creeping
    towards them and never gets close enough.
    """
    new, total = weights.astype(float), weights.sum()
    for _ in range(MAX_ROUNDS):
        off = 0.0
        for code, share in zip(codes, shares, strict=True):
            sums = np.bincount(code, new, len(share)) / total
            if not sums.all():
                return None
            off = max(off, np.abs(sums - share).max())
            new = new * (share / sums)[code]
        if off < TOLERANCE:
            return new / weights
    return None


def _survey_factors(shares: dict[str, dict[str, float]], report: bool):
    """Fits the sums of one survey; returns the factors of its combinations, or a row of the report."""
    def fitted(sums: pd.DataFrame) -> pd.DataFrame:
        survey = sums["survey_id"].iloc[0]
        used = [name for name, known in shares.items() if set(known) <= set(sums[name].dropna())]
        part = sums.dropna(subset=used)
        codes = [part[name].map({category: i for i, category in enumerate(shares[name])}).to_numpy(int) for name in used]
        factors = fitted_factors(part["weight"].to_numpy(), codes, [np.array([*shares[name].values()]) for name in used]) \
            if len(part) else None
        if report:
            unused = [name for name in shares if name not in used]
            return pd.DataFrame({"survey_id": [survey], "calibrated": [factors is not None], "unused": [unused]})
        if factors is None:
            return sums.iloc[:0].drop(columns="weight").assign(factor=0.0)
        return sums.drop(columns="weight").assign(factor=pd.Series(factors, part.index)).fillna({"factor": 1.0})

    return fitted


def calibration_factors(canonical: DataFrame, shares: dict[str, dict[str, float]] = POPULATION_SHARES) -> tuple[DataFrame, DataFrame]:
    """(factors, report) for the surveys of ``canonical``.

    ``factors`` has a row for each survey and combination of categories, with the ``factor`` for its persons' weights.
    A dimension isn't used in a survey where some category has nobody, and persons who are
    unknown in a used dimension keep their weights. ``report`` tells for each survey whether it is ``calibrated``, and its ``unused``
    dimensions. Surveys for which no factors exist have none.
    """
    kinds = categories()
    sums = canonical.filter(F.col("_weight") > 0).groupBy("survey_id", *(kinds[name].alias(name) for name in shares)).agg(
        F.sum("_weight").alias("weight"))
    sums = stored(canonical.sparkSession, sums, "category-sums")
    columns = "survey_id string, " + ", ".join(f"{name} string" for name in shares)
    by_survey = sums.groupBy("survey_id")
    factors = by_survey.applyInPandas(_survey_factors(shares, False), f"{columns}, factor double")
    return (stored(canonical.sparkSession, factors, "factors"),
            stored(canonical.sparkSession, by_survey.applyInPandas(_survey_factors(shares, True), REPORT_SCHEMA), "report"))


def with_factor(rows: DataFrame, factors: DataFrame) -> DataFrame:
    """Rows of calibrated surveys with their ``factor``. Needs the columns of :func:`categories`."""
    kinds = {name: column for name, column in categories().items() if name in factors.columns}
    keyed = rows.withColumns({f"_kind_{name}": F.coalesce(column, F.lit("")) for name, column in kinds.items()})
    side = factors.select("survey_id", *(F.coalesce(name, F.lit("")).alias(f"_kind_{name}") for name in kinds), "factor")
    # A few dozen rows for each survey of the catalog, whose size was checked.
    calibrated = F.broadcast(factors.select("survey_id").distinct())
    keyed = keyed.join(calibrated, "survey_id", "left_semi")
    keys = ["survey_id", *(f"_kind_{name}" for name in kinds)]
    return keyed.join(F.broadcast(side), keys, "left").drop(*keys[1:]).fillna({"factor": 1.0})


def calibrated_weights(canonical: DataFrame, factors: DataFrame) -> DataFrame:
    """Every person row of the calibrated surveys with its old and its ``new_weight``."""
    rows = with_factor(canonical, factors)
    new = F.when(F.col("_weight") > 0, F.col("_weight") * F.col("factor")).otherwise(F.col("_weight"))
    return rows.select("survey_id", "person_key", F.col("_weight").alias("weight"), new.alias("new_weight"))


def calibrated_estimates(canonical: DataFrame, valid: DataFrame, factors: DataFrame) -> DataFrame:
    """Every published cell of the calibrated surveys, with the estimate by the old and by the new weights.

    Both are unrounded: ``original`` and ``estimate``.
    """
    specs = indicator_specs(valid)
    profiles = with_factor(stored(canonical.sparkSession, person_profiles(canonical), "profiles"), factors)
    old = suppress_small_cells(cell_estimates(profiles, specs)).withColumnRenamed("estimate", "original")
    new = cell_estimates(profiles.withColumn("_sw", F.col("_sw") * F.col("factor")), specs)
    key = [name for name in CELL_COLUMNS if name not in ("estimate", "n_unweighted")]
    return old.join(new.select(*key, "estimate"), key).select(*key, "original", "estimate", "n_unweighted")
