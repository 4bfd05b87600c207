"""Tables for release in which no small group's size can be worked out.

Leaving out cells with few people isn't enough: whoever knows the total and all
other parts gets them by subtraction. So further cells are withheld, as few as
will do. What readers can derive is what adds up from released cells, which is
a question about sums of the finest cells, not about their values.

Cells are aggregated by Spark from profiles. A table of one survey, indicator and level then
has a few hundred cells at most, since there are only so many values of sex,
location and wealth, and is settled in one task.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eduweave.functions.numeric import round_half_even
from eduweave.operators.catalog import indicator_specs
from eduweave.operators.indicators import (
    MIN_CELL,
    MIN_UNIVERSE,
    group_label,
    person_profiles,
    profile_estimates,
    spec_outcomes,
)

ALL, UNKNOWN = "all", "unknown"
DIMENSIONS = {"sex": ("sex", "_sex"), "location": ("urban", "_urban"), "wealth": ("wealth", "_wealth")}
TABLE = ["survey_id", "indicator", "level"]
SAFE_SCHEMA = ("survey_id string, indicator string, level string, sex string, location string, wealth string, "
               "status string, estimate double, n_unweighted long")
#: Sums are compared modulo this prime, so that they stay exact.
PRIME = (1 << 31) - 1


def crossed_cells(canonical: DataFrame, valid: DataFrame) -> DataFrame:
    """Every requested indicator for all occurring combinations of sex, location and wealth, each a value or 'all'.

    A missing value is 'unknown'. Levels with under 10 rows or without a total estimate are left out.
    """
    labels = {name: F.coalesce(group_label(group, F.col(column)), F.lit(UNKNOWN))
              for name, (group, column) in DIMENSIONS.items()}
    profiles = person_profiles(canonical, {name: column for name, (_, column) in DIMENSIONS.items()})
    cells = [F.struct(*((label if kept else F.lit(ALL)).alias(name)
                        for kept, (name, label) in zip(crossed, labels.items(), strict=True)))
             for crossed in product([True, False], repeat=len(labels))]
    fanned = spec_outcomes(profiles, indicator_specs(valid)).select(*TABLE, "_n", "_sw", "_y", F.inline(F.array(*cells)))
    whole = F.concat(*labels) == ALL * len(labels)
    total = F.max(F.when(whole & F.col("estimate").isNotNull(), F.col("n_unweighted"))).over(Window.partitionBy(*TABLE))
    cells = profile_estimates(fanned, [*TABLE, *labels]).withColumn("_total", total)
    return cells.filter(F.col("_total") >= MIN_UNIVERSE).drop("_total")


def withheld_cells(parts: np.ndarray, small: np.ndarray, order: list[int]) -> np.ndarray:
    """Which cells must be withheld, beside the small ones, so that no small one can be derived.

    ``parts`` says for each cell which of the finest cells it is the sum of.
    Cells are released in the given ``order`` unless a small one would follow from
    those released so far, so none is withheld needlessly.
    """
    # What is left of each cell's sum once all that follows from released cells is taken off.
    left, withheld = parts.astype(np.int64), np.zeros(len(parts), bool)
    for cell in order:
        own = left[cell]
        pivots = np.flatnonzero(own)
        if small[cell] or not len(pivots):
            continue
        own = own * pow(int(own[pivots[0]]), -1, PRIME) % PRIME
        after = (left - left[:, pivots[:1]] * own) % PRIME
        if after[small].any(axis=1).all():
            left = after
        else:
            withheld[cell] = True
    return withheld


def _settled(table: pd.DataFrame) -> pd.DataFrame:
    """One table with the ``status`` of its cells."""
    names = list(DIMENSIONS)
    table = table.sort_values(names).reset_index(drop=True)
    values = table[names].to_numpy()
    finest = values[(values != ALL).all(axis=1)]
    parts = ((values[:, None] == finest) | (values[:, None] == ALL)).all(axis=2)
    small = ((table["n_unweighted"] < MIN_CELL) | table["estimate"].isna()).to_numpy()
    # The total first, then coarse cells before fine ones and large ones before small ones.
    depth = (values != ALL).sum(axis=1)
    order = sorted(range(len(table)), key=lambda i: (depth[i], -table["n_unweighted"][i], i))
    withheld = withheld_cells(parts, small, order)
    table["status"] = np.where(small, "small", np.where(withheld, "withheld", "released"))
    return table[[field.split()[0] for field in SAFE_SCHEMA.split(", ")]]


def disclosure_safe_release(canonical: DataFrame, valid: DataFrame) -> DataFrame:
    """The cells of :func:`crossed_cells` with a ``status``: 'released', 'withheld' or 'small'.

    Small cells have under 5 rows or no estimate. No small cell's number of rows follows from released ones by
    adding and subtracting, even for readers who know which combinations occur, and each withheld cell is needed for that. The
    total is always released. Only cells with status 'released' may be published.
    """
    cells = crossed_cells(canonical, valid).withColumn("estimate", round_half_even(F.col("estimate"), 4))
    return cells.groupBy(*TABLE).applyInPandas(_settled, SAFE_SCHEMA)
