"""Survey-family recode sets, as column expressions.

A survey family is chosen by a case-insensitive substring of the survey name.
The ``ghs`` family recodes the coded layout's attendance, education, settlement
and disability answers and attaches a household wealth quintile; the ``mics``
family has no recode set, so its surveys fail; any other survey passes through.

Users add a recode set for a family by its key: a function that takes the rows
of the family's sources and returns them recoded (see ``survey_settings``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eduweave.functions.numeric import as_integer, as_number

# Recode families in matching order (the first key found in the name wins).
FAMILIES = ["ghs", "mics"]
# Families whose recode set is not implemented: their surveys fail.
UNSUPPORTED_FAMILIES = ["mics"]

RecodeSet = Callable[[DataFrame], DataFrame]

# Columns the ghs family adds to the coded layout.
RECODE_COLUMNS = ["attend_recode", "grade_recode", "urban_recode", "disability_recode", "wealth_q"]


def survey_family(survey_name: Column) -> Column:
    """The recode family of a survey name, or null for a pass-through survey."""
    name = F.lower(survey_name)
    expr = None
    for fam in FAMILIES:
        cond = name.contains(fam)
        expr = F.when(cond, F.lit(fam)) if expr is None else expr.when(cond, F.lit(fam))
    return expr


def recode_attendance(edu_attend: Column, dtype: T.DataType | None = None) -> Column:
    """1 yes -> 1; 2 no and 3 other -> 0; anything else (8, 9, null) -> null."""
    x = as_number(edu_attend, dtype)
    return F.when(x == 1, F.lit(1)).when(x.isin(2, 3), F.lit(0)).cast("int")


def recode_grade(education: Column, dtype: T.DataType | None = None) -> Column:
    """Completed grade: 0-12 unchanged, 13-29 (post-school) -> 12, anything else -> null."""
    x = as_integer(as_number(education, dtype), "int")
    return F.when(x.between(0, 12), x).when(x.between(13, 29), F.lit(12)).cast("int")


def recode_urban(geotype: Column, dtype: T.DataType | None = None) -> Column:
    """Settlement type 1 (urban) -> 1, any other non-null value -> 0."""
    x = as_number(geotype, dtype)
    return F.when(x.isNotNull(), (x == 1).cast("int"))


def recode_disability(disab: Column, dtype: T.DataType | None = None) -> Column:
    """The disability answer as a number; null stays null."""
    return as_integer(as_number(disab, dtype), "int")


def codes_to_null(codes: dict[str, list[float]]) -> RecodeSet:
    """A recode set that turns the listed codes of each variable into nulls.

    Cells are compared as numbers, so ' 8' and '8.0' are 8. Names match in any
    case; a variable that a source lacks is skipped.
    """
    codes = {name.lower(): listed for name, listed in codes.items()}

    def recoded(rows: DataFrame) -> DataFrame:
        return rows.withColumns({
            f.name: F.when(~F.coalesce(as_number(F.col(f.name), f.dataType).isin(codes[f.name.lower()]), F.lit(False)),
                           F.col(f.name))
            for f in rows.schema if f.name.lower() in codes})

    return recoded
