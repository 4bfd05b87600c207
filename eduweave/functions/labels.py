"""Vocabularies of the published tables and map lookups over them.

The values below are the publication vocabulary: column stems, codes and
labels that downstream readers of the WIDE and SCOPE exports expect verbatim.
Keys of two parts are written ``"indicator|level"`` or ``"group|group_value"``.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Indicator-levels in report order: (indicator, level).
INDICATOR_LEVELS = [
    ("oosr", "primary"), ("oosr", "lower_secondary"), ("oosr", "upper_secondary"),
    ("attendance", "primary"), ("attendance", "lower_secondary"), ("attendance", "upper_secondary"),
    ("completion", "primary"), ("completion", "lower_secondary"), ("completion", "upper_secondary"),
    ("literacy", "youth_15_24"), ("literacy", "adult_15plus"),
    ("repetition", "primary"),
]

# Supported indicators, and levels in their report order.
INDICATORS = ["oosr", "attendance", "completion", "literacy", "repetition"]
LEVEL_ORDER = ["primary", "lower_secondary", "upper_secondary", "youth_15_24", "adult_15plus"]
SCHOOL_LEVELS = ["primary", "lower_secondary", "upper_secondary"]

# The Sustainable Development Goal target or indicator behind each indicator, and what it measures.
SDG_TARGET = {
    "oosr": "SDG 4.1.4", "attendance": "SDG 4.1", "completion": "SDG 4.1.2", "literacy": "SDG 4.6.1",
    "repetition": "SDG 4.1",
}
DEFINITION = {
    "oosr": "Of the children of an age for a school level, the share who don't go to school.",
    "attendance": "Of the children of an age for a school level, the share who go to school, at whatever level.",
    "completion": "Of the people three to five years older than the last grade's age, the share who have finished the level.",
    "literacy": "Of the young people (15 to 24) and of everyone from 15 on, the share who can read.",
    "repetition": "A proxy for repeating grades: of the pupils of primary age, the share whose highest grade is below "
                  "that expected at their age.",
}

# WIDE export: column stem per indicator-level.
WIDE_STEM = {
    "oosr|primary": "oos_prim",
    "oosr|lower_secondary": "oos_lowsec",
    "oosr|upper_secondary": "oos_upsec",
    "attendance|primary": "att_prim",
    "attendance|lower_secondary": "att_lowsec",
    "attendance|upper_secondary": "att_upsec",
    "completion|primary": "comp_prim",
    "completion|lower_secondary": "comp_lowsec",
    "completion|upper_secondary": "comp_upsec",
    "literacy|youth_15_24": "lit_youth",
    "literacy|adult_15plus": "lit_adult",
    "repetition|primary": "rep_prim",
}

# SCOPE export: indicator code per indicator-level.
SCOPE_CODE = {
    "oosr|primary": "OOSR.PRIM",
    "oosr|lower_secondary": "OOSR.LOWSEC",
    "oosr|upper_secondary": "OOSR.UPSEC",
    "attendance|primary": "ATT.PRIM",
    "attendance|lower_secondary": "ATT.LOWSEC",
    "attendance|upper_secondary": "ATT.UPSEC",
    "completion|primary": "COMP.PRIM",
    "completion|lower_secondary": "COMP.LOWSEC",
    "completion|upper_secondary": "COMP.UPSEC",
    "literacy|youth_15_24": "LIT.YOUTH",
    "literacy|adult_15plus": "LIT.ADULT",
    "repetition|primary": "REP.PRIM",
}

# SCOPE export: readable label per indicator-level.
INDICATOR_LABEL = {
    "oosr|primary": "Out-of-school rate, primary",
    "oosr|lower_secondary": "Out-of-school rate, lower secondary",
    "oosr|upper_secondary": "Out-of-school rate, upper secondary",
    "attendance|primary": "Attendance rate, primary",
    "attendance|lower_secondary": "Attendance rate, lower secondary",
    "attendance|upper_secondary": "Attendance rate, upper secondary",
    "completion|primary": "Completion rate, primary",
    "completion|lower_secondary": "Completion rate, lower secondary",
    "completion|upper_secondary": "Completion rate, upper secondary",
    "literacy|youth_15_24": "Literacy rate, youth (15-24)",
    "literacy|adult_15plus": "Literacy rate, adults (15+)",
    "repetition|primary": "Repetition rate (proxy), primary",
}

# Exports: subgroup type per group.
SUBGROUP_TYPE = {
    "total": "Total",
    "sex": "Sex",
    "urban": "Location",
    "wealth": "Wealth",
    "ethnicity": "Ethnicity",
}

# Exports: subgroup value label per group and value (others keep the raw value).
SUBGROUP_VALUE = {
    "total|total": "Total",
    "sex|male": "Male",
    "sex|female": "Female",
    "urban|urban": "Urban",
    "urban|rural": "Rural",
    "wealth|q1": "Quintile 1 (poorest)",
    "wealth|q2": "Quintile 2",
    "wealth|q3": "Quintile 3",
    "wealth|q4": "Quintile 4",
    "wealth|q5": "Quintile 5 (richest)",
}

# Report tables: full indicator names and level names.
INDICATOR_NAME = {
    "oosr": "Children not in school",
    "attendance": "Children in school",
    "completion": "People who finished the level",
    "literacy": "People who can read",
    "repetition": "Pupils in a lower grade than expected",
}
LEVEL_NAME = {
    "primary": "primary school",
    "lower_secondary": "lower secondary school",
    "upper_secondary": "upper secondary school",
    "youth_15_24": "ages 15 to 24",
    "adult_15plus": "ages 15 and over",
}


def pair_key(*cols: Column) -> Column:
    """The ``"a|b"`` key of a two-part vocabulary entry."""
    return F.concat_ws("|", *cols)


def lookup(mapping: dict, key: Column) -> Column:
    """Value of ``key`` in a literal map; null when the key is absent or null."""
    literal = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(literal, key)


def position(values: list, col: Column) -> Column:
    """1-based position of ``col`` in ``values``; null when absent."""
    return lookup({v: i + 1 for i, v in enumerate(values)}, col).cast("int")
