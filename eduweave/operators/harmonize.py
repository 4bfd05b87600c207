"""One canonical person table for all surveys.

Each survey names its own source variables in the catalog. Rather than
building a plan per survey, person rows of a layout are joined to their
survey's settings (a broadcast of the small catalog), and every canonical
column is a ``CASE`` over the layout columns some survey names for that
concept. The plan therefore has one scan per layout whatever the number of
surveys, and column pruning still reaches the scan because only columns named
in the catalog appear in the expressions.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eduweave.functions.numeric import as_integer, as_number, as_text
from eduweave.operators.catalog import valid_catalog
from eduweave.operators.recode import (
    RECODE_COLUMNS,
    UNSUPPORTED_FAMILIES,
    RecodeSet,
    recode_attendance,
    recode_disability,
    recode_grade,
    recode_urban,
    survey_family,
)
from eduweave.operators.sizing import MAX_BROADCAST_ROWS
from eduweave.operators.wealth import household_quintiles, household_source
from eduweave.sources.tables import SurveyTables

# The canonical person schema.
CANONICAL_SCHEMA = [
    ("survey_id", "string"), ("person_key", "bigint"), ("_age", "smallint"),
    ("_sex", "tinyint"), ("_weight", "double"), ("_strata", "string"), ("_psu", "string"),
    ("_attending", "tinyint"), ("_highest_grade", "smallint"), ("_highest_level", "tinyint"),
    ("_literate", "tinyint"), ("_urban", "tinyint"), ("_wealth", "tinyint"),
    ("_ethnicity", "string"), ("_disability", "tinyint"),
]
CANONICAL_COLUMNS = [c for c, _ in CANONICAL_SCHEMA]

# Person key column of each layout.
LAYOUT_KEYS = {"coded": "person_uid", "text": "resp_id"}
# Variables a survey cannot do without.
REQUIRED_CONCEPTS = ["age_var", "sex_var", "weight_var", "school_attendance_var"]
# Catalog fields naming a source variable, for which the layouts are searched.
VARIABLE_FIELDS = [
    "weight_var", "strata_var", "psu_var", "age_var", "sex_var", "school_attendance_var",
    "highest_grade_var", "highest_level_var", "literacy_var", "urban_rural_var",
    "wealth_quintile_var", "ethnicity_var", "disability_var",
]
# Catalog fields holding the value codes of flags.
CODE_FIELDS = ["school_attendance_value_yes", "literacy_value_literate", "urban_value"]
# Columns that never hold a survey variable.
_NOT_VARIABLES = {"source_file"}


@dataclass(frozen=True)
class Settings:
    """Valid catalog rows prepared for the person join, and the names they use."""

    table: DataFrame                 # one row per valid survey
    names: dict[str, frozenset]      # catalog field -> lower-cased variable names used
    recode_sets: dict[str, RecodeSet] = dataclasses.field(default_factory=dict)  # the user's own, by family key


def survey_settings(raw_catalog: DataFrame, recode_sets: dict[str, RecodeSet] | None = None) -> Settings:
    """Valid surveys with family and layout, plus the variable names they reference.

    The catalog is a control file of one row per survey. Its valid rows are
    collected once, after a size check, and kept as a local relation: the
    planner then knows its exact size (so every join to it is a broadcast),
    and the variable names it references shape the canonical expressions.

    ``recode_sets`` are the user's own, by family key. The rows of a survey
    whose name contains a key (in any case; the first that fits) go through its
    set before they are harmonized, and the survey no longer fails for its family.
    """
    recode_sets = {key.lower(): recode for key, recode in (recode_sets or {}).items()}
    name, family = F.lower("survey_name"), survey_family(F.col("survey_name"))
    own = F.coalesce(F.lit(None).cast("string"), *(F.when(name.contains(key), F.lit(key)) for key in recode_sets))
    valid = valid_catalog(raw_catalog).withColumn("recode_set", own).withColumn(
        "family", F.when(F.col("recode_set").isNull() | ~family.isin(UNSUPPORTED_FAMILIES), family))
    rows = valid.limit(MAX_BROADCAST_ROWS + 1).collect()
    if len(rows) > MAX_BROADCAST_ROWS:
        raise ValueError("catalog too large to plan from: more than %d surveys" % MAX_BROADCAST_ROWS)
    table = valid.sparkSession.createDataFrame(rows, schema=valid.schema)
    names = {f: frozenset(r[f].lower() for r in rows if r[f] is not None) for f in VARIABLE_FIELDS}
    return Settings(table, names, recode_sets)


def _recoded(tables: SurveyTables, settings: Settings) -> list[tuple[SurveyTables, Settings]]:
    """The surveys without a recode set of the user's, then those of each set with their rows recoded."""
    if not settings.recode_sets:
        return [(tables, settings)]

    def surveys(cond: Column) -> Settings:
        return replace(settings, table=settings.table.filter(cond), recode_sets={})

    parts = [(tables, surveys(F.col("recode_set").isNull()))]
    for key, recode in settings.recode_sets.items():
        own = surveys(F.col("recode_set") == key)
        # One row per survey: bounded by the catalog.
        sources = F.broadcast(own.table.select("source_file").distinct())
        rows = {name: recode(getattr(tables, name).join(sources, "source_file", "left_semi"))
                for name in ("persons", "roster")}
        parts.append((tables.with_(**rows), own))
    return parts


def _available(frame_columns: list[str], layout: str) -> dict[str, Column]:
    """Layout columns that may hold a variable, each with the catalog-side condition it exists under."""
    out = {c.lower(): F.lit(True) for c in frame_columns if c not in _NOT_VARIABLES}
    if layout == "coded":
        for c in RECODE_COLUMNS:
            out[c] = F.col("family") == "ghs"
    return out


def _branches(settings: Settings, frame_columns: list[str], layout: str, field: str) -> list[str]:
    """Layout columns some survey names in ``field``, in a fixed order."""
    available = _available(frame_columns, layout)
    return [n for n in sorted(settings.names[field]) if n in available]


def _survey_side(settings: Settings, frame_columns: list[str], layout: str) -> DataFrame:
    """Per survey of ``layout``: its join key, codes and, per concept, the index of its column.

    The choice of column is made here, once per survey, so person rows only
    compare small integers. ``_ready`` tells whether every required variable
    exists, ``_supported`` whether the survey's family has a recode set.
    """
    cfg = settings.table.filter(F.col("layout") == layout)
    available = _available(frame_columns, layout)
    index = {}
    for field in VARIABLE_FIELDS:
        expr = None
        for i, name in enumerate(_branches(settings, frame_columns, layout, field), 1):
            cond = (F.lower(F.col(field)) == F.lit(name)) & available[name]
            expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
        index[field] = (expr if expr is not None else F.lit(None)).cast("int")
    absent = F.filter(F.array(*(F.when(index[field].isNull(), F.lower(F.trim(field))) for field in REQUIRED_CONCEPTS)),
                      lambda name: name.isNotNull())
    ready = F.lit(True)
    for field in REQUIRED_CONCEPTS:
        ready = ready & index[field].isNotNull()
    supported = ~F.coalesce(F.col("family").isin(UNSUPPORTED_FAMILIES), F.lit(False))
    return cfg.select(
        F.col("source_file").alias("_cfg_source"), F.col("survey_id").alias("_cfg_survey"),
        F.col("line_no").alias("_cfg_line"),
        F.coalesce(F.col("family") == "ghs", F.lit(False)).alias("_cfg_ghs"),
        *[F.col(c).alias("_code_" + c) for c in CODE_FIELDS],
        *[index[f].alias("_ix_" + f) for f in VARIABLE_FIELDS],
        ready.alias("_ready"), supported.alias("_supported"), F.array_sort(F.array_distinct(absent)).alias("_missing"))


def _join_settings(frame: DataFrame, settings: Settings, layout: str,
                   require: bool = True, drop_unsupported: bool = True) -> DataFrame:
    """Person rows of ``layout`` joined to their survey's settings.

    Surveys of an unsupported family are dropped, and with ``require`` also
    surveys lacking a required variable. Both checks run on the catalog side,
    before the join.
    """
    side = _survey_side(settings, frame.columns, layout)
    if drop_unsupported:
        side = side.filter(F.col("_supported"))
    if require:
        side = side.filter(F.col("_ready"))
    side = side.drop("_ready", "_supported", "_missing")
    # One row per valid survey: bounded by the catalog size checked in survey_settings.
    joined = frame.join(F.broadcast(side), frame["source_file"] == side["_cfg_source"])
    return joined.drop("_cfg_source")


def _recodes(frame: DataFrame, settings: Settings, households: DataFrame | None) -> DataFrame:
    """Add the ghs family's recode columns (null for other surveys)."""
    is_ghs = F.col("_cfg_ghs")
    sources = {"attend_recode": ("edu_attend", recode_attendance),
               "grade_recode": ("education", recode_grade),
               "urban_recode": ("geotype", recode_urban),
               "disability_recode": ("disab", recode_disability)}
    lower = {c.lower(): c for c in frame.columns}
    types = {f.name.lower(): f.dataType for f in frame.schema.fields}
    recoded = [F.when(is_ghs, fn(F.col(lower[src]), types[src]) if src in lower else F.lit(None))
               .cast("int").alias(out) for out, (src, fn) in sources.items()]
    frame = frame.select("*", *recoded)
    if households is not None and "uqnr" in lower:
        hq = household_quintiles(households).select(
            F.col("source_file").alias("_hh_source"), F.col("uqnr").alias("_hh_uqnr"),
            F.col("wealth_q").alias("_hh_wealth_q"))
        frame = frame.withColumn("_hh_key", F.when(is_ghs, household_source(F.col("source_file"))))
        on = (frame["_hh_key"] == hq["_hh_source"]) & (frame[lower["uqnr"]] == hq["_hh_uqnr"])
        frame = (frame.join(hq, on, "left")
                 .withColumn("wealth_q", F.col("_hh_wealth_q").cast("int"))
                 .drop("_hh_key", "_hh_source", "_hh_uqnr", "_hh_wealth_q"))
    else:
        frame = frame.withColumn("wealth_q", F.lit(None).cast("int"))
    return frame


def prepared_rows(tables: SurveyTables, settings: Settings, layout: str,
                  require: bool = True, drop_unsupported: bool = True) -> tuple[DataFrame, dict]:
    """Person rows of one layout, joined to their settings, recodes added.

    Rows of surveys in an unsupported family are dropped, and with ``require``
    rows of surveys lacking a required variable. Returns the frame and, per
    catalog field, the ordered (column name, type) branches its index selects.
    """
    frame = tables.persons if layout == "coded" else tables.roster
    dtypes = {f.name.lower(): f.dataType for f in frame.schema.fields}
    for c in RECODE_COLUMNS:
        dtypes.setdefault(c, T.IntegerType())
    branches = {f: [(n, dtypes[n]) for n in _branches(settings, frame.columns, layout, f)]
                for f in VARIABLE_FIELDS}
    rows = _join_settings(frame, settings, layout, require, drop_unsupported)
    if layout == "coded":
        rows = _recodes(rows, settings, tables.households)
    return rows, branches


def _resolve(field: str, branches: dict, convert) -> Column:
    """The value of the variable a survey names in ``field``, converted; null if absent."""
    ix = F.col("_ix_" + field)
    expr = None
    for i, (name, dtype) in enumerate(branches[field], 1):
        value = convert(F.col(name), dtype)
        expr = F.when(ix == i, value) if expr is None else expr.when(ix == i, value)
    return expr if expr is not None else F.lit(None)


def _flag(number: Column, code: Column) -> Column:
    """1 when the value equals the code, 0 for any other value, null for a missing value."""
    return F.when(number.isNotNull(), F.coalesce(number == code, F.lit(False)).cast("tinyint"))


def _canonical_layout(tables: SurveyTables, settings: Settings, layout: str,
                      drop_unsupported: bool = True) -> DataFrame:
    rows, branches = prepared_rows(tables, settings, layout, True, drop_unsupported)

    def num(field):
        return _resolve(field, branches, as_number)

    def text(field):
        return _resolve(field, branches, as_text)

    # Step 1: resolve each survey's variable once per concept. Step 2 derives
    # the canonical values from those columns; the resolved values are used
    # several times there, so the optimizer keeps the two projections apart
    # and each stays small enough for whole-stage code generation.
    numbers = ["age_var", "sex_var", "weight_var", "school_attendance_var", "highest_grade_var",
               "highest_level_var", "literacy_var", "urban_rural_var", "wealth_quintile_var",
               "disability_var"]
    texts = ["strata_var", "psu_var", "ethnicity_var"]
    resolved = rows.select(
        F.col("_cfg_survey").alias("survey_id"),
        F.col(LAYOUT_KEYS[layout]).cast("bigint").alias("person_key"),
        *[F.col("_code_" + c) for c in CODE_FIELDS],
        *[num(f).alias("_n_" + f) for f in numbers],
        *[text(f).alias("_t_" + f) for f in texts])

    def n(field):
        return F.col("_n_" + field)

    wealth = n("wealth_quintile_var")
    values = {
        "survey_id": F.col("survey_id"),
        "person_key": F.col("person_key"),
        "_age": as_integer(n("age_var"), "smallint"),
        "_sex": as_integer(n("sex_var"), "tinyint"),
        "_weight": n("weight_var").cast("double"),
        "_strata": F.col("_t_strata_var"),
        "_psu": F.col("_t_psu_var"),
        "_attending": _flag(n("school_attendance_var"), F.col("_code_school_attendance_value_yes")),
        "_highest_grade": as_integer(n("highest_grade_var"), "smallint"),
        "_highest_level": as_integer(n("highest_level_var"), "tinyint"),
        "_literate": _flag(n("literacy_var"), F.col("_code_literacy_value_literate")),
        "_urban": _flag(n("urban_rural_var"), F.col("_code_urban_value")),
        "_wealth": F.when(wealth.between(1, 5) & (wealth == F.floor(wealth)), wealth.cast("tinyint")),
        "_ethnicity": F.col("_t_ethnicity_var"),
        "_disability": _flag(n("disability_var"), F.lit(1)),
    }
    return resolved.select(*[values[c].cast(t).alias(c) for c, t in CANONICAL_SCHEMA])


def sex_coding(canonical: DataFrame) -> DataFrame:
    """Per survey, whether every non-null sex code is 0 or 1 (vacuously true)."""
    s = F.col("_sex")
    return (canonical.groupBy("survey_id")
            .agg(F.coalesce(F.bool_and(F.when(s.isNotNull(), s.isin(0, 1))), F.lit(True))
                 .alias("_zero_one")))


def harmonize_sex(canonical_raw_sex: DataFrame) -> DataFrame:
    """Remap sex 0/1 to 1/2 in surveys coding it 0/1 throughout; other codes stay."""
    coding = sex_coding(canonical_raw_sex)
    # One row per survey: bounded by the catalog, so the broadcast is safe.
    joined = canonical_raw_sex.join(F.broadcast(coding), "survey_id", "left")
    s = F.col("_sex")
    remapped = F.when(F.col("_zero_one"), F.when(s == 0, 1).when(s == 1, 2)).otherwise(s)
    return joined.withColumn("_sex", remapped.cast("tinyint")).select(*CANONICAL_COLUMNS)


def harmonize(tables: SurveyTables, settings: Settings | None = None) -> DataFrame:
    """The canonical person table of every survey that loads and has its required variables.

    One row per person row (repeats kept). Surveys of an unsupported family,
    with a format that has no reader, or lacking age, sex, weight or
    attendance are left out; absent optional variables give null columns.
    """
    return harmonize_sex(canonical_rows(tables, settings))


def canonical_rows(tables: SurveyTables, settings: Settings | None = None,
                   drop_unsupported: bool = True) -> DataFrame:
    """Canonical columns of both layouts with sex as coded in the source (before remapping).

    With ``drop_unsupported`` false, surveys of a family without a recode set
    are kept, for checks that do not depend on recodes.
    """
    settings = settings or survey_settings(tables.catalog)
    return reduce(DataFrame.unionByName, [
        _canonical_layout(*part, layout, drop_unsupported)
        for part in _recoded(tables, settings) for layout in LAYOUT_KEYS])


def survey_readiness(tables: SurveyTables, settings: Settings | None = None) -> DataFrame:
    """Per valid survey: whether its source has rows and its required variables exist.

    Columns: survey_id, line_no, status ('ok', 'bad_format', 'missing_source',
    'unsupported_family', 'missing_variable'), n_rows, n_cols and, for the last
    status only, ``missing``: the required variables that the source lacks, in order.
    """
    settings = settings or survey_settings(tables.catalog)
    return reduce(DataFrame.unionByName, [_readiness(*part) for part in _recoded(tables, settings)])


def _readiness(tables: SurveyTables, settings: Settings) -> DataFrame:
    parts = []
    for layout, frame in (("coded", tables.persons), ("text", tables.roster)):
        n_cols = len([c for c in frame.columns if c not in _NOT_VARIABLES])
        counts = frame.groupBy("source_file").agg(F.count("*").alias("n_rows"))
        side = _survey_side(settings, frame.columns, layout)
        # Counts hold one row per source file.
        joined = side.join(counts, side["_cfg_source"] == counts["source_file"], "left")
        status = (F.when(F.col("n_rows").isNull(), "missing_source")
                  .when(~F.col("_supported"), "unsupported_family")
                  .when(~F.col("_ready"), "missing_variable").otherwise("ok"))
        parts.append(joined.select(F.col("_cfg_line").alias("line_no"),
                                   F.col("_cfg_survey").alias("survey_id"), status.alias("status"),
                                   F.col("n_rows"), F.lit(n_cols).alias("n_cols"),
                                   F.when(status == "missing_variable", F.col("_missing")).alias("missing")))
    no_reader = (settings.table.filter(F.col("layout").isNull())
                 .select("line_no", "survey_id", F.lit("bad_format").alias("status"),
                         F.lit(None).cast("long").alias("n_rows"), F.lit(None).cast("int").alias("n_cols"),
                         F.lit(None).cast("array<string>").alias("missing")))
    return parts[0].unionByName(parts[1]).unionByName(no_reader)
