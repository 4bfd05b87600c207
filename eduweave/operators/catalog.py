"""The survey catalog: parse, validate, select and expand the control file.

The control file has one row per survey. It is small, so it is parsed with
column expressions into a typed table and joined to microdata by broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eduweave.functions.labels import DEFINITION, INDICATORS, SDG_TARGET, lookup

# The 31 control-file fields, in file order.
CATALOG_FIELDS = [
    "country_iso3", "country_name", "survey_year", "survey_name", "survey_type",
    "file_path", "file_format", "weight_var", "strata_var", "psu_var", "age_var",
    "sex_var", "school_attendance_var", "school_attendance_value_yes",
    "highest_grade_var", "highest_level_var", "literacy_var", "literacy_value_literate",
    "urban_rural_var", "urban_value", "wealth_quintile_var", "ethnicity_var",
    "disability_var", "age_primary_min", "age_primary_max", "age_lower_secondary_min",
    "age_lower_secondary_max", "age_upper_secondary_min", "age_upper_secondary_max",
    "indicators", "notes",
]

REQUIRED_FIELDS = [
    "country_iso3", "country_name", "survey_year", "survey_name", "survey_type",
    "file_path", "file_format", "weight_var", "age_var", "sex_var", "school_attendance_var",
]

# Integer fields and the defaults a blank cell takes (None: stays null).
INTEGER_DEFAULTS = {
    "survey_year": None,
    "school_attendance_value_yes": 1,
    "literacy_value_literate": None,
    "urban_value": None,
    "age_primary_min": 6,
    "age_primary_max": 11,
    "age_lower_secondary_min": 12,
    "age_lower_secondary_max": 14,
    "age_upper_secondary_min": 15,
    "age_upper_secondary_max": 17,
}

# Source formats the catalog accepts, and the layout each one is read from.
FORMATS = ["dta", "sav", "csv", "parquet"]
FORMAT_LAYOUT = {"dta": "coded", "parquet": "coded", "csv": "text"}

# Concepts of the canonical person table and the catalog field naming each.
CONCEPT_FIELDS = [
    ("weight", "weight_var"), ("strata", "strata_var"), ("psu", "psu_var"),
    ("age", "age_var"), ("sex", "sex_var"), ("attendance", "school_attendance_var"),
    ("highest_grade", "highest_grade_var"), ("highest_level", "highest_level_var"),
    ("literacy", "literacy_var"), ("urban", "urban_rural_var"),
    ("wealth", "wealth_quintile_var"), ("ethnicity", "ethnicity_var"),
    ("disability", "disability_var"),
]
CONCEPT_CODES = {"attendance": "school_attendance_value_yes",
                 "literacy": "literacy_value_literate", "urban": "urban_value"}

_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def _clean(name: str) -> Column:
    """A cell trimmed of surrounding whitespace, blank as null."""
    text = F.regexp_replace(F.col(name).cast("string"), r"^\s+|\s+$", "")
    return F.when(text != "", text)


def _cells(raw: DataFrame) -> DataFrame:
    """Trimmed cells of the lines that are neither comments nor blank."""
    cells = raw.select(F.col("line_no").cast("long").alias("line_no"),
                       *[_clean(f).alias(f) for f in CATALOG_FIELDS])
    not_comment = ~F.coalesce(F.col("country_iso3").startswith("#"), F.lit(False))
    not_blank = reduce(lambda a, b: a | b, [F.col(f).isNotNull() for f in CATALOG_FIELDS])
    return cells.filter(not_comment & not_blank)


def _parse_int(name: str) -> Column:
    return F.when(F.col(name).rlike(_INTEGER_TEXT), F.col(name).try_cast("int"))


def normalized_format(col: Column) -> Column:
    """Format compared case-insensitively and without dots ('.DTA' is 'dta')."""
    return F.lower(F.regexp_replace(F.trim(col), r"\.", ""))


def _typed(f: str) -> Column:
    """The typed value of a trimmed cell."""
    if f in INTEGER_DEFAULTS:
        default = INTEGER_DEFAULTS[f]
        parsed = _parse_int(f)
        return (F.when(F.col(f).isNull(), F.lit(default).cast("int")).otherwise(parsed)
                if default is not None else parsed)
    if f == "country_iso3":
        return F.upper(F.col(f))
    if f == "indicators":
        parts = F.transform(F.split(F.coalesce(F.col(f), F.lit("")), ","),
                            lambda x: F.regexp_replace(x, r"^\s+|\s+$", ""))
        return F.array_distinct(F.filter(parts, lambda x: x != ""))
    if f == "notes":
        return F.coalesce(F.col(f), F.lit(""))
    return F.col(f)


def _parsed(raw: DataFrame) -> DataFrame:
    """Typed settings plus the trimmed cells they came from (``raw_<field>``), in one projection."""
    cells = _cells(raw)
    survey_id = F.concat(_typed("country_iso3"), F.lit("_"), _typed("survey_year").cast("string"),
                         F.lit("_"), F.col("survey_name"))
    return cells.select("line_no", survey_id.alias("survey_id"),
                        *[_typed(f).alias(f) for f in CATALOG_FIELDS],
                        *[F.col(f).alias("raw_" + f) for f in CATALOG_FIELDS])


def catalog_load(raw: DataFrame) -> DataFrame:
    """Typed survey settings, one row per catalog line that is not a comment or blank.

    Cells are trimmed and blank cells null; ISO3 is upper-cased; integer
    fields parse or become null, blank ones take their defaults; the
    indicator list is split, trimmed and de-duplicated in first-seen order;
    ``survey_id`` is ``ISO3_year_name``. Validity is left to
    :func:`catalog_validate`.
    """
    return _parsed(raw).select("line_no", "survey_id", *CATALOG_FIELDS)


def _with_violations(raw: DataFrame) -> DataFrame:
    """Parsed lines with ``_violations``: the (code, field) of every rule the line breaks."""
    parsed = _parsed(raw)
    dup = F.count("*").over(Window.partitionBy("survey_id"))
    parsed = parsed.withColumn("_n_same_id", F.when(F.col("survey_id").isNotNull(), dup))

    def rule(cond: Column, code: str, field: str) -> Column:
        return F.when(cond, F.struct(F.lit(code).alias("code"), F.lit(field).alias("field")))

    rules = [rule(F.col("raw_" + f).isNull(), "MISSING_FIELD", f) for f in REQUIRED_FIELDS]
    rules += [rule(F.col("raw_" + f).isNotNull() & _parse_int("raw_" + f).isNull(), "BAD_INTEGER", f)
              for f in INTEGER_DEFAULTS]
    rules += [
        rule(F.length("country_iso3") != 3, "BAD_ISO3", "country_iso3"),
        rule(F.col("file_format").isNotNull()
             & ~normalized_format(F.col("file_format")).isin(FORMATS), "BAD_FORMAT", "file_format"),
        rule(F.size(F.array_except("indicators", F.array(*[F.lit(i) for i in INDICATORS]))) > 0,
             "UNKNOWN_INDICATOR", "indicators"),
        rule(F.array_contains("indicators", "literacy") & F.col("literacy_var").isNull(),
             "LITERACY_CONFIG", "literacy_var"),
        rule(F.array_contains("indicators", "literacy") & F.col("literacy_value_literate").isNull(),
             "LITERACY_CONFIG", "literacy_value_literate"),
        rule(F.col("_n_same_id") > 1, "DUPLICATE_SURVEY", "survey_id"),
    ]
    return parsed.withColumn("_violations", F.filter(F.array(*rules), lambda v: v.isNotNull()))


def catalog_validate(raw: DataFrame) -> DataFrame:
    """Every rule every catalog line breaks, all lines at once.

    Codes: MISSING_FIELD, BAD_INTEGER, BAD_ISO3, BAD_FORMAT,
    UNKNOWN_INDICATOR, LITERACY_CONFIG and DUPLICATE_SURVEY; ``field`` names
    the offending field. A line with no row is valid.
    """
    found = _with_violations(raw).select("line_no", "survey_id", F.explode("_violations").alias("v"))
    return found.select("line_no", "survey_id", F.col("v.code").alias("code"), F.col("v.field").alias("field"))


def catalog_report(raw: DataFrame) -> DataFrame:
    """Typed settings of every line, with ``errors``: the codes of the rules it breaks, none if accepted."""
    return _with_violations(raw).select(
        "line_no", "survey_id", *CATALOG_FIELDS, F.array_sort(F.array_distinct("_violations.code")).alias("errors"))


def valid_catalog(raw: DataFrame) -> DataFrame:
    """Typed settings of the lines that break no rule, with format and layout derived.

    Adds ``format`` (normalized file format), ``layout`` ('coded' or 'text';
    null for a format with no reader) and ``source_file`` (the trimmed path).
    """
    fmt = normalized_format(F.col("file_format"))
    return (_with_violations(raw).filter(F.size("_violations") == 0)
            .select("line_no", "survey_id", *CATALOG_FIELDS, fmt.alias("format"),
                    lookup(FORMAT_LAYOUT, fmt).alias("layout"), F.col("file_path").alias("source_file")))


def catalog_filter(valid: DataFrame, countries: list[str] | None = None,
                   indicators: list[str] | None = None) -> DataFrame:
    """Valid surveys of the listed countries (any case) requesting any listed indicator.

    A null or empty list does not filter. Kept surveys keep all their own
    indicators.
    """
    out = valid
    if countries:
        out = out.filter(F.col("country_iso3").isin([c.strip().upper() for c in countries]))
    if indicators:
        wanted = F.array(*[F.lit(i) for i in indicators])
        out = out.filter(F.arrays_overlap("indicators", wanted))
    return out


def catalog_inventory(valid: DataFrame) -> DataFrame:
    """One row per valid survey with its main settings, as a dry run lists them."""
    return valid.select(
        "survey_id", "country_iso3", "country_name", "survey_year", "survey_name",
        "survey_type", F.col("format").alias("file_format"),
        F.array_join("indicators", ", ").alias("indicators"))


def indicator_specs(valid: DataFrame) -> DataFrame:
    """Age window and grade threshold per survey, requested indicator and level.

    School levels use the survey's bands P, L and U; completion looks at ages
    3 to 5 years past a band's upper end and needs the cumulative number of
    grades up to that level; literacy uses fixed youth and adult windows;
    repetition uses the primary band.
    """
    p0, p1 = F.col("age_primary_min"), F.col("age_primary_max")
    l0, l1 = F.col("age_lower_secondary_min"), F.col("age_lower_secondary_max")
    u0, u1 = F.col("age_upper_secondary_min"), F.col("age_upper_secondary_max")
    len_p, len_l, len_u = p1 - p0 + 1, l1 - l0 + 1, u1 - u0 + 1
    null_int = F.lit(None).cast("int")

    def spec(ind: str, level: str, lo: Column, hi: Column, grade: Column) -> Column:
        return F.struct(F.lit(ind).alias("indicator"), F.lit(level).alias("level"),
                        lo.cast("int").alias("age_min"), hi.cast("int").alias("age_max"),
                        grade.cast("int").alias("min_grade"))

    bands = [("primary", p0, p1), ("lower_secondary", l0, l1), ("upper_secondary", u0, u1)]
    specs = [spec(ind, lvl, lo, hi, null_int) for ind in ("oosr", "attendance") for lvl, lo, hi in bands]
    specs += [
        spec("completion", "primary", p1 + 3, p1 + 5, len_p),
        spec("completion", "lower_secondary", l1 + 3, l1 + 5, len_p + len_l),
        spec("completion", "upper_secondary", u1 + 3, u1 + 5, len_p + len_l + len_u),
        spec("literacy", "youth_15_24", F.lit(15), F.lit(24), null_int),
        spec("literacy", "adult_15plus", F.lit(15), F.lit(99), null_int),
        spec("repetition", "primary", p0, p1, null_int),
    ]
    expanded = valid.select("survey_id", "indicators", F.inline(F.array(*specs)))
    return (expanded.filter(F.array_contains("indicators", F.col("indicator")))
            .select("survey_id", "indicator", "level", "age_min", "age_max", "min_grade"))


def indicator_metadata(valid: DataFrame) -> DataFrame:
    """The SDG target and definition of every indicator that a valid survey requests."""
    rows = valid.select("survey_id", F.explode(F.array_distinct("indicators")).alias("indicator"))
    return rows.select("survey_id", "indicator", lookup(SDG_TARGET, F.col("indicator")).alias("sdg_target"),
                       lookup(DEFINITION, F.col("indicator")).alias("definition"))


def variable_map(valid: DataFrame) -> DataFrame:
    """Per survey and concept: the configured source variable, its code and whether it is set.

    Sex is always configured (it is required); codes exist for attendance,
    literacy and urban.
    """
    rows = []
    for concept, field in CONCEPT_FIELDS:
        code = F.col(CONCEPT_CODES[concept]) if concept in CONCEPT_CODES else F.lit(None)
        configured = F.lit(True) if concept == "sex" else F.col(field).isNotNull()
        rows.append(F.struct(F.lit(concept).alias("concept"), F.col(field).alias("variable"),
                             code.cast("int").alias("code"), configured.alias("configured")))
    return valid.select("survey_id", F.inline(F.array(*rows)))
