"""Ready-to-run jobs over a delivery folder.

Each job takes a Spark session and the folder holding the delivered tables
(``survey_catalog``, ``person_records``, ``household_records``,
``roster_responses``, ``variable_labels`` and ``estimate_history``, one
Parquet dataset each) and returns a DataFrame. Jobs that publish write to a
fresh folder under the session's checkpoint root. Parameters are module
constants so a scheduler can pass others through the library functions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eduweave import __version__
from eduweave.functions.numeric import as_integer, as_number
from eduweave.operators import audit, calibration, catalog, disclosure, imputation, mapping, precision, quality, reports
from eduweave.operators.change import change_decomposition
from eduweave.operators.harmonize import (
    CANONICAL_COLUMNS,
    Settings,
    canonical_rows,
    harmonize,
    harmonize_sex,
    prepared_rows,
    survey_readiness,
    survey_settings,
)
from eduweave.operators.indicators import (
    all_indicators,
    cell_estimates,
    completion_by_cohort,
    fixed_universe_specs,
    indicator,
    intersectional_estimates,
    person_profiles,
    suppress_small_cells,
    survey_weighted_mean,
)
from eduweave.operators.recode import (
    RECODE_COLUMNS,
    codes_to_null,
    recode_attendance,
    recode_disability,
    recode_grade,
    recode_urban,
)
from eduweave.operators.wealth import (
    approx_wealth_quintile,
    asset_score,
    household_join,
    household_match_rate,
    wealth_quintile,
)
from eduweave.plans import publish
from eduweave.plans.batch import run_batch
from eduweave.session import scratch_folder, stored
from eduweave.sources import readers
from eduweave.sources.tables import SurveyTables

# Job parameters.
FILTER_COUNTRIES = ["xal", "XCO", "xbe"]
FILTER_INDICATORS = ["literacy"]
CODEBOOK_PATTERN = "attend|fr.quente|school"
GENERATED_DATE = "2026-01-01"
TOOL_VERSION = __version__
LATE_LAG_DAYS = 30
MERGE_CUTOFF = "2022-01-01 00:00:00"
EXPORT_FORMAT = "both"
#: Codes for "not applicable" and "unknown" in the text layout's mics surveys.
MICS_MISSING_CODES = {"attend": [8], "literacy": [9], "grade": [99]}


def _tables(spark: SparkSession, folder: str) -> SurveyTables:
    return SurveyTables.from_folder(spark, folder)


def _estimates(spark: SparkSession, folder: str):
    t = _tables(spark, folder)
    s = survey_settings(t.catalog)
    return t, s, all_indicators(harmonize(t, s), s.table)


# Catalog -----------------------------------------------------------------

def catalog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Typed settings of every catalog line that is not a comment or blank."""
    return catalog.catalog_load(_tables(spark, folder).catalog).select(
        "line_no", "survey_id", "country_iso3", "country_name", "survey_year", "survey_name",
        "file_path", "file_format", "age_var", "literacy_var", "literacy_value_literate",
        "age_primary_min", "age_upper_secondary_max", "indicators", "notes")


def catalog_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule broken by every catalog line."""
    return catalog.catalog_validate(_tables(spark, folder).catalog)


def control_file_report(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a CSV control file with the rules it breaks; those without errors are accepted.

    ``row_no`` is the record's row in a spreadsheet, with the header as row 1.
    """
    return catalog.catalog_report(readers.read_control_file(spark, path)).select(
        (F.col("line_no") + 1).cast("int").alias("row_no"), "survey_id", "country_iso3", "country_name",
        "survey_year", "survey_name", "file_path", "indicators", "notes", "errors")


def catalog_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Valid surveys of the selected countries requesting any selected indicator."""
    valid = catalog.valid_catalog(_tables(spark, folder).catalog)
    return catalog.catalog_filter(valid, FILTER_COUNTRIES, FILTER_INDICATORS).select(
        "survey_id", "country_iso3", "indicators")


def catalog_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The valid surveys with their main settings."""
    return catalog.catalog_inventory(catalog.valid_catalog(_tables(spark, folder).catalog))


def indicator_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Age windows and grade thresholds per survey, indicator and level."""
    return catalog.indicator_specs(catalog.valid_catalog(_tables(spark, folder).catalog))


def variable_map(spark: SparkSession, folder: str) -> DataFrame:
    """Source variable per survey and concept."""
    return catalog.variable_map(catalog.valid_catalog(_tables(spark, folder).catalog))


def suggest_variable_map(spark: SparkSession, folder: str) -> DataFrame:
    """The settings that each text-layout survey would have been given as a new one, learned from other countries.

    Also writes the suggestions as draft control-file lines. Only concepts that the
    survey has are returned, so that the suggestions can be held against its real settings.
    """
    tables = _tables(spark, folder)
    surveys = stored(spark, catalog.valid_catalog(tables.catalog).where("layout = 'text'"), "surveys")
    variables = [name for name in tables.roster.columns if name not in ("resp_id", "source_file", "received_at")]
    mapped = stored(spark, catalog.variable_map(surveys).where(
        F.lower(F.btrim("variable")).isin([name.lower() for name in variables])), "variable-map")
    found = mapping.suggested_variables(spark, tables.roster, surveys, mapped, variables)
    found = stored(spark, found.join(mapped.select("survey_id", "concept"), ["survey_id", "concept"], "left_semi"),
                   "suggestions")
    mapping.draft_lines(found, surveys).write.csv(scratch_folder(spark, "draft-control-file"), header=True)
    return found


# Sources -----------------------------------------------------------------

def load_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Load outcome of every catalog line's source."""
    t = _tables(spark, folder)
    return readers.load_status(t.catalog, t.persons, t.roster)


def scan_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Selected columns of the coded-layout person file, every row as stored."""
    return readers.scan_parquet(spark, os.path.join(folder, "person_records.parquet"),
                                ["person_uid", "source_file", "age", "person_wgt"])


def survey_readiness_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each valid survey of the catalog or its draft can be processed, and if not, why."""
    t = _tables(spark, folder)
    draft = spark.read.parquet(os.path.join(folder, "catalog_draft.parquet"))
    both = t.with_(catalog=t.catalog.unionByName(draft))
    return survey_readiness(both).select("survey_id", "status", "missing")


def survey_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of every source file."""
    t = _tables(spark, folder)
    return readers.survey_profile(t.persons, t.households, t.roster)


def codebook(spark: SparkSession, folder: str) -> DataFrame:
    """Variable and value labels of every labelled file."""
    return readers.codebook(_tables(spark, folder).labels)


def codebook_search(spark: SparkSession, folder: str) -> DataFrame:
    """Variables about school attendance, by name or label."""
    return readers.codebook_search(_tables(spark, folder).labels, CODEBOOK_PATTERN)


def scan_history(spark: SparkSession, folder: str) -> DataFrame:
    """Earlier published estimates of every country."""
    return readers.scan_history(_tables(spark, folder).history)


# Recodes and households ---------------------------------------------------

def preprocess_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Recoded columns of every valid survey's person rows (null for pass-through surveys)."""
    t = _tables(spark, folder)
    s = survey_settings(t.catalog)
    coded, _ = prepared_rows(t, s, "coded", require=False)
    text, _ = prepared_rows(t, s, "text", require=False)
    out_cols = [F.col("_cfg_survey").alias("survey_id")]
    coded = coded.select(*out_cols, F.col("person_uid").cast("long").alias("person_key"),
                         *[F.col(c).cast("int") for c in RECODE_COLUMNS])
    text = text.select(*out_cols, F.col("resp_id").cast("long").alias("person_key"),
                       *[F.lit(None).cast("int").alias(c) for c in RECODE_COLUMNS])
    return coded.unionByName(text)


def recode_attendance_job(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance answer recoded to yes/no/missing."""
    p = _tables(spark, folder).persons
    return p.select("person_uid", "edu_attend", recode_attendance(F.col("edu_attend"), p.schema["edu_attend"].dataType).alias("attend_recode"))


def recode_grade_job(spark: SparkSession, folder: str) -> DataFrame:
    """Highest education mapped to the completed grade."""
    p = _tables(spark, folder).persons
    return p.select("person_uid", "education", recode_grade(F.col("education"), p.schema["education"].dataType).alias("grade_recode"))


def recode_urban_job(spark: SparkSession, folder: str) -> DataFrame:
    """Settlement type recoded to urban or not."""
    p = _tables(spark, folder).persons
    return p.select("person_uid", "geotype", recode_urban(F.col("geotype"), p.schema["geotype"].dataType).alias("urban_recode"))


def recode_disability_job(spark: SparkSession, folder: str) -> DataFrame:
    """Disability answer as a number."""
    p = _tables(spark, folder).persons
    return p.select("person_uid", "disab", recode_disability(F.col("disab"), p.schema["disab"].dataType).alias("disability_recode"))


def asset_score_job(spark: SparkSession, folder: str) -> DataFrame:
    """Assets owned per household row."""
    return asset_score(_tables(spark, folder).households).select("source_file", "uqnr", "asset_score")


def wealth_quintile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Asset-score quintiles of households within each source."""
    return wealth_quintile(_tables(spark, folder).households).select(
        "source_file", "uqnr", "asset_score", "wealth_q")


def approx_wealth_quintile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Asset-score quintiles from approximate quantiles."""
    return approx_wealth_quintile(_tables(spark, folder).households).select(
        "source_file", "uqnr", "asset_score", "wealth_q")


def household_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each person row with its household's wealth quintile."""
    t = _tables(spark, folder)
    return household_join(t.persons, t.households).select("person_uid", "source_file", "uqnr", "wealth_q")


def household_match_rate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of persons per source who received a household quintile."""
    t = _tables(spark, folder)
    return household_match_rate(household_join(t.persons, t.households))


# Harmonization ------------------------------------------------------------

def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Raw text cells of the text layout as numbers."""
    r = _tables(spark, folder).roster

    def num(c):
        return as_number(F.col(c), r.schema[c].dataType)

    return r.select(F.col("resp_id").cast("long").alias("resp_id"),
                    as_integer(num("age"), "smallint").alias("age"),
                    num("wgt").alias("weight"),
                    as_integer(num("grade"), "smallint").alias("grade"),
                    as_integer(num("edlevel"), "tinyint").alias("edlevel"))


def harmonize_sex_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sex harmonized to 1 male, 2 female per survey."""
    t = _tables(spark, folder)
    rows = canonical_rows(t, survey_settings(t.catalog), drop_unsupported=False)
    return harmonize_sex(rows).select("survey_id", "person_key", "_sex")


def weight_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and non-positive weights per survey."""
    t = _tables(spark, folder)
    return audit.weight_audit(canonical_rows(t, survey_settings(t.catalog), drop_unsupported=False))


def harmonize_flags_job(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance, literacy, urban and disability flags."""
    t = _tables(spark, folder)
    return harmonize(t).select("survey_id", "person_key", "_attending", "_literate", "_urban", "_disability")


def harmonize_wealth_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wealth quintile variable kept to 1-5."""
    return harmonize(_tables(spark, folder)).select("survey_id", "person_key", "_wealth")


def harmonize_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    """Strata, PSU and ethnicity codes as text."""
    t = _tables(spark, folder)
    rows = canonical_rows(t, survey_settings(t.catalog), drop_unsupported=False)
    return rows.select("survey_id", "person_key", "_strata", "_psu", "_ethnicity")


def harmonize_job(spark: SparkSession, folder: str) -> DataFrame:
    """The canonical person table of all surveys."""
    return harmonize(_tables(spark, folder)).select(*CANONICAL_COLUMNS)


# Indicators ---------------------------------------------------------------

def weighted_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted attendance share per survey."""
    return survey_weighted_mean(harmonize(_tables(spark, folder)), "_attending")


def _primary_attendance_cells(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    s = survey_settings(t.catalog)
    specs = fixed_universe_specs(s.table, "attendance", "primary", 6, 11)
    return cell_estimates(person_profiles(harmonize(t, s)), specs)


def disaggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance at ages 6-11 in total and by subgroup, unsuppressed."""
    return _primary_attendance_cells(spark, folder).select(
        "survey_id", "group", "group_value", "estimate", "n_unweighted")


def suppress_small_cells_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cells of ``disaggregate`` after small-cell suppression."""
    return suppress_small_cells(_primary_attendance_cells(spark, folder)).select(
        "survey_id", "group", "group_value", "estimate", "n_unweighted")


def _indicator(spark: SparkSession, folder: str, name: str) -> DataFrame:
    t = _tables(spark, folder)
    s = survey_settings(t.catalog)
    return indicator(harmonize(t, s), s.table, name)


def oosr(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-school rates."""
    return _indicator(spark, folder, "oosr")


def attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance rates."""
    return _indicator(spark, folder, "attendance")


def completion(spark: SparkSession, folder: str) -> DataFrame:
    """Completion rates."""
    return _indicator(spark, folder, "completion")


def literacy(spark: SparkSession, folder: str) -> DataFrame:
    """Literacy rates."""
    return _indicator(spark, folder, "literacy")


def repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition proxy."""
    return _indicator(spark, folder, "repetition")


def all_indicators_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every requested indicator of every survey."""
    return _estimates(spark, folder)[2]


# Quality ------------------------------------------------------------------

def qa_small_n(spark: SparkSession, folder: str) -> DataFrame:
    return quality.qa_small_n(_estimates(spark, folder)[2])


def qa_sex_gap(spark: SparkSession, folder: str) -> DataFrame:
    return quality.qa_sex_gap(_estimates(spark, folder)[2])


def qa_monotonicity(spark: SparkSession, folder: str) -> DataFrame:
    return quality.qa_monotonicity(_estimates(spark, folder)[2])


def qa_temporal(spark: SparkSession, folder: str) -> DataFrame:
    t, _, est = _estimates(spark, folder)
    return quality.qa_temporal(est, t.history)


def qa_flags(spark: SparkSession, folder: str) -> DataFrame:
    """All flags; the estimates are computed once and stored for the checks."""
    t, _, est = _estimates(spark, folder)
    return quality.qa_flags(stored(spark, est, "estimates"), t.history)


def qa_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Checks and flags per survey that could be processed."""
    t, s, est = _estimates(spark, folder)
    est = stored(spark, est, "estimates")
    surveys = survey_readiness(t, s).filter(F.col("status") == "ok").select("survey_id")
    return quality.qa_summary(surveys, est, quality.qa_flags(est, t.history), with_history=True)


# Reports ------------------------------------------------------------------

def export_wide(spark: SparkSession, folder: str) -> DataFrame:
    _, s, est = _estimates(spark, folder)
    return reports.export_wide(est, s.table, GENERATED_DATE, TOOL_VERSION)


def export_scope(spark: SparkSession, folder: str) -> DataFrame:
    _, s, est = _estimates(spark, folder)
    return reports.export_scope(est, s.table, GENERATED_DATE, TOOL_VERSION)


def indicator_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates by indicator, also written as one table per indicator."""
    est = reports.indicator_tables(_estimates(spark, folder)[2])
    out = scratch_folder(spark, "indicator-tables")
    est.write.mode("overwrite").partitionBy("indicator").parquet(out)
    return spark.read.parquet(out).select(*est.columns)


def series_oosr_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    return reports.series_oosr_by_sex(_estimates(spark, folder)[2])


def series_completion_by_level(spark: SparkSession, folder: str) -> DataFrame:
    return reports.series_completion_by_level(_estimates(spark, folder)[2])


def series_literacy_by_wealth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.series_literacy_by_wealth(_estimates(spark, folder)[2])


def key_results(spark: SparkSession, folder: str) -> DataFrame:
    return reports.key_results(_estimates(spark, folder)[2])


def equity_wealth_gap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.equity_wealth_gap(_estimates(spark, folder)[2])


def equity_urban_gap(spark: SparkSession, folder: str) -> DataFrame:
    return reports.equity_urban_gap(_estimates(spark, folder)[2])


def equity_highlights(spark: SparkSession, folder: str) -> DataFrame:
    _, s, est = _estimates(spark, folder)
    return reports.equity_highlights(est, s.table)


def estimate_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.estimate_coverage(_estimates(spark, folder)[2])


# Publishing ---------------------------------------------------------------

def write_results(spark: SparkSession, folder: str) -> DataFrame:
    """Write estimates and flags per survey; returns the estimates read back."""
    t, s, est = _estimates(spark, folder)
    out = scratch_folder(spark, "results")
    publish.write_estimates(est, s.table, out)
    publish.write_flags(quality.qa_flags(publish.read_estimates(spark, out), t.history), s.table, out)
    return publish.read_estimates(spark, out)


def write_exports(spark: SparkSession, folder: str, fmt: str = EXPORT_FORMAT) -> DataFrame:
    """Publish estimates, then export them; returns rows written per survey and export."""
    _, s, est = _estimates(spark, folder)
    results = scratch_folder(spark, "results")
    publish.write_estimates(est, s.table, results)
    return export_stored(spark, s.table, results, scratch_folder(spark, "exports"), fmt)


def export_stored(spark: SparkSession, surveys: DataFrame, results: str, out: str, fmt: str = EXPORT_FORMAT,
                  countries: list[str] | None = None) -> DataFrame:
    """Write WIDE and SCOPE tables from estimates published in ``results``.

    Surveys without stored estimates are skipped. Fails, with nothing written,
    if no survey of the catalog is selected.
    """
    selected = catalog.catalog_filter(surveys, countries).select("survey_id")
    if selected.isEmpty():
        raise ValueError("no survey selected for export")
    estimates = publish.read_estimates(spark, results).join(selected, "survey_id", "left_semi")
    ids = publish.survey_ids(estimates)
    tables = {publish.WIDE_DIR: reports.export_wide, publish.SCOPE_DIR: reports.export_scope}
    counts = spark.createDataFrame([], "survey_id string, export string, n_rows long")
    for name in [fmt] if fmt in tables else tables:
        publish.write_export(tables[name](estimates, surveys, GENERATED_DATE, TOOL_VERSION), ids, f"{out}/{name}")
        written = spark.read.options(header=True, multiLine=True, escape='"').csv(f"{out}/{name}")
        counts = counts.unionByName(publish.export_counts(written, name))
    return counts


def run_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole flow for every valid survey; one status row per survey."""
    t = _tables(spark, folder)
    return run_batch(spark, t, scratch_folder(spark, "batch"), GENERATED_DATE, TOOL_VERSION)


def incremental_estimates_merge(spark: SparkSession, folder: str, cutoff: str = MERGE_CUTOFF) -> DataFrame:
    """Publish estimates as of ``cutoff``, then recompute and replace only surveys with later records."""
    t = _tables(spark, folder)
    s = survey_settings(t.catalog)
    at = F.lit(cutoff).cast("timestamp")
    early = t.with_(persons=t.persons.filter(F.col("received_at") <= at),
                    roster=t.roster.filter(F.col("received_at") <= at),
                    households=t.households.filter(F.col("received_at") <= at))
    out = scratch_folder(spark, "published")
    publish.write_estimates(all_indicators(harmonize(early, s), s.table), s.table, out)
    affected = publish.survey_ids(publish.affected_surveys(t.persons, t.roster, t.households, s.table, cutoff))
    only = s.table.filter(F.col("survey_id").isin(affected))
    narrowed = Settings(only, s.names)
    recomputed = all_indicators(harmonize(t, narrowed), only)
    publish.write_estimates(recomputed, only, out)
    return publish.read_estimates(spark, out)


def publish_history_append(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate history with this run's estimates upserted, as stored for the next run."""
    t, _, est = _estimates(spark, folder)
    return publish.append_history(spark, stored(spark, est, "estimates"), scratch_folder(spark, "history"), t.history)


def backfill_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates that moved since the round before, with all rounds worked through in year order."""
    t, _, est = _estimates(spark, folder)
    return publish.backfill_rounds(spark, est, scratch_folder(spark, "history"), t.history)


# Analyses -----------------------------------------------------------------

def intersectional_estimates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every indicator for crossed groups of sex, location and wealth."""
    t = _tables(spark, folder)
    s = survey_settings(t.catalog)
    return intersectional_estimates(harmonize(t, s), s.table)


def completion_by_cohort_job(spark: SparkSession, folder: str) -> DataFrame:
    """Completion rates of past years, from the older cohorts of each survey."""
    t = _tables(spark, folder)
    s = survey_settings(t.catalog)
    return completion_by_cohort(harmonize(t, s), s.table)


def register_recode_set(spark: SparkSession, folder: str) -> DataFrame:
    """All indicators, with a recode set added for the family of surveys that has none."""
    t = _tables(spark, folder)
    s = survey_settings(t.catalog, {"mics": codes_to_null(MICS_MISSING_CODES)})
    return all_indicators(harmonize(t, s), s.table)


def undocumented_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Values of labelled variables that the codebook doesn't define."""
    t = _tables(spark, folder)
    return audit.undocumented_codes(t.labels, t.persons, t.households)


def indicator_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """SDG target and definition of each survey's indicators."""
    return catalog.indicator_metadata(catalog.valid_catalog(_tables(spark, folder).catalog))


def _persons(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The canonical person table and the valid surveys."""
    t = _tables(spark, folder)
    s = survey_settings(t.catalog)
    return harmonize(t, s), s.table


def disclosure_safe_release(spark: SparkSession, folder: str) -> DataFrame:
    """Every indicator for crossed groups with each cell's status; the released ones are written as a table of their own."""
    cells = stored(spark, disclosure.disclosure_safe_release(*_persons(spark, folder)), "cells")
    released = cells.filter(F.col("status") == "released").drop("status")
    released.write.parquet(scratch_folder(spark, "released"))
    return cells


def calibrated_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """All indicators by old and calibrated weights; each person's new weight and a report by survey are stored."""
    canonical, valid = _persons(spark, folder)
    canonical = stored(spark, canonical, "persons")
    factors, _ = calibration.calibration_factors(canonical)
    calibration.calibrated_weights(canonical, factors).write.partitionBy("survey_id").parquet(
        scratch_folder(spark, "calibrated-weights"))
    return calibration.calibrated_estimates(canonical, valid, factors)


def small_area_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Every indicator for each design stratum."""
    return precision.small_area_estimates(*_persons(spark, folder))


def equity_gap_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every wealth and location gap with its standard error."""
    return precision.equity_gap_errors(*_persons(spark, folder))


def change_decomposition_job(spark: SparkSession, folder: str) -> DataFrame:
    """Why each country's rates moved since its survey before."""
    return change_decomposition(*_persons(spark, folder))


def impute_missing_answers(spark: SparkSession, folder: str) -> DataFrame:
    """The answers filled in from donors; the completed persons and their estimates are stored."""
    canonical, valid = _persons(spark, folder)
    canonical = stored(spark, canonical, "persons")
    imputed = stored(spark, imputation.imputed_answers(canonical), "imputed")
    completed = stored(spark, imputation.completed_persons(canonical, imputed), "completed-persons")
    all_indicators(completed, valid).write.parquet(scratch_folder(spark, "completed-estimates"))
    return imputed


def disability_disaggregation(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    s = survey_settings(t.catalog)
    return audit.disability_cells(harmonize(t, s), s.table)


def country_trend(spark: SparkSession, folder: str) -> DataFrame:
    t, _, est = _estimates(spark, folder)
    return audit.country_trend(t.history, est)


def late_arrival_impact(spark: SparkSession, folder: str, lag_days: int = LATE_LAG_DAYS) -> DataFrame:
    """Headline estimates without and with records that arrived late."""
    t = _tables(spark, folder)
    s = survey_settings(t.catalog)
    persons = audit.late_flags(t.persons, lag_days)
    roster = audit.late_flags(t.roster, lag_days)
    # Only totals are compared, so sex codes stay as they are, which saves a pass over the persons.
    full = all_indicators(canonical_rows(t, s), s.table)
    early_t = t.with_(persons=persons.filter(~F.col("_late")).drop("_late"),
                      roster=roster.filter(~F.col("_late")).drop("_late"))
    early = all_indicators(canonical_rows(early_t, s), s.table)
    late_src = (persons.select("source_file", "_late").unionByName(roster.select("source_file", "_late"))
                .groupBy("source_file").agg(F.count(F.when(F.col("_late"), 1)).alias("n_late")))
    late_counts = (s.table.select("survey_id", "source_file").join(late_src, "source_file")
                   .select("survey_id", "n_late"))
    return audit.late_arrival_impact(early, full, late_counts)


def design_standard_errors(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    s = survey_settings(t.catalog)
    return audit.design_standard_errors(harmonize(t, s), s.table)


def duplicate_record_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return audit.duplicate_record_audit(t.persons, "person_uid").unionByName(
        audit.duplicate_record_audit(t.roster, "resp_id"))
