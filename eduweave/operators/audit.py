"""Data audits and analyses around the published estimates.

Weight and duplicate audits, the effect of late-arriving records, country
trends over published history, disability cells and design-based standard
errors. All of them are aggregations keyed by survey (or source) with partial
aggregation before every shuffle; none holds a whole survey in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eduweave.operators.catalog import indicator_specs
from eduweave.operators.indicators import (
    CELL_COLUMNS,
    DEFAULT_DIMENSIONS,
    group_label,
    publishable,
    published_cells,
    spec_outcomes,
)
from eduweave.operators.sizing import dealt
from eduweave.session import stored

Z_95 = 1.959963984540054


def weight_audit(canonical: DataFrame) -> DataFrame:
    """Per survey: rows, rows with a missing weight, rows with a weight of 0 or below, and their sum."""
    w = F.col("_weight")
    return (canonical.groupBy("survey_id")
            .agg(F.count("*").alias("n_rows"),
                 F.count(F.when(w.isNull(), 1)).alias("n_null_weight"),
                 F.count(F.when(w <= 0, 1)).alias("n_nonpositive_weight"))
            .withColumn("n_bad", F.col("n_null_weight") + F.col("n_nonpositive_weight")))


def duplicate_record_audit(frame: DataFrame, key: str) -> DataFrame:
    """Per source file: rows, distinct keys, repeated rows and keys seen more than once."""
    per_key = frame.groupBy("source_file", key).agg(F.count("*").alias("_c"))
    return (per_key.groupBy("source_file")
            .agg(F.sum("_c").cast("long").alias("n_rows"),
                 F.count("*").cast("long").alias("n_distinct_keys"),
                 F.count(F.when(F.col("_c") > 1, 1)).cast("long").alias("n_keys_repeated"))
            .withColumn("n_repeated_rows", F.col("n_rows") - F.col("n_distinct_keys"))
            .select("source_file", "n_rows", "n_distinct_keys", "n_repeated_rows", "n_keys_repeated"))


def undocumented_codes(labels: DataFrame, *frames: DataFrame) -> DataFrame:
    """Values in the data that the codebook doesn't define, per source file and variable.

    Variables with at least one value label are compared with the numeric
    column of that name (trimmed, any case) in ``frames``. ``share`` is the part
    of the source's rows with a value. Nulls and NaN are no values, and a number
    with a fraction is no code. Rows are reduced to counts of each value before
    they are compared.
    """
    book = labels.select("source_file", F.lower(F.trim("variable")).alias("variable"),
                         F.explode("value_labels.code").alias("value")).distinct()
    columns = [(frame, field, field.name.strip().lower()) for frame in frames for field in frame.schema
               if isinstance(field.dataType, T.NumericType)]
    # At most one name for each column of the data.
    coded = {row["variable"] for row in book.filter(
        F.col("variable").isin([name for _, _, name in columns])).select("variable").distinct().collect()}
    values = labels.sparkSession.createDataFrame([], "source_file string, variable string, value long")
    for frame in frames:
        cells = [F.struct(F.lit(name).alias("variable"), _code(F.col(field.name), field.dataType).alias("value"))
                 for owner, field, name in columns if owner is frame and name in coded]
        if cells:
            values = values.unionByName(frame.select("source_file", F.inline(F.array(*cells))))
    key = ["source_file", "variable"]
    counts = values.filter(F.col("value").isNotNull()).groupBy(*key, "value").agg(F.count("*").alias("n_rows"))
    totals = counts.groupBy(*key).agg(F.sum("n_rows").alias("_total"))
    return (counts.join(book.select(*key).distinct(), key, "left_semi").join(book, [*key, "value"], "left_anti")
            .join(totals, key)
            .select(*key, "value", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")))


def _code(value: Column, dtype: T.DataType) -> Column:
    """A numeric cell as a whole number, null if it is none."""
    if isinstance(dtype, T.IntegralType):
        return value.cast("long")
    return F.when(value == F.floor(value), value.try_cast("long"))


def _kth_smallest(frame: DataFrame, key: str, value: Column, rank: DataFrame,
                  buckets: list) -> DataFrame:
    """Exact k-th smallest ``value`` per ``key`` by successive histogram refinement.

    ``rank`` gives (key, _k). Each level groups the candidates into buckets
    (bounded in number), finds the bucket holding the k-th value from running
    counts over that small histogram, and keeps only rows inside it. The last
    bucket is the value itself. The rows are never sorted and no task holds a
    whole group.
    """
    candidates = frame.select(F.col(key).alias("_key"), value.alias("_v"))
    target = rank.select(F.col(key).alias("_key"), F.col("_k"))
    for bucket in buckets:
        hist = (candidates.withColumn("_b", bucket(F.col("_v")))
                .groupBy("_key", "_b").agg(F.count("*").alias("_n")))
        running = F.sum("_n").over(Window.partitionBy("_key").orderBy("_b")
                                   .rowsBetween(Window.unboundedPreceding, 0))
        # Histograms have at most a bucket-count bound of rows per key.
        chosen = (hist.withColumn("_upto", running).join(F.broadcast(target), "_key")
                  .filter((F.col("_upto") >= F.col("_k")) & (F.col("_upto") - F.col("_n") < F.col("_k")))
                  .select("_key", "_b", (F.col("_k") - (F.col("_upto") - F.col("_n"))).alias("_k")))
        chosen = stored(frame.sparkSession, chosen, "median-level")
        candidates = (candidates.withColumn("_b", bucket(F.col("_v")))
                      .join(F.broadcast(chosen.select("_key", "_b")), ["_key", "_b"]).drop("_b"))
        target = chosen.select("_key", "_k")
    return chosen.select(F.col("_key").alias(key), F.col("_b").alias("_median"))


def lower_median_received(frame: DataFrame, key: str = "source_file") -> DataFrame:
    """Exact lower median of ``received_at`` per ``key`` (the lower middle value for even counts)."""
    micros = F.unix_micros(F.col("received_at"))
    counts = frame.groupBy(key).agg(F.count("received_at").alias("_n"))
    rank = counts.select(key, ((F.col("_n") + 1) / 2).cast("long").alias("_k"))
    buckets = [lambda v: F.floor(v / F.lit(86_400_000_000)),   # day
               lambda v: F.floor(v / F.lit(1_000_000)),        # second
               lambda v: v]                                     # microsecond
    med = _kth_smallest(frame.filter(F.col("received_at").isNotNull()), key, micros, rank, buckets)
    return med.select(key, F.timestamp_micros("_median").alias("median_received_at"))


def late_flags(frame: DataFrame, lag_days: int) -> DataFrame:
    """Rows with ``_late``: received more than ``lag_days`` after their source's median."""
    med = lower_median_received(frame)
    # One row per source file.
    joined = frame.join(F.broadcast(med), "source_file", "left")
    limit = F.col("median_received_at") + F.make_interval(days=F.lit(lag_days))
    return joined.withColumn("_late", F.coalesce(F.col("received_at") > limit, F.lit(False))).drop(
        "median_received_at")


def late_arrival_impact(early: DataFrame, full: DataFrame, late_counts: DataFrame) -> DataFrame:
    """Per survey, indicator and level: total estimate without and with late records, and the shift."""
    def totals(df: DataFrame, name: str) -> DataFrame:
        return df.filter(F.col("group") == "total").select(
            "survey_id", "indicator", "level", F.col("estimate").alias(name))

    both = totals(early, "early").join(totals(full, "full"), ["survey_id", "indicator", "level"], "full")
    return (both.join(late_counts, "survey_id", "left")
            .select("survey_id", "indicator", "level", "early", "full",
                    (F.col("full") - F.col("early")).alias("shift"),
                    F.coalesce(F.col("n_late"), F.lit(0)).cast("long").alias("n_late")))


def country_trend(history: DataFrame, current: DataFrame) -> DataFrame:
    """Per country, indicator and level: one total estimate per year, with the change since the previous year.

    History and current totals are united (non-null estimates, repeats once);
    within a year the greatest survey_id wins, current before history on a tie.
    """
    cols = ["country_iso3", "indicator", "level", "survey_year", "survey_id", "estimate"]
    hist = (history.filter((F.col("group") == "total") & F.col("estimate").isNotNull())
            .select(*cols).distinct().withColumn("source", F.lit("history")))
    cur = (current.filter((F.col("group") == "total") & F.col("estimate").isNotNull())
           .select(*cols).withColumn("source", F.lit("current")))
    both = hist.unionByName(cur)
    series = ["country_iso3", "indicator", "level"]
    pick = Window.partitionBy(*series, "survey_year").orderBy(
        F.col("survey_id").desc(), F.when(F.col("source") == "current", 0).otherwise(1))
    one = both.withColumn("_r", F.row_number().over(pick)).filter(F.col("_r") == 1).drop("_r")
    prev = F.lag("estimate").over(Window.partitionBy(*series).orderBy("survey_year"))
    return one.select("country_iso3", "indicator", "level", F.col("survey_year").cast("int"),
                      "survey_id", "source", "estimate", (F.col("estimate") - prev).alias("change"))


def disability_cells(canonical: DataFrame, valid: DataFrame) -> DataFrame:
    """Out-of-school and attendance rates by disability status, suppressed and rounded."""
    specs = indicator_specs(valid).filter(F.col("indicator").isin("oosr", "attendance"))
    cells = published_cells(canonical, specs, {"disability": "_disability"})
    return (cells.filter(F.col("group") == "disability")
            .select("survey_id", "indicator", "level", "group_value", "estimate", "n_unweighted"))


def design_standard_errors(canonical: DataFrame, valid: DataFrame,
                           dimensions: dict[str, str] = DEFAULT_DIMENSIONS,
                           z: float = Z_95) -> DataFrame:
    """Linearized standard errors and confidence intervals of every published estimate.

    Each estimate is a ratio R = sum(w*y)/sum(w). Its linearized PSU totals
    are (sum(w*y) - R*sum(w)) / sum(w) over the PSU's usable rows, and the
    variance sums, over strata, n_h/(n_h - 1) times the squared deviations of
    the PSU totals from their stratum mean (PSUs taken with replacement;
    a stratum with one PSU adds nothing).

    A PSU's persons meet in one task. It sums them up by cell and passes on only how
    the sums scatter within each stratum, from which the variance follows for any R.
    """
    spark, w = canonical.sparkSession, F.col("_weight")
    unit = ["survey_id", "_strata_k", "_psu_k"]
    design = canonical.filter(w.isNotNull()).withColumns({
        "_strata_k": F.coalesce(F.col("_strata"), F.lit("")),
        "_psu_k": F.coalesce(F.col("_psu"), F.col("person_key").cast("string")),
        "_sw": F.when(w > 0, w).otherwise(0.0)})
    persons = dealt(design.select(*unit, "_age", "_attending", "_highest_grade", "_literate",
                                  *sorted(set(dimensions.values())), "_sw"), *unit)
    cells = [F.struct(F.lit("total").alias("group"), F.lit("total").alias("group_value"))]
    cells += [F.struct(F.lit(g).alias("group"), group_label(g, F.col(c)).alias("group_value"))
              for g, c in dimensions.items()]
    cell_key = ["survey_id", "indicator", "level", "group", "group_value"]
    has = F.coalesce(F.col("_y") == 1, F.lit(False))
    psu = (spec_outcomes(persons, indicator_specs(valid))
           .select("indicator", "level", *unit, "_sw", "_y", F.inline(F.array(*cells)))
           .filter(F.col("group_value").isNotNull())
           .groupBy(*cell_key, "_strata_k", "_psu_k")
           .agg(F.count("*").alias("_n"), F.sum(F.when(has, F.col("_sw")).otherwise(0.0)).alias("_with"),
                F.sum(F.when(has, 0.0).otherwise(F.col("_sw"))).alias("_without")))
    strata = stored(spark, psu.groupBy(*cell_key, "_strata_k").agg(
        F.sum("_n").alias("_n"), F.count("*").alias("_present"), F.sum("_with").alias("_with"), F.sum("_without").alias("_without"),
        F.regr_sxx("_without", "_with").alias("_s11"), F.regr_sxy("_without", "_with").alias("_s12"),
        F.regr_syy("_without", "_with").alias("_s22")), "design-strata")
    total = F.col("_with") + F.col("_without")
    whole = (strata.groupBy(*cell_key)
             .agg(F.sum("_n").alias("n_unweighted"), F.sum("_with").alias("_with"), F.sum("_without").alias("_without"))
             .filter(total > 0)
             .select(*cell_key, "n_unweighted", total.alias("_cell_w"), (F.col("_with") / total).alias("_ratio"),
                     (F.col("_without") / total).alias("_rest")))
    # PSUs of the design without members in a cell count as zeros.
    design_psus = (design.select(*unit).distinct()
                   .groupBy("survey_id", "_strata_k").agg(F.count("*").alias("_nh")))
    r, q = F.col("_ratio"), F.col("_rest")
    scatter = q * q * F.col("_s11") - 2 * r * q * F.col("_s12") + r * r * F.col("_s22")
    sum_z = q * F.col("_with") - r * F.col("_without")
    squares = scatter + sum_z ** 2 * (1 / F.col("_present") - 1 / F.col("_nh"))
    contrib = F.when(F.col("_nh") > 1, F.col("_nh") / (F.col("_nh") - 1) * squares / F.col("_cell_w") ** 2).otherwise(0.0)
    var = (strata.join(whole.drop("n_unweighted"), cell_key).join(design_psus, ["survey_id", "_strata_k"])
           .groupBy(*cell_key, "_ratio")
           .agg(F.sum(contrib).alias("_var"), F.count("*").alias("n_strata"),
                F.sum("_present").alias("n_psu")))
    se = F.sqrt(F.greatest(F.col("_var"), F.lit(0.0)))
    published = publishable(whole.withColumnRenamed("_ratio", "estimate"))
    out = published.join(var, cell_key)
    return out.select(*CELL_COLUMNS, F.col("n_strata").cast("long"), F.col("n_psu").cast("long"),
                      se.alias("std_error"),
                      (F.col("_ratio") - F.lit(z) * se).alias("ci_low"),
                      (F.col("_ratio") + F.lit(z) * se).alias("ci_high"))
