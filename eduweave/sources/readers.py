"""Readers of survey sources, source profiles and the codebook.

Sources are read with Spark's own readers so scans are parallel, columnar
where the format allows, and prune columns. Labelled Stata files have no reader in
Spark, and must be converted first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eduweave.operators.catalog import CATALOG_FIELDS, catalog_load, normalized_format


def scan_csv(spark: SparkSession, path: str | list[str], columns: list[str] | None = None,
             encoding: str = "UTF-8", multiline: bool = True) -> DataFrame:
    """Delivered CSV files with a header row, as raw text cells.

    No trimming and no type inference: every cell comes back as written, an
    empty cell as null. Quoted cells may hold commas and line breaks
    (``multiline``; each file is then read by one task, so parallelism is
    across files). Folders named ``key=value`` contribute a ``key`` column.
    """
    reader = (spark.read.option("header", True).option("inferSchema", False)
              .option("encoding", encoding).option("multiLine", multiline)
              .option("escape", '"').option("mode", "PERMISSIVE"))
    df = reader.csv(path)
    return df.select(*columns) if columns else df


def read_control_file(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """The survey catalog from a CSV control file with a header row, as raw text cells.

    Lines that start with ``#`` are comments, before the header too. Quoted
    cells may hold commas and line breaks. ``line_no`` numbers the records
    from 1; a field that the file lacks is null.
    """
    df = normalize_names(spark.read.options(
        header=True, comment="#", multiLine=True, escape='"', encoding=encoding).csv(path))
    # A file with quoted line breaks is read by one task, so the numbers follow its order.
    return df.select((F.monotonically_increasing_id() + 1).alias("line_no"), *(
        (F.col(f) if f in df.columns else F.lit(None).cast("string")).alias(f) for f in CATALOG_FIELDS))


def scan_parquet(spark: SparkSession, path: str | list[str], columns: list[str] | None = None) -> DataFrame:
    """Survey microdata from Parquet, all rows, values and types as stored.

    Asking for a column the data lacks is an error.
    """
    df = spark.read.parquet(*([path] if isinstance(path, str) else path))
    if columns:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"columns not in source: {missing}")
        df = df.select(*columns)
    return df


def normalize_names(df: DataFrame) -> DataFrame:
    """Column names trimmed and lower-cased."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def read_source(spark: SparkSession, path: str, file_format: str,
                columns: list[str] | None = None, encoding: str = "UTF-8") -> DataFrame:
    """Read one survey source by its format (case and dots ignored), names normalized.

    Supported: parquet and csv. Stata and SPSS files must be converted to one
    of them first; they and other formats raise ``ValueError``.
    """
    fmt = file_format.strip().lower().replace(".", "")
    if fmt == "parquet":
        df = scan_parquet(spark, path)
    elif fmt == "csv":
        df = scan_csv(spark, path, encoding=encoding)
    elif fmt in ("dta", "sav"):
        raise ValueError(f"convert {file_format!r} files to parquet or csv before loading them")
    else:
        raise ValueError(f"unsupported file format: {file_format!r}")
    df = normalize_names(df)
    return df.select(*[c.strip().lower() for c in columns]) if columns else df


def load_status(raw_catalog: DataFrame, persons: DataFrame, roster: DataFrame) -> DataFrame:
    """Per catalog line: whether its source can be loaded, and its size.

    Formats dta and parquet read the coded layout, csv the text layout, each
    by ``source_file`` equal to the trimmed path. Status is 'ok' (with rows,
    repeats included, and layout columns other than ``source_file``),
    'bad_format' or 'missing_source'.
    """
    def layout_counts(frame: DataFrame, layout: str) -> DataFrame:
        n_cols = len([c for c in frame.columns if c != "source_file"])
        return (frame.groupBy("source_file").agg(F.count("*").alias("n_rows"))
                .select(F.lit(layout).alias("_layout"), F.col("source_file").alias("_src"),
                        "n_rows", F.lit(n_cols).alias("n_cols")))

    counts = layout_counts(persons, "coded").unionByName(layout_counts(roster, "text"))
    fmt = normalized_format(F.col("file_format"))
    cat = catalog_load(raw_catalog).withColumn(
        "_layout", F.when(fmt.isin("dta", "parquet"), "coded").when(fmt == "csv", "text"))
    # Counts hold one row per source file.
    joined = cat.join(counts, (cat["_layout"] == counts["_layout"]) & (cat["file_path"] == counts["_src"]),
                      "left")
    status = (F.when(cat["_layout"].isNull(), "bad_format")
              .when(F.col("n_rows").isNull(), "missing_source").otherwise("ok"))
    ok = status == "ok"
    return joined.select("line_no", "survey_id", status.alias("status"),
                         F.when(ok, F.col("n_rows")).cast("long").alias("n_rows"),
                         F.when(ok, F.col("n_cols")).cast("int").alias("n_cols"))


def survey_profile(persons: DataFrame, households: DataFrame, roster: DataFrame) -> DataFrame:
    """Rows and columns of every source file in the three microdata tables."""
    def profile(frame: DataFrame, fmt: str) -> DataFrame:
        n_cols = len([c for c in frame.columns if c != "source_file"])
        return (frame.groupBy("source_file").agg(F.count("*").alias("n_rows"))
                .select("source_file", F.lit(fmt).alias("file_format"), "n_rows",
                        F.lit(n_cols).cast("int").alias("n_cols")))

    return profile(persons, "dta").unionByName(profile(households, "dta")).unionByName(profile(roster, "csv"))


def codebook(labels: DataFrame) -> DataFrame:
    """Variable and value labels of every labelled file, one row per value code.

    Variable names are trimmed and lower-cased; a variable without value
    labels gives one row with null code and value label.
    """
    return (labels.select(
        "source_file", F.lower(F.trim("variable")).alias("variable"), "label",
        F.explode_outer("value_labels").alias("_v"))
        .select("source_file", "variable", "label", F.col("_v.code").cast("long").alias("code"),
                F.col("_v.label").alias("value_label")))


def codebook_search(labels: DataFrame, pattern: str | None = None) -> DataFrame:
    """Variables whose name or label matches ``pattern`` anywhere, ignoring case.

    A null label never matches, but the name still may. Without a pattern
    every variable is returned.
    """
    df = labels.select("source_file", F.lower(F.trim("variable")).alias("variable"), "label")
    if pattern:
        rx = "(?iu)" + pattern
        df = df.filter(F.col("variable").rlike(rx) | F.coalesce(F.col("label").rlike(rx), F.lit(False)))
    return df.dropDuplicates(["source_file", "variable"])


def scan_history(history: DataFrame, countries: list[str] | None = None) -> DataFrame:
    """Earlier published estimates of the listed countries (any case; default all), repeats kept."""
    if countries:
        history = history.filter(F.upper("country_iso3").isin([c.strip().upper() for c in countries]))
    return history
