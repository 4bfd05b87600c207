"""Readers, the codebook, audits and standard errors."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eduweave.operators.audit import design_standard_errors, duplicate_record_audit, lower_median_received
from eduweave.operators.harmonize import harmonize, survey_settings
from eduweave.operators.catalog import catalog_load, catalog_validate
from eduweave.sources.readers import codebook, codebook_search, read_control_file, read_source, scan_csv, scan_parquet

import builders
from builders import TEXT_SURVEY


def test_csv_cells_come_back_as_written(spark):
    folder = tempfile.mkdtemp(prefix="eduweave-csv-")
    # Made-up cells: commas, quotes, a line break, accents, spaces and empty text.
    cells = ["a,b", 'say "hi"', "two\nlines", "Péresi-Ñandu", " 2", ""]
    pdf = pd.DataFrame({"id": [str(i) for i in range(len(cells))], "cell": cells})
    pdf.to_csv(os.path.join(folder, "part.csv"), index=False, encoding="utf-8")
    got = dict((r["id"], r["cell"]) for r in scan_csv(spark, folder, columns=["id", "cell"]).collect())
    assert [got[str(i)] for i in range(len(cells))] == cells[:-1] + [None]


def test_parquet_subset_and_missing_column(spark):
    folder = tempfile.mkdtemp(prefix="eduweave-pq-")
    spark.createDataFrame([(1, float("nan")), (1, None)], "k long, v double").write.parquet(folder + "/t")
    rows = scan_parquet(spark, folder + "/t", ["v"]).collect()
    assert len(rows) == 2 and any(r["v"] is not None and np.isnan(r["v"]) for r in rows)
    with pytest.raises(ValueError):
        scan_parquet(spark, folder + "/t", ["nope"])


def test_control_file_loads_and_validates(spark):
    # A made-up control file: comments, a quoted line break and a blank row.
    path = os.path.join(tempfile.mkdtemp(prefix="eduweave-control-"), "control.csv")
    fields = list(TEXT_SURVEY)
    table = pd.DataFrame([TEXT_SURVEY, {}, dict(TEXT_SURVEY, survey_year="20x4", country_name="Far\nland")],
                         columns=fields)
    with open(path, "w", encoding="utf-8") as out:
        out.write("## surveys, with a comma\n" + table.to_csv(index=False).replace("TST", "## more\nTST", 1))
    raw = read_control_file(spark, path)
    rows = catalog_load(raw).orderBy("line_no").collect()
    assert [(r["country_name"], r["survey_year"]) for r in rows] == [("Testland", 2023), ("Far\nland", None)]
    assert rows[0]["indicators"] == TEXT_SURVEY["indicators"].split(",") and rows[0]["disability_var"] is None
    assert [(r["line_no"], r["code"]) for r in catalog_validate(raw).collect()] == [(rows[1]["line_no"], "BAD_INTEGER")]


def test_sources_are_read_by_format(spark):
    folder = tempfile.mkdtemp(prefix="eduweave-source-")
    spark.createDataFrame([(1, "a")], "` K` long, V string").write.parquet(folder + "/t")
    assert read_source(spark, folder + "/t", ".PARQUET", ["v"]).collect()[0]["v"] == "a"
    for unreadable in ("dta", "xlsx"):
        with pytest.raises(ValueError):
            read_source(spark, folder + "/t", unreadable)


def test_codebook_and_search(spark):
    labels = spark.createDataFrame(
        [("f1", "ATTEND", "Fréquente l'école", [(1, "Oui"), (2, "Non")]),
         ("f1", "age", None, None), ("f1", "school_x", None, None), ("f2", "x", "Other", [])],
        "source_file string, variable string, label string, value_labels array<struct<code:bigint,label:string>>")
    rows = codebook(labels).collect()
    assert len(rows) == 5 and {r["variable"] for r in rows} == {"attend", "age", "school_x", "x"}
    found = {r["variable"] for r in codebook_search(labels, "ATTEND|fr.quente|school").collect()}
    assert found == {"attend", "school_x"}
    assert codebook_search(labels, None).count() == 4


def test_exact_lower_median(spark):
    rng = random.Random(3)
    base = dt.datetime(2020, 1, 1)
    rows = []
    for src, n in (("a", 11), ("b", 10), ("c", 1)):
        for _ in range(n):
            rows.append((src, base + dt.timedelta(seconds=rng.randint(0, 10 ** 7), microseconds=rng.randint(0, 999)),))
    df = spark.createDataFrame(rows, "source_file string, received_at timestamp")
    got = {r["source_file"]: r["median_received_at"] for r in lower_median_received(df).collect()}
    for src in ("a", "b", "c"):
        values = sorted(t for s, t in rows if s == src)
        assert got[src] == values[(len(values) - 1) // 2]


def test_duplicate_audit(spark):
    df = spark.createDataFrame([("f", 1), ("f", 1), ("f", 2), ("f", 3), ("f", 3), ("f", 3)], "source_file string, k long")
    r = duplicate_record_audit(df, "k").collect()[0]
    assert (r["n_rows"], r["n_distinct_keys"], r["n_repeated_rows"], r["n_keys_repeated"]) == (6, 3, 3, 2)


def test_standard_errors_match_direct_formula(spark):
    rng = random.Random(11)
    rows = [{"age": rng.randint(6, 11), "sex": str(rng.randint(1, 2)), "attend": str(rng.choice([1, 1, 2])),
             "wgt": str(round(rng.uniform(0.5, 3), 2)), "strata": f"S{i % 3}", "psu": f"P{i % 9}"}
            for i in range(90)]
    t = builders.tables(spark, [dict(TEXT_SURVEY, indicators="attendance")], rows)
    s = survey_settings(t.catalog)
    se = design_standard_errors(harmonize(t, s), s.table).filter(
        "level = 'primary' and `group` = 'total'").collect()[0]
    pdf = pd.DataFrame(rows)
    pdf["w"] = pdf["wgt"].astype(float)
    pdf["y"] = (pdf["attend"] == "1").astype(float)
    r = (pdf.w * pdf.y).sum() / pdf.w.sum()
    pdf["z"] = pdf.w * (pdf.y - r) / pdf.w.sum()
    var = 0.0
    for _, g in pdf.groupby("strata"):
        totals = g.groupby("psu")["z"].sum()
        n = len(totals)
        var += n / (n - 1) * ((totals - totals.mean()) ** 2).sum()
    assert abs(se["std_error"] - var ** 0.5) < 1e-12
    assert se["ci_low"] < r < se["ci_high"]
