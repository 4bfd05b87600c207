"""Helpers to compare DataFrames with DuckDB statements and with each other."""

from __future__ import annotations

import os

import duckdb
import pandas as pd

TABLES = ["survey_catalog", "person_records", "household_records", "roster_responses",
          "variable_labels", "estimate_history"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con


def normalized(df: pd.DataFrame) -> pd.DataFrame:
    """Rows as comparable text, in a canonical order (numbers to 9 places)."""
    out = pd.DataFrame(index=df.index)
    for c in df.columns:
        col = df[c]
        if pd.api.types.is_numeric_dtype(col) and not pd.api.types.is_bool_dtype(col):
            num = pd.to_numeric(col, errors="coerce").astype("float64")
            out[c] = [None if pd.isna(v) else ("%d" % v if float(v).is_integer() else "%.9f" % v) for v in num]
        else:
            out[c] = [None if v is None or (isinstance(v, float) and pd.isna(v)) else str(v) for v in col]
    return out.fillna("<null>").sort_values(list(out.columns)).reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns)
    a, b = normalized(actual), normalized(expected)
    if not a.equals(b):
        merged = a.merge(b, how="outer", indicator=True)
        raise AssertionError("rows differ:\n" + merged[merged["_merge"] != "both"].head(20).to_string())
