"""Numbers read from text cells."""

from __future__ import annotations

from pyspark.sql import functions as F

from eduweave.functions.numeric import as_number


def test_only_decimal_text_is_a_number(spark):
    cells = {"7": 7.0, " 7.5 ": 7.5, "-1": -1.0, ".5": 0.5, "1e2": 100.0, "12d": None, "12f": None, "7D": None,
             "inf": None, "NaN": None, "": None, "DK": None, None: None}
    df = spark.createDataFrame([(cell,) for cell in cells], "cell string")
    assert [row[0] for row in df.select(as_number(F.col("cell"))).collect()] == list(cells.values())
