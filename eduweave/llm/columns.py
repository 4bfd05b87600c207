"""Column helpers shared by the text operators.

Operators keep a caller's row in one struct column while they work, so that
its columns can't clash with the working columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW = "row"
WHITE_SPACE = " \t\n\x0b\f\r"


def packed(df: DataFrame, keep: list[str] | None = None, **working: Column) -> DataFrame:
    """The rows of ``df``, or their columns ``keep``, as one struct ``row`` beside the working columns."""
    return df.select(F.struct(*(keep or df.columns)).alias(ROW), *(value.alias(name) for name, value in working.items()))


def unpacked(df: DataFrame, *added: str) -> DataFrame:
    """The columns of ``row``, then ``added``, which replace columns of the same name."""
    taken = {name.lower() for name in added}
    own = [F.col(ROW)[name].alias(name) for name in df.schema[ROW].dataType.names if name.lower() not in taken]
    return df.select(*own, *added)


def words_of(text: Column) -> Column:
    """The words of a text: what white space (space, tab to carriage return) separates."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
