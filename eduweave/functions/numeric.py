"""Number coercion and rounding as JVM-side column expressions.

Survey cells arrive as typed codes (labelled files) or as raw text (delivered
CSV). These helpers give every cell the same meaning whatever its source type:
missing, NaN and unparseable text are null; integers must be integral.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)

# Text that is a decimal number; casts alone also take type suffixes and infinity.
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Inclusive ranges of the narrow integer types used by the canonical schema.
_RANGES = {"tinyint": (-128, 127), "smallint": (-32768, 32767), "int": (-2147483648, 2147483647)}


def as_number(col: Column, dtype: T.DataType | None = None) -> Column:
    """Coerce a cell to double: text is trimmed and parsed; NaN and bad text become null."""
    if isinstance(dtype, _INTEGRAL + _FRACTIONAL):
        value = col.cast("double")
    elif isinstance(dtype, T.BooleanType):
        value = col.cast("int").cast("double")
    else:
        text = F.trim(col.cast("string"))
        value = F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))
    return F.nanvl(value, F.lit(None).cast("double"))


def as_integer(number: Column, type_name: str = "int") -> Column:
    """An integral double as a narrow integer; fractional or out-of-range values become null."""
    lo, hi = _RANGES[type_name]
    return F.when((number == F.floor(number)) & number.between(lo, hi),
                  number.cast(type_name))


def as_text(col: Column, dtype: T.DataType | None = None) -> Column:
    """A code as text: integral numbers print without a decimal part, text is kept as is."""
    if isinstance(dtype, _INTEGRAL):
        return col.cast("string")
    if isinstance(dtype, _FRACTIONAL):
        number = F.nanvl(col.cast("double"), F.lit(None).cast("double"))
        return (F.when((number == F.floor(number)) & (F.abs(number) < 1e15),
                       number.cast("long").cast("string"))
                .otherwise(number.cast("string")))
    return col.cast("string")


def round_half_even(col: Column, places: int) -> Column:
    """Round to ``places`` decimals, ties to even, on the scaled binary value."""
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def short_decimals(col: Column, places: int) -> Column:
    """Text of a number with at most ``places`` decimals and without zeros at the end."""
    return F.regexp_replace(fixed_decimals(col, places), r"\.?0+$", "") if places else fixed_decimals(col, places)


def fixed_decimals(col: Column, places: int) -> Column:
    """Text of a number with exactly ``places`` decimals and no grouping commas."""
    return F.regexp_replace(F.format_number(col, places), ",", "")
