"""Column-level helpers: number coercion, rounding, text and vocabulary lookups."""

from eduweave.functions.numeric import (
    as_integer,
    as_number,
    as_text,
    fixed_decimals,
    round_half_even,
)
from eduweave.functions.labels import lookup

__all__ = [
    "as_integer",
    "as_number",
    "as_text",
    "fixed_decimals",
    "lookup",
    "round_half_even",
]
