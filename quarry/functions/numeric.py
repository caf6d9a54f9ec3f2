"""Numeric conversion of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
WHITE_SPACE = " \t\n\x0b\f\r"


def decimal_or_null(text: Column | str) -> Column:
    """The double written in ``text`` once trimmed, or null when it is not a decimal number."""
    c = F.trim(F.col(text) if isinstance(text, str) else text, F.lit(WHITE_SPACE))
    return F.when(c.rlike(DECIMAL_TEXT), c.cast("double"))


def cast_numeric_strict(text: Column | str, name: str = "value") -> Column:
    """Empty text gives null, a decimal number its double; any other text fails the query."""
    raw = F.col(text) if isinstance(text, str) else text
    c = F.trim(raw, F.lit(WHITE_SPACE))
    return (F.when(c.isNull() | (c == ""), F.lit(None).cast("double"))
            .when(c.rlike(DECIMAL_TEXT), c.cast("double"))
            .otherwise(F.raise_error(F.concat(F.lit(f"{name} is not a number: "), raw)).cast("double")))
