"""Column expressions for number cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with optional fraction (or only a
# fraction), optional exponent. Anything else (decimal commas, trailing
# letters, error codes, NaN or infinity words) is not a number.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def plain_decimal(text: Column) -> Column:
    """Parse trimmed text as a double only when it is a plain decimal, else null.

    ``try_cast`` alone would accept forms such as ``1d`` or ``NaN``; the regex
    guard keeps the parse strict and the cast stays inside generated code.
    """
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def nan_to_null(c: Column) -> Column:
    """NaN is not null in Spark and spoils averages; turn it into null."""
    return F.when(~F.isnan(c), c)
