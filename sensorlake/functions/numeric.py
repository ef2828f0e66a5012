"""Numeric coercion and percentage rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction or a
# bare fraction, then an optional exponent.  Anything else (n/a, NaN, inf, hex,
# Java suffixes such as 1d) is not a number.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_SPACE = " \t\n\x0b\f\r"


def strip_text(col: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(col, F.lit(_SPACE))


def coerce_numeric(col) -> Column:
    """Text (or number) to double; anything not a plain decimal number is null.

    Numeric input columns are rendered as text first so the same rule applies
    to every landed schema.  The regular expression screens out the forms that
    a bare cast would accept (``1d``, ``0x1p3``, ``NaN``, ``Infinity``).
    """
    col = F.col(col) if isinstance(col, str) else col
    text = strip_text(col.cast("string"))
    return F.when(text.rlike(PLAIN_NUMBER), text.try_cast("double"))


def percent_round(k: Column, n: Column) -> Column:
    """100 * k / n rounded to two decimals, half to even on the scaled value.

    ``rint`` rounds half to even, which is how the report has always rounded;
    Spark's ``round`` rounds half up.  Returns 0 when ``n`` is 0.
    """
    ratio = F.lit(100.0) * k.cast("double") / n.cast("double")
    return F.when(n == 0, F.lit(0.0)).otherwise(F.rint(ratio * 100.0) / 100.0)
