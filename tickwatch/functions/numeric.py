"""Numeric column expressions shared by the feature and report jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact decimal type used to hold a double's 15-significant-digit text.
_WIDE_DECIMAL = "decimal(38,18)"
# Integer hundredths of a two-decimal change; wide enough for sums of squares
# over very large market-days.
HUNDREDTHS = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; every other value, null included, passes."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def is_finite(c) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def round_half_away(c, digits: int = 2) -> Column:
    """Round a double as a decimal cast of its 15 significant digits would.

    The value is written with 15 significant digits (``%.14e``), read back as
    an exact decimal and rounded half away from zero.  This matches rounding
    a double through a database's double-to-numeric cast: a move from 8.00 to
    9.01 computes as 12.624999999999996 and gives 12.63, where rounding the
    double directly gives 12.62.  Null, NaN and infinities give null, and the
    result is never negative zero.
    """
    c = _col(c)
    text = F.format_string("%.14e", c)
    rounded = F.round(text.cast(_WIDE_DECIMAL), digits).cast("double")
    return F.when(is_finite(c), rounded + F.lit(0.0))


def safe_divide(numerator, denominator) -> Column:
    """``numerator / denominator``, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator), F.nullif(_col(denominator), F.lit(0)))


def to_hundredths(c) -> Column:
    """A two-decimal double as exact integer hundredths."""
    return F.round(_col(c).cast("decimal(38,2)") * 100, 0).cast(HUNDREDTHS)
