"""Scalar Column expressions used across cleaning, indicators and audits.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.  Casts are lenient (``try_cast``) because the session runs with
ANSI mode on, where a plain cast of a bad value fails the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a whole number after trimming: optional sign, digits.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
# Text accepted as a plain decimal after trimming: optional sign, digits with at
# most one point, optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_int(c: str | Column) -> Column:
    """Whole number from text with surrounding blanks removed, else NULL."""
    t = F.trim(col(c).cast("string"))
    return F.when(t.rlike(WHOLE_NUMBER), t.try_cast("long"))


def safe_double(c: str | Column) -> Column:
    """Plain decimal (point separator) from text, else NULL."""
    t = F.trim(col(c).cast("string"))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def decimal_comma(c: str | Column) -> Column:
    """Spreadsheet number: every comma becomes a point, then a lenient decimal parse.

    '71,9' and ' 71.9 ' give 71.9; thousands separators ('1.234,5'), symbols
    ('> 80', '80%'), '-', 'n/d', 'NaN' and blanks give NULL.
    """
    return safe_double(F.replace(col(c).cast("string"), F.lit(","), F.lit(".")))


def as_code(c: str | Column) -> Column:
    """A numeric code rendered as decimal text."""
    return col(c).cast("string")


def as_long(c: str | Column) -> Column:
    return col(c).try_cast("long")


def as_double(c: str | Column) -> Column:
    return col(c).try_cast("double")


def default(c: str | Column, *fallbacks) -> Column:
    """First non-NULL of the column and its fallbacks (columns or literals)."""
    return F.coalesce(col(c), *[f if isinstance(f, Column) else F.lit(f) for f in fallbacks])


def round_to(c: str | Column, digits: int) -> Column:
    """Round a double to ``digits`` places, halves away from zero.

    Scaling first and rounding the scaled binary value keeps the result
    identical to ``round(x * 10^d) / 10^d`` in other engines; rounding the decimal
    rendering of the double (Spark's ``round(x, d)``) would differ on values such
    as 1.005.
    """
    scale = float(10 ** digits)
    return F.round(col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def delta(a: str | Column, b: str | Column, digits: int = 2) -> Column:
    """a - b rounded; NULL if either side is NULL."""
    return round_to(col(a) - col(b), digits)


def reached(actual: str | Column, target: str | Column) -> Column:
    """Three-valued: NULL if an input is missing, else actual >= target (unrounded)."""
    return col(actual) >= col(target)


def ratio(num: str | Column, den: str | Column, digits: int = 2) -> Column:
    """num / den rounded, NULL unless the denominator is positive."""
    return F.when(col(den) > 0, round_to(F.try_divide(col(num), col(den)), digits))


def percent(num: str | Column, den: str | Column, digits: int = 2) -> Column:
    """100 * num / den rounded; NULL for a zero or NULL denominator."""
    return round_to(F.try_divide(col(num).cast("double"), col(den).cast("double")) * F.lit(100.0), digits)


def differs(a: str | Column, b: str | Column, tol: float) -> Column:
    """True when the two values differ by more than an absolute tolerance."""
    return F.abs(col(a) - col(b)) > F.lit(tol)


def label_like(c: str | Column, pattern: str) -> Column:
    """Case-insensitive LIKE on a label (the label is upper-cased first)."""
    return F.upper(col(c)).like(pattern)
