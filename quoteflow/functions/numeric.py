"""Number parsing and repeatable means.

Vendor numbers arrive as text.  ``to_number`` is the single conversion rule
used everywhere: trim spaces, convert plain decimal or exponent notation to
double, and treat anything else (``-``, empty text, ``NaN``, ``Infinity``,
``5d``) as missing.  ``try_cast`` keeps the rule independent of the session's
ANSI setting.

Means are summed as decimals rather than doubles.  A double sum depends on
the order in which partitions combine, so the same data could give answers
one unit apart in the last place, and a value rounded to two places could
flip at a half-way point.  A decimal sum is exact for the vendor's
fixed-point values whatever the partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal used to sum vendor values exactly: 16 integer and 8 fractional digits.
SUM_DECIMAL = "decimal(24,8)"

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def to_number(c) -> Column:
    """Vendor text to double; whatever is not a finite number becomes NULL."""
    text = F.trim(_col(c))
    v = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(F.abs(v) < float("inf"), v)


def to_summable(c) -> Column:
    """``c`` as the decimal it is summed as; a value too large for that is an error.

    Leaving it out instead would count a value that is missing from the sum.
    """
    v = _col(c)
    fitting = v.try_cast(SUM_DECIMAL)
    too_large = F.raise_error(F.concat(F.lit("value too large to sum: "), v.cast("string")))
    return F.when(v.isNull() | fitting.isNotNull(), fitting).otherwise(too_large.cast(SUM_DECIMAL))


def exact_mean(c) -> Column:
    """Mean of the non-NULL values of ``c`` (an aggregate), not rounded.

    The sum is exact; the result is that sum as a double divided by the count.
    NULL when there is no value.
    """
    v = _col(c)
    return F.try_divide(F.sum(to_summable(v)).cast("double"), F.count(v))


def exact_mean_rounded(c, scale: int = 2) -> Column:
    """Mean of the non-NULL values of ``c`` rounded half away from zero.

    Sum and division stay in decimal arithmetic, so the rounding decision is
    taken on the exact mean rather than on a binary approximation of it.
    """
    v = _col(c)
    mean = F.try_divide(F.sum(to_summable(v)), F.count(v).cast("decimal(20,0)"))
    return F.round(mean, scale).cast("double")


def day_return_pct(open_col="open", close_col="close") -> Column:
    """Same-day return in percent, ``(close - open) / open * 100`` to 2 places.

    NULL when ``open`` is zero or either operand is NULL.
    """
    o, c = _col(open_col), _col(close_col)
    return F.round(F.try_divide(c - o, o) * F.lit(100.0), 2)


def exact_change_pct(from_col, to_col) -> Column:
    """Change in percent, rounded to 2 places half away from zero on the exact quotient.

    Operands count to 6 decimals.  NULL when the first is zero or either is NULL.
    """
    a, b = (_col(c).cast("decimal(20,6)") for c in (from_col, to_col))
    return F.round(F.try_divide((b - a) * F.lit(100), a), 2).cast("double")
