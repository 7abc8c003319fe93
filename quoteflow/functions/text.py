"""Numbers written into report text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING = "n/a"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def format_value(c, scale: int = 2) -> Column:
    """A double as plain digits with ``scale`` decimals, or ``n/a`` if NULL.

    Going through a decimal avoids exponent forms such as ``1.2345E10``.
    """
    v = _col(c)
    return F.coalesce(v.try_cast(f"decimal(38,{scale})").cast("string"), F.lit(MISSING))


def format_count(c) -> Column:
    """An integer count as text, ``n/a`` if NULL."""
    return F.coalesce(_col(c).cast("string"), F.lit(MISSING))
