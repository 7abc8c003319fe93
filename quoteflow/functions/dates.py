"""Date handling for vendor date text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts the vendors use, tried in this order.
OBS_DATE_FORMATS = ("yyyy-MM-dd", "yyyyMMdd", "yyyy/MM/dd")


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c) -> Column:
    """``yyyy-MM-dd`` text to a date; any other form gives NULL."""
    text = _col(c)
    return F.when(
        text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd")
    )


def parse_obs_date(c) -> Column:
    """Date text in any of the vendor layouts to a date, else NULL.

    Each layout is gated by its exact shape so that, for example,
    ``20240102`` is never half-read by a looser pattern.
    """
    text = _col(c)
    return (
        F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
        .when(text.rlike(r"^\d{8}$"), F.try_to_date(text, "yyyyMMdd"))
        .when(text.rlike(r"^\d{4}/\d{2}/\d{2}$"), F.try_to_date(text, "yyyy/MM/dd"))
    )


def year_prefix(c) -> Column:
    """Calendar year as the first four characters of the raw text.

    The date is not parsed, so ``20200301`` and ``2020/03/01`` both give
    2020; a prefix that is not four digits gives NULL.
    """
    head = F.substring(_col(c), 1, 4)
    return F.when(head.rlike(r"^\d{4}$"), head.try_cast("int"))
