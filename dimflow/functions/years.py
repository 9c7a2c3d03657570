"""Calendar rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

IS_LEAP_YEAR = "year % 400 = 0 OR (year % 4 = 0 AND year % 100 != 0)"


def is_leap_year() -> Column:
    """Check whether `year` is a Gregorian leap year, even outside the supported date range. Null for a null year."""
    return F.expr(IS_LEAP_YEAR)
