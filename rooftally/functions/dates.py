"""Date expressions for ``timestamp_ntz`` columns, independent of the session time zone.

Years have four digits, so any table keyed only by month has at most 120,000 rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def year_month(column: str) -> Column:
    """Format a date column as ``YYYY-MM``."""
    return F.substring(F.col(column).cast("date").cast("string"), 1, 7)


def date_to_month_index(date: Column | str) -> Column:
    """Convert a date to a month index in which consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def parse_month_index(month: str) -> int:
    """Parse a ``YYYY-MM`` or ``YYYYMM`` string into a month index."""
    return int(month[:4]) * 12 + int(month[-2:]) - 1


def parse_month_index_column(column: str) -> Column:
    """Parse a column of month strings into month indexes, like :func:`parse_month_index`."""
    return F.expr(f"int(left({column}, 4)) * 12 + int(right({column}, 2)) - 1")


def format_month_index(month_index: Column, separator: str = "-") -> Column:
    """Format a month index as ``YYYY<separator>MM``."""
    return F.format_string(
        f"%04d{separator}%02d", F.floor(month_index / 12), month_index % 12 + 1
    )


def date_to_day_index(column: str) -> Column:
    """Convert a date to days since the Unix epoch, ignoring the time of day."""
    return F.unix_date(F.col(column).cast("date"))


def elapsed_days(start: str, end: str) -> Column:
    """Return the days elapsed from ``start`` to ``end``, rounded down (minus six hours gives -1)."""
    seconds = (F.col(end) - F.col(start)).cast("long")
    return F.floor(seconds / _SECONDS_PER_DAY)
