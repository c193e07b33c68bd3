"""Arithmetic and boolean expressions that handle nulls and zeros safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_false(condition: Column) -> Column:
    """Coalesce a null condition to false, so that negating it keeps rows with missing values."""
    return F.coalesce(condition, F.lit(False))


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return F.when(F.col(denominator) > 0, F.try_divide(numerator, denominator))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage (0 to 100) of ``total``, or null if ``total`` is zero."""
    return F.try_divide(F.try_multiply(part, F.lit(100.0)), total)


def positive_or_null(column: str) -> Column:
    """Return the column's value if it is positive, otherwise null."""
    value = F.col(column)
    return F.when(value > 0, value)
