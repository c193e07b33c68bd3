"""Lenient parsers that return null for malformed numbers and dates instead of failing the job.

A plain cast is too permissive (it accepts ``12d``, ``NaN`` and ``2024-03``), so the format is validated first.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rooftally.functions.text import matches, matches_stripped, strip

INTEGER_PATTERN = r"[+-]?+[0-9]++"
NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2})?+"


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # x mod infinity is x for finite x and NaN otherwise; unlike a comparison it evaluates x once.
    return F.nanvl(number % math.inf, F.lit(None))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal as a double. Sign, fraction, exponent and surrounding whitespace are optional."""
    return finite_or_null(_strip_if_matches(text, NUMBER_PATTERN).cast("double"))


def parse_date(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date with an optional time of day as ``timestamp_ntz``.

    ``formats`` are fallback Spark datetime patterns, tried in order if ISO parsing fails.
    """
    iso_timestamp = _strip_if_matches(text, DATE_PATTERN).try_cast("timestamp_ntz")
    fallbacks = (
        F.try_to_timestamp(strip(text), F.lit(fmt)).cast("timestamp_ntz")
        for fmt in formats
    )
    return F.coalesce(iso_timestamp, *fallbacks)


def _strip_if_matches(text: Column, pattern: str) -> Column:
    """Return the stripped text if it matches, otherwise null. Most values are unpadded and take the fast path."""
    return F.when(matches(text, pattern), text).when(
        matches_stripped(text, pattern), strip(text)
    )
