"""String expressions that handle all Unicode whitespace, unlike ``trim``, which only removes spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    # The lookbehind ensures each internal whitespace run is tried only once, keeping matching linear on long strings.
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def matches_stripped(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches a regular expression, ignoring surrounding whitespace."""
    return matches(
        text, rf"{_WHITESPACE_PATTERN}*+(?:{pattern}){_WHITESPACE_PATTERN}*+"
    )


def normalize_text(text: Column | str) -> Column:
    """Strip and lowercase text, returning null if the result is empty."""
    return F.nullif(F.lower(strip(text)), F.lit(""))


def normalize_words(text: Column | str) -> Column:
    """Normalize text like :func:`normalize_text`, also collapsing internal whitespace to single spaces."""
    return F.nullif(
        F.lower(F.trim(F.regexp_replace(text, f"{_WHITESPACE_PATTERN}+", " "))),
        F.lit(""),
    )
