"""Parse untrusted strings into typed values. Invalid input becomes null and never fails a job.

Spark's casts are more permissive than the source formats ("2024" is a timestamp, "1d" a double), so each value is
validated against a regex before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.schemas import DOUBLE, LONG, MONEY, TEXT

DATE = r"(?!0000)\d{4}-\d\d-\d\d"
TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
EXPONENT_PATTERN = r"(?:[eE][+-]?\d++)"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 date or datetime (T or space separator). Time defaults to midnight and offset to UTC."""
    timestamp_pattern = (
        rf"\A{DATE}(?:[T ]\d\d:\d\d:\d\d(?:\.\d++)?{TIMEZONE_PATTERN}?)?\z"
    )
    no_seconds_pattern = rf"\A({DATE}[T ]\d\d:\d\d)({TIMEZONE_PATTERN}?)\z"
    valid_text = F.when(text.rlike(timestamp_pattern), text).when(
        text.rlike(no_seconds_pattern),
        F.regexp_replace(text, no_seconds_pattern, "$1:00$2"),
    )
    return F.try_to_timestamp(valid_text)


def parse_money(text: Column) -> Column:
    """Parse a decimal with optional space padding and exponent, rounding half away from zero to cents."""
    # Range-check scientific notation as a double first: expanding "1e-999999999" digit by digit would stall the task.
    magnitude = F.abs(text.try_cast(DOUBLE))
    bounded_text = F.when(magnitude < 0.001, "0").when(magnitude < 1e17, text)
    valid_text = F.when(text.rlike(rf"\A *{DECIMAL_PATTERN} *\z"), text).when(
        text.rlike(rf"\A *{DECIMAL_PATTERN}{EXPONENT_PATTERN} *\z"), bounded_text
    )
    return valid_text.try_cast(MONEY)


def parse_long(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer."""
    return F.when(text.rlike(r"\A[+-]?\d++\z"), text).try_cast(LONG)


def parse_double(text: Column) -> Column:
    """Parse a decimal number with an optional exponent. Special values such as "NaN" become null."""
    return F.when(
        text.rlike(rf"\A{DECIMAL_PATTERN}{EXPONENT_PATTERN}?\z"), text
    ).try_cast(DOUBLE)


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as ``data_type``, which must be one of the types used in the raw schemas."""
    if data_type == TEXT:
        return text
    return {LONG: parse_long, DOUBLE: parse_double}[data_type](text)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only whitespace."""
    return F.ltrim(text, F.lit(" \t\n\r\f\v")) == ""
