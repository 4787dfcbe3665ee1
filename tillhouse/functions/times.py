"""The spellings of time used in raw files and their paths. Sessions run in UTC, so all of them are UTC."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_STAMP_FORMAT = "yyyy-MM-dd'T'HHmmss'Z'"
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def timestamp_literal(moment: datetime) -> Column:
    """A timestamp literal. A time without a zone is taken as UTC, whatever the machine's zone is."""
    return F.lit(to_utc(moment))


def to_utc(moment: datetime) -> datetime:
    """The same moment with the UTC zone; a time without a zone is taken as UTC."""
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def run_stamp(time: Column) -> Column:
    """A run's start as it stands in paths, like 2026-01-15T000743Z."""
    return F.date_format(time, RUN_STAMP_FORMAT)


def format_run_stamp(moment: datetime) -> str:
    """``run_stamp`` for a time that is known before the job starts."""
    return f"{to_utc(moment):%Y-%m-%dT%H%M%SZ}"


def format_iso_timestamp(time: Column, suffix: str = "") -> Column:
    """ISO-8601 with six fraction digits, like 2024-03-01T10:00:00.000000, followed by ``suffix``."""
    return F.concat(F.date_format(time, ISO_FORMAT), F.lit(suffix))


def truncate_to_month(date_or_time: Column | str) -> Column:
    """The first day of the month."""
    return F.trunc(date_or_time, "month")
