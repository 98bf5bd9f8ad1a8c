"""Date and timestamp parsing. All results are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_dt_interval,
    regexp_extract,
    trunc,
    when,
)

_DATE_REGEX = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_REGEX = r"[ T][0-9]{2}:[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?"
_TIMEZONE_REGEX = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"

DATE_PATTERN = rf"\A{_DATE_REGEX}\z"
LOCAL_TIMESTAMP_PATTERN = rf"\A{_DATE_REGEX}{_TIME_REGEX}\z"
EPOCH_PATTERN = r"\A[0-9]{1,10}\z"
_WALL_CLOCK_PATTERN = rf"\A{_DATE_REGEX}(?:\z|{_TIME_REGEX}(?={_TIMEZONE_REGEX}?\z))"


def parse_iso_date(text: Column) -> Column:
    """Parse a `YYYY-MM-DD` date, returning null for other formats and invalid dates."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_local_timestamp(text: Column) -> Column:
    """Parse `YYYY-MM-DD HH:MM:SS[.fraction]` with a space or T separator, returning null for anything else."""
    return when(text.rlike(LOCAL_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_event_time(text: Column) -> Column:
    """Parse a partner event time from a date, a local or zoned ISO timestamp, or UTC epoch seconds.

    Any other input returns null. Time zone offsets are dropped rather than applied, so an order keeps
    the partner's local date.
    """
    epoch_ts = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + make_dt_interval(
        secs=text.try_cast("bigint")
    )
    local_ts = regexp_extract(text, _WALL_CLOCK_PATTERN, 0).try_cast("timestamp_ntz")
    return when(text.rlike(EPOCH_PATTERN), epoch_ts).otherwise(local_ts)


def classify_time_format(text: Column, parsed_ts: Column) -> Column:
    """Classify `text` as missing, unreadable, epoch, date, local or zoned, given its `parse_event_time` result."""
    return (
        when(text.isNull(), "missing")
        .when(parsed_ts.isNull(), "unreadable")
        .when(text.rlike(EPOCH_PATTERN), "epoch")
        .when(text.rlike(DATE_PATTERN), "date")
        .when(text.rlike(LOCAL_TIMESTAMP_PATTERN), "local")
        .otherwise("zoned")
    )


def truncate_to_day(time_col: str) -> Column:
    """Return the date part of a `timestamp_ntz` column."""
    return col(time_col).cast("date")


def truncate_to_month(date_col: str) -> Column:
    """Truncate a date column to the first day of the month."""
    return trunc(date_col, "month")


def is_in_dates(time_col: str, dates: Iterable[date]) -> Column:
    """Check whether a date or `timestamp_ntz` column falls on one of `dates`.

    Built as a single SQL expression, because `isin` makes several JVM calls per date and there can be hundreds.
    """
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return (
        expr(f"date(`{time_col}`) IN ({date_literals})")
        if date_literals
        else lit(False)
    )
