"""Date and time helpers for UTC `timestamp_ntz` values, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    format_string,
    hour,
    lit,
    make_dt_interval,
    minute,
    timestamp_seconds,
    trunc,
    unix_micros,
    weekday,
    window,
)

BUCKET_MINUTES = 15
BUCKET = timedelta(minutes=BUCKET_MINUTES)
HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7
# A filter with more disjoint date ranges than this uses an IN list instead.
MAX_DATE_RANGES = 32
EPOCH = datetime(1970, 1, 1)

# Inclusive start and end dates; None means unbounded.
DateRange = tuple[date | None, date | None]


def as_utc(value: datetime) -> datetime:
    """Convert `value` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def moment(value: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Plain `lit` would apply the system time zone."""
    return lit(as_utc(value).isoformat()).cast("timestamp_ntz")


def calendar_day(value: date) -> Column:
    """Build a date literal. `lit` fails before year 1000, which a bad device clock can report."""
    return lit(value.isoformat()).cast("date")


def date_of(timestamp_col: str) -> Column:
    """Return the timestamp's UTC date."""
    return col(timestamp_col).cast("date")


def week_of(day: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def get_week_start(day: date) -> date:
    """Return the Monday of a Python date's week, matching `week_of`."""
    return day - timedelta(days=day.weekday())


def bucket_window(timestamp_col: str) -> Column:
    """Return the timestamp's 15-minute tumbling window as a (`start`, `end`) struct."""
    return window(timestamp_col, f"{BUCKET_MINUTES} minutes")


def bucket_start(timestamp_col: str) -> Column:
    """Return the start of the timestamp's 15-minute bucket."""
    return bucket_window(timestamp_col)["start"]


def is_late_arrival() -> Column:
    """Check whether an event was ingested at or after the end of its 15-minute bucket."""
    return col("arrived_at") >= bucket_window("time")["end"]


def bucket_end(start_col: str = "ts") -> Column:
    """Return the exclusive end of the bucket starting at `start_col`."""
    return col(start_col) + lit(BUCKET)


def last_closed_bucket(as_of: datetime) -> datetime:
    """Return the start of the latest 15-minute bucket that has ended by `as_of`."""
    as_of = as_utc(as_of)
    return as_of - (as_of - datetime.min) % BUCKET - BUCKET


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return window(timestamp_col, "1 hour")["start"]


def hours_after(day: Column, hours: Column) -> Column:
    """Return the timestamp `hours` after the start of `day`."""
    return day.cast("timestamp_ntz") + make_dt_interval(lit(0), hours)


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def with_zone(timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to `timestamp_ltz`, the only type watermarks accept."""
    return timestamp_seconds((timestamp - moment(EPOCH)).cast("decimal(18, 6)"))


def without_zone(timestamp: Column) -> Column:
    """Convert a `timestamp_ltz` to a UTC `timestamp_ntz`; the inverse of `with_zone`."""
    seconds = unix_micros(timestamp).cast("decimal(19, 0)") / 1_000_000
    return moment(EPOCH) + make_dt_interval(secs=seconds)


def day_of_week(timestamp_col: str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date_of(timestamp_col)) + 1


def time_of_day(timestamp_col: str) -> Column:
    """Format as HH:mm. `date_format` would shift times in the session time zone's DST gap."""
    return format_string("%02d:%02d", hour(timestamp_col), minute(timestamp_col))


def format_report_date(day: str) -> Column:
    """Format a date as dd.MM.yyyy for reports."""
    return date_format(day, "dd.MM.yyyy")


def in_date_range(
    first_day: date | None = None, last_day: date | None = None
) -> Column:
    """Check whether `event_date` is in an inclusive range; None means unbounded."""
    start_filter = (
        col("event_date") >= calendar_day(first_day) if first_day else lit(True)
    )
    end_filter = col("event_date") <= calendar_day(last_day) if last_day else lit(True)
    return start_filter & end_filter


def merge_date_ranges(days: Iterable[date]) -> list[DateRange]:
    """Merge days into contiguous ranges, or one bounding range if over `MAX_DATE_RANGES`."""
    ranges: list[DateRange] = []
    for day in sorted(set(days)):
        is_consecutive = ranges and (day - ranges[-1][1]).days == 1
        ranges.append((ranges.pop()[0] if is_consecutive else day, day))
    return ranges if len(ranges) <= MAX_DATE_RANGES else [(ranges[0][0], ranges[-1][1])]


def in_dates(days: Iterable[date]) -> Column:
    """Match rows on the given days. Ranges let Spark filter the timestamp without a date cast."""
    days = sorted(set(days))
    ranges = merge_date_ranges(days)
    in_ranges = reduce(or_, (in_date_range(*bounds) for bounds in ranges), lit(False))
    has_gaps = sum((last - first).days + 1 for first, last in ranges) > len(days)
    return (
        in_ranges & col("event_date").isin(*map(calendar_day, days))
        if has_gaps
        else in_ranges
    )
