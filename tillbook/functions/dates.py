"""Date arithmetic, parsing and formatting, independent of the session time zone."""

import calendar
import re
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date format patterns, keyed by where they are used.
DATE_FORMATS = {
    "lodge_ref": "MMddyyyy",
    "file_name": "ddMMyyyy",
    "bank_header": "ddMMyy",
    "report": "dd-MMM-yyyy",
    "dispatch": "dd MMM yyyy",
}

_MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()


def format_day(day: Column, format_name: str) -> Column:
    """Format a date using the `DATE_FORMATS` pattern for `format_name`."""
    return F.date_format(day, DATE_FORMATS[format_name])


def parse_day(text: str) -> date:
    """Parse a date such as `4-Apr-2018`, regardless of case or locale."""
    match = re.fullmatch(
        rf"([0-9]{{1,2}})-({'|'.join(_MONTHS)})-([0-9]{{4}})", text.lower()
    )
    if not match:
        raise ValueError(f"{text!r} is not a day such as 04-Apr-2018")
    day, month, year = match.groups()
    return date(int(year), _MONTHS.index(month) + 1, int(day))


def timestamp_ntz_lit(value: datetime | None) -> Column:
    """Return a wall-clock time as a `timestamp_ntz` literal."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def start_of_day(day: date) -> datetime:
    """Return midnight at the start of `day`."""
    return datetime.combine(day, time.min)


def day_of(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a timestamp or date column to the first day of the month."""
    return F.trunc(day_of(column), "month")


def within_days(column: str, start_date: date, end_date: date) -> Column:
    """Build an inclusive date range filter on a timestamp that allows Parquet predicate pushdown."""
    end_ts = start_of_day(end_date + timedelta(days=1))
    return (F.col(column) >= timestamp_ntz_lit(start_of_day(start_date))) & (
        F.col(column) < timestamp_ntz_lit(end_ts)
    )


def is_month_end(day: date) -> bool:
    return day.day == calendar.monthrange(day.year, day.month)[1]
