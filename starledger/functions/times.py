"""UTC date arithmetic and ISO 8601 parsing and formatting, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    datediff,
    floor,
    lit,
    lpad,
    month,
    pmod,
    regexp_replace,
    replace,
    timestamp_add,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from starledger.functions import ColumnOrName, as_column

_DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"
_STRICT_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
)

# Captures year, month and day, then optional hour, minute, second, fraction and offset. Separators are optional.
_LENIENT_TIMESTAMP_PATTERN = r"^(\d{4})-?(\d\d)-?(\d\d)(?:[T ](\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86400).cast("int"))


def utc_month(instant: ColumnOrName) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(instant), "month")


def epoch_hours(instant: ColumnOrName) -> Column:
    """Return whole hours since the epoch. Subtracting two values counts the hour boundaries crossed."""
    return floor(unix_seconds(instant) / 3600)


def month_index(day: ColumnOrName) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return year(day) * 12 + month(day)


def truncate_to_seconds(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to whole seconds."""
    return timestamp_seconds(unix_seconds(instant))


def run_month(run_date: ColumnOrName) -> Column:
    """Truncate a run date to the first day of its month, which identifies the run."""
    return trunc(run_date, "month")


def age_days(instant: ColumnOrName, as_of: date | Column) -> Column:
    """Return calendar days from a timestamp's UTC date to `as_of`; negative for future dates."""
    return datediff(lit(as_of), utc_date(instant))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a YYYY-MM-DD date, returning null for any other input."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Invalid input returns null."""
    text = as_column(text)
    extended_format = regexp_replace(
        text, _LENIENT_TIMESTAMP_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0$8"
    )
    zero_filled = regexp_replace(extended_format, r"(?<=[T:])(?=[:.])", "00")
    zoned = regexp_replace(zero_filled, r"\.\d+\z", "$0Z")
    return (
        when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text)
        .when(text.rlike(_LENIENT_TIMESTAMP_PATTERN), zoned)
        .try_cast("timestamp")
    )


def format_time(instant: ColumnOrName, *, always_fraction: bool = False) -> Column:
    """Write an instant like 2026-03-04T05:06:07Z, with six fraction digits unless they are all zero."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    datetime_str = timestamp_add("SECOND", unix_seconds(instant), epoch).cast("string")
    micros = pmod(unix_micros(instant), lit(1_000_000))
    fraction = concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    if not always_fraction:
        fraction = when(micros != 0, fraction).otherwise("")
    return concat(replace(datetime_str, lit(" "), lit("T")), fraction, lit("Z"))
