"""UTC date and timestamp expressions that are independent of the session time zone."""

import re
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)
DAY = timedelta(days=1)

_ISO_TIMESTAMP = r"\A(?!0000)\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?\z"
# Supported date format fields, with the default used when a format omits one.
_FORMAT_FIELD_DEFAULTS = {
    "Y": "0000",
    "m": "01",
    "d": "01",
    "H": "00",
    "M": "00",
    "S": "00",
}


def timestamp_literal(value: datetime | None) -> Column:
    """Return a timestamp literal for a timezone-aware ``datetime``, or null for None."""
    micros = None if value is None else (value - EPOCH) // MICROSECOND
    return F.timestamp_micros(F.lit(micros).cast("long"))


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by an exact duration. Unlike adding an interval, this ignores DST."""
    return F.timestamp_micros(F.unix_micros(timestamp) + duration // MICROSECOND)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return a timestamp's bucket index since the Unix epoch; ``width`` must be whole seconds."""
    return F.floor(F.unix_seconds(timestamp) / width.total_seconds())


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def utc_midnight(date: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_micros(F.unix_date(date).cast("long") * (DAY // MICROSECOND))


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 string as a timestamp, returning null for other formats or invalid values.

    The time defaults to midnight and the zone to UTC. Fractional seconds are truncated to
    microseconds. The format is validated first because Spark's cast also accepts strings such as
    ``2025-02``.
    """
    text = F.trim(text)
    utc_suffix = (
        F.when(F.length(text) == len("YYYY-MM-DD"), "T00:00:00Z")
        .when(text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-"), "")
        .otherwise("Z")
    )
    return F.when(
        text.rlike(_ISO_TIMESTAMP), F.concat(text, utc_suffix).try_cast("timestamp")
    )


def parse_layout(text: Column, fmt: str) -> Column:
    """Text in a layout such as ``%d/%m/%Y %H:%M`` as a UTC timestamp, or null if it does not fit.

    The fields are ``%Y``, which is required, ``%m``, ``%d``, ``%H``, ``%M`` and ``%S``, each with
    all its digits. The text is rearranged into ISO form, so the same times count as impossible.
    """
    fields = re.findall("%(.?)", fmt)
    if "Y" not in fields or len(set(fields) & _FORMAT_FIELD_DEFAULTS.keys()) < len(
        fields
    ):
        raise ValueError(
            f"The layout {fmt!r} needs %Y and may have %m %d %H %M %S, once each"
        )
    pattern = rf"\A{re.escape(fmt)}\z"
    parts = dict(_FORMAT_FIELD_DEFAULTS)
    for name in fields:
        pattern = pattern.replace(f"%{name}", f"(?<{name}>[0-9]{{{len(parts[name])}}})")
        parts[name] = f"${{{name}}}"
    iso_replacement = "{Y}-{m}-{d}T{H}:{M}:{S}".format(**parts)
    return parse_timestamp(F.regexp_replace(F.trim(text), pattern, iso_replacement))


def as_utc(
    column: Column, data_type: DataType, fallback_formats: Sequence[str] = ()
) -> Column:
    """Convert a timestamp, timestamp_ntz, date or string column to a UTC timestamp.

    Strings are parsed as ISO 8601 first, then with each of ``fallback_formats`` in order.
    """
    if isinstance(data_type, TimestampType):
        return column
    if isinstance(data_type, TimestampNTZType):
        since_epoch = column - F.lit("1970-01-01").cast("timestamp_ntz")
        return F.timestamp_seconds(since_epoch.cast("decimal(18,6)"))
    if isinstance(data_type, DateType):
        return utc_midnight(column)
    text = column.cast("string")
    return F.coalesce(
        parse_timestamp(text), *(parse_layout(text, fmt) for fmt in fallback_formats)
    )


def is_after(column: Column, data_type: DataType, cutoff: datetime) -> Column:
    """Express ``as_utc(column) > cutoff`` in the column's native type for predicate pushdown."""
    naive_cutoff = cutoff.astimezone(UTC).replace(tzinfo=None)
    if isinstance(data_type, TimestampNTZType | DateType):
        return column > F.lit(naive_cutoff.isoformat()).cast(data_type)
    return as_utc(column, data_type) > timestamp_literal(cutoff)
