"""Timestamp parsing and ISO 8601 formatting that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted order timestamps: date, 'T' or one space, hh:mm:ss, optional fraction of
# 1 to 6 digits, optional 'Z' or +hh:mm / -hh:mm offset. No offset means UTC.
ORDER_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_HAS_OFFSET = r"(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_DAY = 86_400_000_000


def parse_order_timestamp(text: Column) -> Column:
    """Parse an order timestamp in the accepted forms into an instant; other forms give null.

    Text without an offset is read as UTC whatever the session time zone is, and
    impossible dates or times (2026-02-30, 24:00:00) give null.
    """
    zoned = F.when(text.rlike(_HAS_OFFSET), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ORDER_TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The instant 00:00 UTC of a date."""
    return F.timestamp_micros(F.unix_date(day).cast("bigint") * F.lit(MICROS_PER_DAY))


def iso_utc(ts: Column, offset: str = "") -> Column:
    """Write an instant as ISO 8601 in UTC: yyyy-MM-ddTHH:mm:ss[.ffffff] plus `offset`.

    Six fraction digits are written unless the fraction is zero, when it is left
    out. `offset` is appended as given, for example '+00:00' or ''.
    """
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(MICROS_PER_DAY))
    tod = micros - day * F.lit(MICROS_PER_DAY)
    secs = F.floor(tod / F.lit(1_000_000))
    frac = tod - secs * F.lit(1_000_000)
    clock = F.format_string(
        "%sT%02d:%02d:%02d",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.floor(secs / 3600).cast("int"),
        F.floor((secs % 3600) / 60).cast("int"),
        (secs % 60).cast("int"),
    )
    fraction = F.when(frac == 0, F.lit("")).otherwise(F.format_string(".%06d", frac.cast("int")))
    return F.when(ts.isNotNull(), F.concat(clock, fraction, F.lit(offset)))
