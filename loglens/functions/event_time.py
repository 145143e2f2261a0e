"""Event-time expressions: timestamp text to instants, windows and labels.

All expressions give the same result whatever ``spark.sql.session.timeZone``
is: zone-less text is read as UTC by giving it an explicit ``Z`` before the
parse, and labels are formatted from UTC fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one fixed-width form: YYYY-MM-DDTHH:MM:SS.ffffffZ (27 characters).
FIXED_WIDTH_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}Z$"
# A full date, a time to the minute, second or part of a second, then nothing, Z, or an offset (+09:00, -0530, +09).
_ISO = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[Tt ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]+)?)?"
    r"(?:[zZ]|([+-][0-9]{2})(?::?([0-9]{2}))?)?$"
)


def is_fixed_width(ts: Column) -> Column:
    """True when the text has exactly the fixed-width form."""
    return F.coalesce(ts.rlike(FIXED_WIDTH_PATTERN), F.lit(False))


def fixed_width_seconds(ts: Column) -> Column:
    """Whole-second UTC instant of the first 19 characters of a fixed-width timestamp.

    NULL when the text is not in the fixed-width form or names no real time.
    """
    seconds = F.concat(F.substring(ts, 1, 19), F.lit("Z"))
    parsed = F.try_to_timestamp(seconds, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    return F.when(is_fixed_width(ts), parsed)


def iso_instant_millis(ts: Column) -> Column:
    """ISO-8601 text to an instant truncated to milliseconds; zone-less text is UTC.

    Offsets are honoured.  NULL when the text lacks a full date or a time of day,
    or names no real instant.
    """
    trimmed = F.trim(ts)

    def part(group: int, absent: str) -> Column:
        found = F.regexp_extract(trimmed, _ISO, group)
        return F.when(found == "", F.lit(absent)).otherwise(found)

    rewritten = F.concat(
        part(1, ""), F.lit("T"), part(2, ""), part(3, ":00"), part(4, "+00"), F.lit(":"), part(5, "00")
    )
    plain = F.when(is_fixed_width(trimmed), trimmed).when(trimmed.rlike(_ISO), rewritten)
    instant = plain.try_cast("timestamp")
    return F.timestamp_millis(F.unix_millis(instant))


def epoch_or_rfc3339(value: Column) -> Column:
    """A message-attribute time: all digits is epoch milliseconds, else RFC 3339 text."""
    digits = F.coalesce(value.rlike(r"^[0-9]+$"), F.lit(False))
    return F.when(digits, F.timestamp_millis(value.try_cast("bigint"))).otherwise(iso_instant_millis(value))


def window_start(ts: Column, width_seconds: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``width_seconds`` holding ``ts``.

    Pure arithmetic on epoch microseconds, so it needs no time zone and stays
    inside whole-stage code generation.
    """
    width_us = int(width_seconds) * 1_000_000
    micros = F.unix_micros(ts)
    start = micros - F.pmod(micros, F.lit(width_us))
    return F.timestamp_micros(start)


def _utc_day_and_second(ts: Column) -> tuple[Column, Column]:
    # Days since 1970-01-01 and seconds into that UTC day, by integer arithmetic,
    # so no session time zone (and no daylight-saving gap or overlap) is involved.
    seconds = F.floor(F.unix_micros(ts) / F.lit(1_000_000))
    return F.floor(seconds / F.lit(86_400)), F.pmod(seconds, F.lit(86_400))


def minute_label(start: Column) -> Column:
    """An instant as UTC text ``yyyy-MM-ddTHH:mm:ss`` with no zone suffix."""
    day, second = _utc_day_and_second(start)

    def two(value: Column) -> Column:
        return F.lpad(value.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit("T"),
        two(F.floor(second / 3600)),
        F.lit(":"),
        two(F.floor(F.pmod(second, F.lit(3600)) / 60)),
        F.lit(":"),
        two(F.pmod(second, F.lit(60))),
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    day, _ = _utc_day_and_second(ts)
    return F.date_from_unix_date(day.cast("int"))
