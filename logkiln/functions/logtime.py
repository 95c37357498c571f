"""Log time parsing and RFC 3339 rendering, independent of the session time zone.

A log time reads ``dd/MMM/yyyy:HH:mm:ss +hhmm`` (English month abbreviation, any
case). It yields three values, because a Spark TIMESTAMP does not keep an offset:

- ``local_ts`` (TIMESTAMP_NTZ): the wall clock as written;
- ``tz_offset_min`` (INT): the written offset in minutes (``+0530`` is 330);
- ``ts`` (TIMESTAMP): the instant, wall clock minus offset.

All three come from integer arithmetic on the written fields, never from a
conversion through the session time zone, and an invalid time gives NULL without
raising under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations, January to December, as written in log times.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
CLF_MONTHS = [m.capitalize() for m in MONTHS]

# The shape of a log time with each field in its range; a day may still be too late for its month.
_TIME_PATTERN = (
    r"^[0-3][0-9]/(?i:" + "|".join(MONTHS) + r")/(?!0000)[0-9]{4}"
    r":(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9] [+-](?:[01][0-9]|2[0-3])[0-5][0-9]\z"
)


def raw_log_time(tok3: Column, tok4: Column) -> Column:
    """Tokens 3 and 4 joined by one space with '[' and ']' trimmed from both ends.

    A line may end after token 3, and token 4 then counts as empty.
    """
    return F.when(tok3.isNotNull(), F.btrim(F.concat(tok3, F.lit(" "), F.coalesce(tok4, F.lit(""))), F.lit("[]")))


def clock_seconds(clock: Column) -> Column:
    """Unix seconds at which a clock in UTC shows ``yyyy-MM-ddTHH:mm:ss``; NULL for no real time."""
    return F.unix_seconds(F.concat(clock, F.lit("Z")).try_cast("timestamp"))


def log_time_fields(raw: Column) -> dict[str, Column]:
    """``ts``, ``local_ts`` and ``tz_offset_min`` of a raw log time; all NULL if it is invalid."""
    place = F.instr(F.lit(" ".join(MONTHS)), F.lower(F.substring(raw, 4, 3)))
    # the names start four characters apart, and so do the numbers
    month = F.substring(F.lit("  ".join(f"{m:02d}" for m in range(1, 13))), place, F.lit(2))
    clock = F.when(
        raw.rlike(_TIME_PATTERN),
        F.concat(F.substring(raw, 8, 4), F.lit("-"), month, F.lit("-"), F.substring(raw, 1, 2),
                 F.lit("T"), F.substring(raw, 13, 8)),
    )
    # the casts give NULL for a day that its month does not have
    local_ts = clock.try_cast("timestamp_ntz")
    # read off the wall clock, which is much faster than parsing the text again with a time zone
    seconds = F.unix_date(local_ts.cast("date")).cast("bigint") * 86400 + F.hour(local_ts) * 3600 + F.minute(local_ts) * 60 + F.second(local_ts)
    hhmm = F.substring(raw, 22, 5).try_cast("int")
    offset = hhmm - (hhmm / 100).cast("int") * 40
    return {
        "ts": F.timestamp_seconds(seconds - offset * 60),
        "local_ts": local_ts,
        "tz_offset_min": F.when(local_ts.isNotNull(), offset),
    }


def parse_log_time(raw: Column) -> Column:
    """A struct ``(ts, local_ts, tz_offset_min)`` for a raw log time; NULL fields if invalid."""
    return F.struct(*[field.alias(name) for name, field in log_time_fields(raw).items()])


def truncate_local(local_ts: Column, by: str) -> Column:
    """Start of the second (``none``), ``hour`` or ``day`` of a wall-clock time.

    Built with ``make_timestamp_ntz`` from the fields, so no time zone is involved.
    """
    if by == "none":
        return local_ts
    if by == "hour":
        return F.make_timestamp_ntz(
            F.year(local_ts), F.month(local_ts), F.dayofmonth(local_ts), F.hour(local_ts), F.lit(0), F.lit(0)
        )
    if by == "day":
        return F.make_timestamp_ntz(
            F.year(local_ts), F.month(local_ts), F.dayofmonth(local_ts), F.lit(0), F.lit(0), F.lit(0)
        )
    raise ValueError(f"bucket must be 'none', 'hour' or 'day', not {by!r}")


def offset_text(tz_offset_min: Column) -> Column:
    """RFC 3339 offset: ``Z`` for zero, else ``+HH:MM`` or ``-HH:MM``."""
    mag = F.abs(tz_offset_min)
    return F.when(tz_offset_min == 0, F.lit("Z")).otherwise(
        F.format_string(
            "%s%02d:%02d",
            F.when(tz_offset_min < 0, F.lit("-")).otherwise(F.lit("+")),
            (mag / 60).cast("int"),
            mag % 60,
        )
    )


def local_text(local_ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` of a wall-clock time, read field by field."""
    return F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d",
        F.year(local_ts),
        F.month(local_ts),
        F.dayofmonth(local_ts),
        F.hour(local_ts),
        F.minute(local_ts),
        F.second(local_ts),
    )


def rfc3339(local_ts: Column, tz_offset_min: Column) -> Column:
    """A wall-clock time and its offset as RFC 3339 text, e.g. ``2025-03-03T13:48:09-05:00``."""
    return F.when(local_ts.isNotNull(), F.concat(local_text(local_ts), offset_text(tz_offset_min)))


def instant_to_local(ts: Column, tz_offset_min: Column) -> Column:
    """The wall clock (TIMESTAMP_NTZ) of instant ``ts`` under a fixed offset, zone-free."""
    secs = F.unix_seconds(ts) + tz_offset_min.cast("bigint") * 60
    days = F.floor(secs / 86400)
    rem = secs - days * 86400
    date = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    return F.make_timestamp_ntz(
        F.year(date), F.month(date), F.dayofmonth(date),
        (rem / 3600).cast("int"), ((rem % 3600) / 60).cast("int"), (rem % 60).cast("int"),
    )


def clf_time(local_ts: Column, tz_offset_min: Column) -> Column:
    """Combined-log-format time ``dd/MMM/yyyy:HH:mm:ss +hhmm`` of a wall clock and offset."""
    months = F.array(*[F.lit(m) for m in CLF_MONTHS])
    mag = F.abs(tz_offset_min)
    return F.format_string(
        "%02d/%s/%04d:%02d:%02d:%02d %s%02d%02d",
        F.dayofmonth(local_ts),
        F.element_at(months, F.month(local_ts)),
        F.year(local_ts),
        F.hour(local_ts),
        F.minute(local_ts),
        F.second(local_ts),
        F.when(tz_offset_min < 0, F.lit("-")).otherwise(F.lit("+")),
        (mag / 60).cast("int"),
        mag % 60,
    )


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_floor(ts: Column, seconds: int) -> Column:
    """An instant truncated to a UTC multiple of ``seconds`` (60 a minute, 3600 an hour)."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))
