"""Timestamp parsing that never throws and never depends on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 UTC as shippers and newer MySQL servers write it, with an
# optional fraction of 1 to 6 digits: 2024-05-06T13:45:12.123456Z
ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"
# Older MySQL servers: 240506 13:45:12, or 240506  9:05:03 (space-padded hour).
MYSQL_LEGACY = "yyMMdd H:mm:ssX"
# IIS W3C date and time fields joined by one space.
W3C_UTC = "yyyy-MM-dd HH:mm:ssX"


def parse_iso_utc(text: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS[.ffffff]Z`` to a timestamp; null if it does not fit."""
    return F.when(text.endswith("Z"), F.try_to_timestamp(text, F.lit(ISO_UTC)))


def parse_mysql_legacy(text: Column) -> Column:
    """``yyMMdd H:mm:ss`` (hour possibly space-padded) read as UTC; else null."""
    squeezed = F.regexp_replace(text, " +", " ")
    ok = text.rlike(r"^\d{6} +\d{1,2}:\d{2}:\d{2}$")
    return F.when(ok, F.try_to_timestamp(F.concat(squeezed, F.lit("Z")), F.lit(MYSQL_LEGACY)))


def parse_log_time(text: Column) -> Column:
    """A shipper or MySQL server time in either known form; null otherwise."""
    return F.coalesce(parse_iso_utc(text), parse_mysql_legacy(text))


def server_time(date: Column, time: Column) -> Column:
    """IIS ``date`` + space + ``time`` as UTC; null if absent or invalid."""
    return F.try_to_timestamp(F.concat(date, F.lit(" "), time, F.lit("Z")), F.lit(W3C_UTC))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch."""
    return F.unix_seconds(ts)


def floor_time(ts: Column, width_seconds: int) -> Column:
    """Start of the ``width_seconds`` slice holding ``ts``, aligned to the epoch (UTC)."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(width_seconds)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
