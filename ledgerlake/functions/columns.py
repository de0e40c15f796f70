"""Column expressions used across the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.  Time helpers work on epoch values and
therefore give UTC results whatever the session time zone is.
"""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "ts_lit", "date_lit", "utc_date", "utc_day_range", "utc_hour", "utc_hour_start",
    "week_start_monday", "epoch_ms", "ms_between", "norm_token", "lower_trim",
    "blank_to_null", "cost_from_bytes", "strip_decorator", "portable_hash",
    "whole_token", "last_segment", "any_date_between", "local_hour", "TIB", "GIB",
]

TIB = float(2 ** 40)
GIB = float(2 ** 30)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _to_utc(value: str | datetime) -> datetime:
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ts_lit(value: str | datetime) -> Column:
    """A TIMESTAMP literal for an instant given as ISO text or datetime."""
    micros = (_to_utc(value) - _EPOCH) // timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def date_lit(value: str | date) -> Column:
    """A DATE literal."""
    if isinstance(value, str):
        value = date.fromisoformat(value)
    return F.lit(value)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_day_range(ts: Column | str, first: Column, end: Column) -> Column:
    """``first <= utc_date(ts) < end`` written on the raw timestamp, so the
    predicate reaches the Parquet scan (dates are UTC midnights)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    lo = F.timestamp_seconds(F.unix_date(first).cast("bigint") * F.lit(86400))
    hi = F.timestamp_seconds(F.unix_date(end).cast("bigint") * F.lit(86400))
    return (ts >= lo) & (ts < hi)


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")


def utc_hour_start(ts: Column | str) -> Column:
    """Instant truncated to the start of its UTC hour."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def week_start_monday(d: Column | str) -> Column:
    """Monday starting the week of a date (1970-01-01 was a Thursday)."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_sub(d, F.pmod(F.unix_date(d) + F.lit(3), F.lit(7)).cast("int"))


def epoch_ms(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(ts)


def ms_between(start: Column | str, end: Column | str) -> Column:
    """Milliseconds from ``start`` to ``end`` (BIGINT)."""
    return epoch_ms(end) - epoch_ms(start)


def norm_token(c: Column | str) -> Column:
    """Member token normalised: trimmed and upper-cased; blank becomes NULL."""
    c = F.col(c) if isinstance(c, str) else c
    t = F.upper(F.trim(c))
    return F.when(t != F.lit(""), t)


def lower_trim(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(c))


def blank_to_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c != F.lit(""), c)


def cost_from_bytes(bytes_col: Column | str, price_per_tib: float = 6.25) -> Column:
    """On-demand cost of billed bytes at a price per TiB; NULL bytes cost 0."""
    b = F.col(bytes_col) if isinstance(bytes_col, str) else bytes_col
    return F.coalesce(b, F.lit(0)).cast("double") / F.lit(TIB) * F.lit(price_per_tib)


def strip_decorator(c: Column | str) -> Column:
    """Remove a partition ('$...') or snapshot ('@...') decorator from a table id."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(c, r"\$.*$", ""), r"@.*$", "")


def portable_hash(c: Column | str) -> Column:
    """First 15 hex digits of MD5 of the UTF-8 text, as a BIGINT.

    The same value is obtained in any engine that offers MD5, which makes
    hash-based samples repeatable across engines and runs.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.conv(F.substring(F.md5(c), 1, 15), 16, 10).cast("bigint")


def whole_token(list_col: Column | str, token: str) -> Column:
    """True when a space-separated code list holds ``token`` as a whole word
    (case-insensitive); false for NULL lists."""
    c = F.col(list_col) if isinstance(list_col, str) else list_col
    words = F.split(F.lower(F.trim(c)), r"\s+")
    return F.coalesce(F.array_contains(words, F.lit(token.lower())), F.lit(False))


def last_segment(c: Column | str, sep: str = "/") -> Column:
    """Last non-empty segment of a delimited path ('a/b/' and 'a/b' give 'b')."""
    c = F.col(c) if isinstance(c, str) else c
    parts = F.filter(F.split(c, re.escape(sep), -1), lambda x: x != "")
    return F.try_element_at(parts, F.lit(-1))


def any_date_between(dates: Column | str, lo: Column, hi: Column) -> Column:
    """True when any element of a date array lies in [lo, hi]; false
    otherwise, also for NULL or empty arrays (never NULL)."""
    d = F.col(dates) if isinstance(dates, str) else dates
    return F.coalesce(F.exists(d, lambda x: x.between(lo, hi)), F.lit(False))


def local_hour(ts: Column | str, tz: str) -> Column:
    """Hour of day of an instant on the wall clock of zone ``tz``.

    The UTC wall time is rebuilt from epoch arithmetic and then converted,
    so the result does not depend on the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    d = utc_date(ts)
    secs = F.pmod(F.unix_seconds(ts), F.lit(86400))
    utc_wall = F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.floor(secs / 3600).cast("int"),
                                    F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"), F.pmod(secs, F.lit(60)))
    return F.hour(F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)).cast("int")
