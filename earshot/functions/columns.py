"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Timestamps are kept as the exported text; only the hour of
day and validation need a parsed instant.
"""

from __future__ import annotations

import re
from pyspark.sql import Column
from pyspark.sql import functions as F

# Dayparts in tie-break order: hours 0-5, 6-11, 12-17 and 18-23.
DAYPARTS = ("night", "morning", "afternoon", "evening")

MS_PER_MINUTE = 60000

# An ISO-like play timestamp: a date, then optionally "T" or a space and a
# time (seconds and fraction optional), then optionally "Z" or "+HH:MM".
TS_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$"
)

_MONTH_RE = re.compile(r"^\d{4}-(0[1-9]|1[0-2])$")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _field(c: Column, pos: int, length: int) -> Column:
    return F.substring(c, pos, length).try_cast("int")


def epoch_seconds(ts: str | Column) -> Column:
    """UTC seconds since 1970 of a timestamp text, or null if it does not parse.

    One regular-expression check validates the layout; the fields are then
    read by position and combined arithmetically, so no time-zone object is
    built per row. Impossible dates such as day 32 give null.
    """
    c = col(ts)
    has_time = F.length(c) > 10
    hour = F.when(has_time, _field(c, 12, 2)).otherwise(F.lit(0))
    minute = F.when(has_time, _field(c, 15, 2)).otherwise(F.lit(0))
    second = F.when(F.substring(c, 17, 1) == ":", _field(c, 18, 2)).otherwise(F.lit(0))
    tail = F.substring(c, -6, 6)
    sign = F.substring(tail, 1, 1)
    offset = F.when(has_time & sign.isin("+", "-"),
                    (_field(tail, 2, 2) * 60 + _field(tail, 5, 2)) * F.when(sign == "-", -1).otherwise(1)
                    ).otherwise(F.lit(0))
    local = F.try_make_timestamp_ntz(_field(c, 1, 4), _field(c, 6, 2), _field(c, 9, 2), hour, minute,
                                     second.cast("decimal(16,6)"))
    seconds = (F.unix_date(local.cast("date")).cast("bigint") * 86400 + hour * 3600 + minute * 60 + second
               - offset * 60)
    # make_timestamp reads second 60 as the next minute; a clock never shows it.
    return F.when(c.rlike(TS_PATTERN) & local.isNotNull() & (second < 60), seconds)


def parse_instant(ts: str | Column) -> Column:
    """The instant a timestamp text names, or null if it does not parse.

    A missing offset means UTC; a bare date is midnight. Fractions of a
    second are kept to the microsecond.
    """
    c = col(ts)
    digits = F.regexp_extract(c, r"^.{19}\.(\d+)", 1)
    micros = F.coalesce(F.rpad(F.substring(digits, 1, 6), 6, "0").try_cast("bigint"), F.lit(0).cast("bigint"))
    return F.timestamp_micros(epoch_seconds(c) * 1_000_000 + F.when(digits != "", micros).otherwise(0))


def hour_of_seconds(seconds: Column) -> Column:
    return F.pmod(F.floor(seconds / 3600), F.lit(24)).cast("int")


def utc_hour(ts: str | Column) -> Column:
    """UTC hour of day of a timestamp text, null if it does not parse."""
    return hour_of_seconds(epoch_seconds(ts))


def daypart(hour: str | Column) -> Column:
    h = col(hour)
    return (
        F.when(h.isNull(), F.lit(None).cast("string"))
        .when(h < 6, F.lit("night"))
        .when(h < 12, F.lit("morning"))
        .when(h < 18, F.lit("afternoon"))
        .otherwise(F.lit("evening"))
    )


def text_year(ts: str | Column) -> Column:
    """Year as the first four characters of the text (shorter text whole)."""
    return F.substring(col(ts), 1, 4)


def text_month(ts: str | Column) -> Column:
    """`YYYY-MM` as the first seven characters of the text."""
    return F.substring(col(ts), 1, 7)


def month_of_year(ts: str | Column) -> Column:
    return F.substring(col(ts), 6, 2)


def whole_minutes(ms: str | Column) -> Column:
    """Milliseconds to minutes, truncated toward zero like SQL integer division."""
    m = col(ms).cast("bigint")
    # `%` keeps the sign of the dividend, so the quotient is exact and truncated.
    return ((m - (m % F.lit(MS_PER_MINUTE))) / F.lit(MS_PER_MINUTE)).cast("bigint")


def floor_minutes(ms: str | Column) -> Column:
    """Milliseconds to minutes, rounded down (differs for negative sums)."""
    m = col(ms)
    return ((m - F.pmod(m, F.lit(MS_PER_MINUTE))) / F.lit(MS_PER_MINUTE)).cast("bigint")


def exact_minutes(ms: str | Column) -> Column:
    return col(ms).cast("double") / F.lit(float(MS_PER_MINUTE))


def round_exact(x: str | Column, digits: int) -> Column:
    """Round a double to `digits` decimals from its exact binary value.

    `round` and `bround` round the shortest decimal text (0.15 becomes 0.2);
    `format_number` rounds the exact value half-even (0.15 becomes 0.1).
    """
    return F.regexp_replace(F.format_number(col(x), digits), ",", "").try_cast("double")


def round_half_up_int(x: str | Column) -> Column:
    return F.floor(col(x) + F.lit(0.5)).cast("bigint")


def track_identity(uri: str | Column = "track_uri", name: str | Column = "track_name",
                   artist: str | Column = "artist_name") -> Column:
    """A track's identity: its URI, or name and artist when the URI is empty."""
    return F.coalesce(
        F.nullif(col(uri), F.lit("")),
        F.concat(col(name), F.lit("||"), F.coalesce(col(artist), F.lit(""))),
    )


def check_month(value: str | None) -> str | None:
    if value is None:
        return None
    if not _MONTH_RE.match(value):
        raise ValueError(f"month must be YYYY-MM, got {value!r}")
    return value


def next_month(month: str) -> str:
    year, mon = (int(p) for p in month.split("-"))
    year, mon = (year + 1, 1) if mon == 12 else (year, mon + 1)
    return f"{year:04d}-{mon:02d}"


def month_range_bounds(start_month: str | None, end_month: str | None) -> tuple[str | None, str | None]:
    """Inclusive `YYYY-MM` range to text bounds `[low, high)` on the timestamp text."""
    start_month, end_month = check_month(start_month), check_month(end_month)
    low = f"{start_month}-01T00:00:00" if start_month else None
    high = f"{next_month(end_month)}-01T00:00:00" if end_month else None
    return low, high


def in_month_range(ts: str | Column, start_month: str | None, end_month: str | None,
                   keep_null_ts: bool = False) -> Column:
    """Text-range test for a month range; null timestamps are out unless kept."""
    c = col(ts)
    low, high = month_range_bounds(start_month, end_month)
    cond = F.lit(True) if keep_null_ts and not (low or high) else c.isNotNull()
    if low:
        cond = cond & (c >= F.lit(low))
    if high:
        cond = cond & (c < F.lit(high))
    return cond


def arg_best(metric: Column, *keys: Column, descending: bool = True) -> Column:
    """Tie-safe arg-max struct: highest metric, then the smallest keys.

    Use as `F.min(arg_best(...))`; fields are `k` then `key0`, `key1`, ...
    """
    k = -metric if descending else metric
    return F.struct(k.alias("k"), *[kc.alias(f"key{i}") for i, kc in enumerate(keys)])
