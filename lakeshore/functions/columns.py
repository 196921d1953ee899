"""Small column builders used across jobs. Every one is a native Spark expression."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_instant(text: str) -> Column:
    """Timestamp literal for an instant written ``yyyy-MM-dd[ HH:mm[:ss]]`` in UTC."""
    parsed = datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    return F.lit(parsed)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(col_of(ts))
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def day_start_utc(d: Column | str) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    days = F.unix_date(col_of(d)).cast("long")
    return F.timestamp_micros(days * F.lit(MICROS_PER_DAY))


def date_lit(text: str) -> Column:
    return F.lit(date.fromisoformat(text))


def month_id(d: Column | str) -> Column:
    """``yyyymm`` of a date as an int."""
    d = col_of(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def md5_text(*parts: Column | str, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the UTF-8 text of the parts joined by ``sep``.

    Numbers are written in decimal. NULL parts are not expected here; use
    :func:`length_prefixed` for values that may be NULL.
    """
    cols = [col_of(p).cast("string") for p in parts]
    text = cols[0] if len(cols) == 1 else F.concat_ws(sep, *cols)
    return F.md5(text)


def length_prefixed(*parts: Column | str) -> Column:
    """Unambiguous text encoding of several values: ``len:text`` each, ``-1:`` for NULL.

    Plain concatenation confuses ``('ab', 'c')`` with ``('a', 'bc')`` and drops NULLs;
    a length prefix per field makes the encoding injective.
    """
    pieces = []
    for p in parts:
        s = col_of(p).cast("string")
        pieces.append(F.when(s.isNull(), F.lit("-1:"))
                      .otherwise(F.concat(F.char_length(s).cast("string"), F.lit(":"), s)))
    return F.concat(*pieces)


def normalized_label(c: Column | str) -> Column:
    """Label with surrounding white space removed and lower-cased."""
    return F.lower(F.regexp_replace(col_of(c), r"^\s+|\s+$", ""))


def timestamp_text_utc(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss.SSSSSS`` of an instant in UTC, independent of session zone."""
    micros = F.unix_micros(col_of(ts))
    day_part = F.floor(micros / F.lit(MICROS_PER_DAY))
    rem = micros - day_part * F.lit(MICROS_PER_DAY)
    d = F.date_from_unix_date(day_part.cast("int"))
    secs = F.floor(rem / F.lit(1_000_000))
    frac = rem - secs * F.lit(1_000_000)
    return F.format_string(
        "%s %02d:%02d:%02d.%06d", d.cast("string"),
        F.floor(secs / 3600).cast("int"), F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(secs, F.lit(60)).cast("int"), frac.cast("long"))


def in_month(day: Column | str, month: int) -> Column:
    """Whether a date lies in a month such as 202011; as a date range, so scans can skip by it."""
    first = date(month // 100, month % 100, 1)
    following = (first + timedelta(days=31)).replace(day=1)
    return (col_of(day) >= F.lit(first)) & (col_of(day) < F.lit(following))
