"""Minute identifiers: ``yyyyMMddHHmm`` numbers, UTC, independent of session time zone.

A minute id is digits, not an epoch value: comparing two ids works, adding to
one does not. Arithmetic therefore goes through ``timestamp_ntz`` values, and
formatting goes through a string cast, which (unlike ``date_format``) never
applies the session time zone.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = 1440  # minutes
MINUTE_DIGITS = re.compile(r"[0-9]{12}")


def parse_minute_text(text: str) -> _dt.datetime:
    """Validate one typed bound on the driver; raise ``ValueError`` if it is not a
    real calendar minute spelled as exactly 12 ASCII digits."""
    if not isinstance(text, str) or not MINUTE_DIGITS.fullmatch(text):
        raise ValueError(f"not a yyyyMMddHHmm minute: {text!r}")
    try:
        return _dt.datetime.strptime(text, "%Y%m%d%H%M")
    except ValueError:
        raise ValueError(f"not a calendar minute: {text!r}") from None


def minute_text(value) -> str:
    """Accept an int or string bound and return its 12-digit text, validated."""
    text = str(value) if isinstance(value, int) else value
    parse_minute_text(text)
    return text


def minute_ts(text: Column) -> Column:
    """Parse a ``yyyyMMddHHmm`` string column into a ``timestamp_ntz``.

    Null unless the text is exactly 12 ASCII digits forming a real calendar
    minute (month 1-12, an existing day, hour 0-23, minute 0-59).
    """
    ok = text.rlike(r"^[0-9]{12}\z")
    ts = F.try_make_timestamp_ntz(
        F.substring(text, 1, 4).cast("int"),
        F.substring(text, 5, 2).cast("int"),
        F.substring(text, 7, 2).cast("int"),
        F.substring(text, 9, 2).cast("int"),
        F.substring(text, 11, 2).cast("int"),
        F.lit(0),
    )
    return F.when(ok, ts)


def minute_id_ts(minute_id: Column) -> Column:
    """A bigint minute id to ``timestamp_ntz`` (null when not a calendar minute)."""
    return minute_ts(F.lpad(minute_id.cast("string"), 12, "0"))


def ts_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm`` of a ``timestamp_ntz`` without any time-zone shift."""
    return F.substring(ts.cast("string"), 1, 16)


def ts_minute_id(ts: Column) -> Column:
    """``timestamp_ntz`` to its bigint ``yyyyMMddHHmm`` id."""
    return F.translate(ts_text(ts), "- :", "").cast("bigint")


def ts_folder(ts: Column) -> Column:
    """``timestamp_ntz`` to the archive's ``yyyy/MM/dd/HH/mm`` folder path."""
    return F.translate(ts_text(ts), "- :", "///")


def minutes_between(start_ts: Column, end_ts: Column) -> Column:
    """Inclusive number of calendar minutes from start to end; 0 when reversed."""
    length = minute_index(end_ts) - minute_index(start_ts) + 1
    return F.when(length.isNotNull(), F.greatest(length, F.lit(0)))


def hour_id(minute_id: Column) -> Column:
    """Truncate a minute id to its calendar hour, as ``yyyyMMddHH00``."""
    return (F.floor(minute_id / 100) * 100).cast("bigint")


def minute_index(ts: Column) -> Column:
    """Minutes since 1970-01-01 00:00 of a ``timestamp_ntz`` (no time zone)."""
    return F.unix_date(ts.cast("date")).cast("bigint") * DAY + F.hour(ts) * 60 + F.minute(ts)


def minute_of_day(day: Column, minute: Column) -> Column:
    """The ``timestamp_ntz`` of a minute (0 to 1439) of a day counted from 1970-01-01."""
    return F.date_from_unix_date(day.cast("int")).cast("timestamp_ntz") + F.make_dt_interval(mins=minute.cast("int"))


def each_day(df: DataFrame, start_ts: Column, end_ts: Column, name: str = "day") -> DataFrame:
    """``df`` with one row for every day that start to end touches, in ``name`` as days since 1970."""
    first, last = (F.floor(minute_index(x) / DAY) for x in (start_ts, end_ts))
    return df.select("*", F.explode(F.when(first <= last, F.sequence(first, last))).alias(name))


def each_minute(df: DataFrame, start_ts: Column, end_ts: Column, name: str = "minute_ts") -> DataFrame:
    """``df`` with one row for every calendar minute from start to end inclusive, in the ``timestamp_ntz`` ``name``.

    Ranges are cut into days and these into minutes, so even one of a thousand years never
    is a single array of minutes. A reversed range or one without both ends gives no rows.
    """
    bounded = df.select("*", start_ts.alias("__start"), end_ts.alias("__end")).where("__start <= __end")
    days = each_day(bounded, F.col("__start"), F.col("__end"), "__day")
    midnight = F.col("__day") * DAY
    first, last = minute_index(F.col("__start")) - midnight, minute_index(F.col("__end")) - midnight
    inside = F.sequence(F.greatest(first, F.lit(0)), F.least(last, F.lit(DAY - 1)))
    minutes = days.select("*", F.explode(inside).alias("__minute"))
    return minutes.select(*df.columns, minute_of_day(F.col("__day"), F.col("__minute")).alias(name))
