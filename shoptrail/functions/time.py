"""Tracker timestamp text to local wall-clock date and time.

Parsing accepts exactly ``yyyy-MM-dd'T'HH:mm:ss``, an optional fraction of one to three
digits, then ``Z`` or a ``+HH:MM``/``-HH:MM`` offset. Everything else (a space for ``T``,
no zone, six fraction digits, surrounding spaces, epoch numbers, impossible dates) gives
NULL and never raises, whatever the ANSI setting.

The conversion never depends on the session time zone: the instant is taken as whole
epoch seconds, placed on a zone-less UTC clock and moved to the target zone with
``convert_timezone``. Rendering uses a string cast, not ``date_format``, which on
zone-less values can shift wall-clock times that do not exist in the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Asia/Seoul"

# Accepted timestamp text (Java regular expression), checked before parsing.
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?(Z|[+-]\d{2}:\d{2})\z"
# Spark datetime pattern of the same text.
TIMESTAMP_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSS]XXX"
# A seconds-precision ISO time directly followed by 'Z', for the millisecond padding step.
UNPADDED_Z_PATTERN = r"(\d+-\d+-\d+T\d+:\d+:\d+)Z"


def _col(c: str | Column) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def pad_timestamp(text: str | Column) -> Column:
    """Insert ``.000`` before a ``Z`` that directly follows whole seconds; other text,
    including offsets and fractions, is unchanged."""
    return F.regexp_replace(_col(text), F.lit(UNPADDED_Z_PATTERN), F.lit("$1.000Z"))


def epoch_seconds(text: str | Column) -> Column:
    """Whole epoch seconds of an accepted timestamp text (fraction truncated), else NULL."""
    t = _col(text)
    parsed = F.try_to_timestamp(t, F.lit(TIMESTAMP_PARSE_FORMAT))
    return F.when(F.regexp_like(t, F.lit(TIMESTAMP_TEXT_PATTERN)), F.unix_seconds(parsed))


def to_local_time(text: str | Column, zone: str = DEFAULT_ZONE) -> Column:
    """Wall-clock ``timestamp_ntz`` of the text's instant in ``zone``, truncated to the second."""
    utc_clock = F.timestamp_add(
        "SECOND", epoch_seconds(text), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )
    if zone == "UTC":
        return utc_clock
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_clock)


def date_text(local_time: str | Column) -> Column:
    """``yyyy-MM-dd`` of a seconds-precision ``timestamp_ntz``."""
    return F.substring(_col(local_time).cast("string"), 1, 10)


def time_text(local_time: str | Column) -> Column:
    """``HH:mm:ss`` (24-hour, zero-padded) of a seconds-precision ``timestamp_ntz``."""
    return F.substring(_col(local_time).cast("string"), 12, 8)


def month_text(local_time: str | Column) -> Column:
    """``yyyyMM`` of a ``timestamp_ntz``."""
    s = _col(local_time).cast("string")
    return F.concat(F.substring(s, 1, 4), F.substring(s, 6, 2))
