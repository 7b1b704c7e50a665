"""Small text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Length the activity table keeps of a user id, in Unicode code points.
USER_ID_LENGTH = 100


def _col(c: str | Column) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def url_last_segment(url: str | Column) -> Column:
    """Text after the last ``/`` (all of it when there is none). Query strings stay
    (``.../b?x=1`` gives ``b?x=1``); a trailing slash gives ``''``."""
    return F.substring_index(_col(url), "/", -1)


def truncate_user_id(user_id: str | Column, length: int = USER_ID_LENGTH) -> Column:
    """First ``length`` characters, counted as code points; shorter values, ``''`` and NULL
    are unchanged."""
    return F.substring(_col(user_id), 1, length)
