"""Column expressions: payload fields, list tokenising, time handling and text helpers.

Every function here maps columns to a column with Spark built-ins only, so it stays
inside whole-stage code generation and never moves rows into Python.
"""

from shoptrail.functions.json import is_json_object, payload_fields
from shoptrail.functions.lists import parse_list_json, split_list_text, strip_inner_commas
from shoptrail.functions.text import truncate_user_id, url_last_segment
from shoptrail.functions.time import (
    date_text,
    month_text,
    pad_timestamp,
    time_text,
    to_local_time,
)

__all__ = [
    "date_text",
    "is_json_object",
    "month_text",
    "pad_timestamp",
    "parse_list_json",
    "payload_fields",
    "split_list_text",
    "strip_inner_commas",
    "time_text",
    "to_local_time",
    "truncate_user_id",
    "url_last_segment",
]
