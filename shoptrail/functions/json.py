"""Reading top-level keys of the JSON payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.lists import STRICT_JSON, is_one_json_value


def _col(c: str | Column) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def _key(k: str | Column) -> Column:
    return k if isinstance(k, Column) else F.lit(k)


def payload_fields(payload: str | Column, *keys: str | Column) -> Column:
    """Generator giving the text of top-level keys of a JSON object, in one parse.

    Use it as the only generator of a ``select`` and alias it to one name per key, e.g.
    ``df.select(payload_fields("custom", "productCode", "productName").alias("code", "name"))``.
    Keys may be literals or columns (per-row keys from a rule table).

    A string value gives its decoded text; numbers, booleans, arrays and objects give
    compact JSON text; a missing key or JSON ``null`` gives NULL; the last of repeated
    keys wins. A NULL, empty, truncated, malformed or non-object payload gives NULL for every key and
    the row stays. Key names are case-sensitive and ``:`` is an ordinary character.
    """
    p = _col(payload)
    # json_tuple alone also reads single-quoted strings and raw control characters
    well_formed = F.from_json(p, "map<string,string>", STRICT_JSON).isNotNull()
    return F.call_function("json_tuple", F.when(well_formed, p), *[_key(k) for k in keys])


def is_json_object(payload: str | Column) -> Column:
    """True when the text is exactly one well-formed JSON object (surrounding white space
    allowed); false for NULL, empty, truncated, top-level arrays or trailing text.

    The strict parse to a map rejects what standard JSON does not allow, such as
    single-quoted strings.
    """
    p = _col(payload)
    starts_object = F.regexp_like(p, F.lit(r"^\s*\{"))
    strict = F.from_json(p, "map<string,string>", STRICT_JSON).isNotNull()
    return F.coalesce(starts_object & is_one_json_value(p) & strict, F.lit(False))
