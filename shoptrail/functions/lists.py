"""Turning product code and name text into lists.

Two modes exist. *Text mode* edits the text: it deletes
commas inside values (with one neighbouring character), strips outer brackets and all
double quotes, then splits on commas. It is exact for string arrays whose values hold no
commas, quotes or brackets and loses data otherwise. *JSON mode* parses real JSON arrays
and leaves any other text whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text-mode patterns (Java regular expressions):
# a comma run not directly between two double quotes, with one neighbouring character;
INNER_COMMA_PATTERN = r'[^"],+|,+[^"]'
# one leading '[', one trailing ']' and every double quote.
LIST_DECORATION_PATTERN = r'^\[|\]\z|"'

#: JSON reader options that accept standard JSON only.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _col(c: str | Column) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def is_one_json_value(text: Column) -> Column:
    """Whether a text is exactly one JSON value, with nothing behind it.

    Parsers stop after the first complete value. Wrapped in an array, a text that closes the
    array itself would still pass as one element, but a second element behind it is then lost.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed, F.lit(False))


def strip_inner_commas(text: str | Column) -> Column:
    """Delete every match of ``[^"],+|,+[^"]`` left to right, so only commas between a
    closing and an opening double quote survive. ``'red, large'`` becomes ``'re large'``,
    ``'[101,102]'`` becomes ``'[10102]'``. NULL stays NULL."""
    return F.regexp_replace(_col(text), F.lit(INNER_COMMA_PATTERN), F.lit(""))


def split_list_text(text: str | Column) -> Column:
    """Strip one leading ``[``, one trailing ``]`` and all double quotes, then split on
    commas keeping empty tokens. A scalar gives a one-element array, ``''`` and ``'[]'``
    one empty string, NULL a NULL array."""
    bare = F.regexp_replace(_col(text), F.lit(LIST_DECORATION_PATTERN), F.lit(""))
    return F.split(bare, F.lit(","), -1)


def text_tokens(text: str | Column) -> Column:
    """Text-mode tokens: :func:`strip_inner_commas` then :func:`split_list_text`."""
    return split_list_text(strip_inner_commas(text))


def parse_list_json(text: str | Column) -> Column:
    """JSON-mode tokens.

    A text that starts with ``[``, ends with ``]`` and is exactly one JSON array gives its
    elements: strings decoded, numbers and booleans as JSON text, ``null`` as NULL, nested
    values as compact JSON. Any other text (``'[SALE] cap'``, ``'red, large'``) gives a
    one-element array holding it unchanged; NULL gives a NULL array.

    ``from_json`` alone would accept a leading array and ignore trailing text, and
    :func:`is_one_json_value` alone accepts single-quoted strings, so both are required.
    """
    t = _col(text)
    parsed = F.from_json(t, "array<string>", STRICT_JSON)
    whole_array = (
        t.startswith("[")
        & t.endswith("]")
        & is_one_json_value(t)
        & parsed.isNotNull()
    )
    return (
        F.when(t.isNull(), F.lit(None).cast("array<string>"))
        .when(F.coalesce(whole_array, F.lit(False)), parsed)
        .otherwise(F.array(t))
    )


def tokens(text: str | Column, list_mode: str = "text") -> Column:
    """Tokens of a code or name text in the given list mode (``"text"`` or ``"json"``)."""
    if list_mode == "text":
        return text_tokens(text)
    if list_mode == "json":
        return parse_list_json(text)
    raise ValueError(f"list_mode must be 'text' or 'json', not {list_mode!r}")
