"""From raw product text to one row per product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.lists import tokens


def tokenise_products(df: DataFrame, list_mode: str = "text") -> DataFrame:
    """Replace the ``productCode`` and ``productName`` texts with token arrays."""
    return df.withColumns({
        "productCode": tokens("productCode", list_mode),
        "productName": tokens("productName", list_mode),
    })


def explode_products(df: DataFrame) -> DataFrame:
    """Pair the token arrays ``productCode`` and ``productName`` by position, one row per
    pair. The longer list sets the row count and the shorter is NULL-padded; a NULL or
    empty list pairing gives one row with both NULL, so every input row gives a row.
    Other columns are kept in place."""
    others = [c for c in df.columns if c not in ("productCode", "productName")]
    return df.select(*others, F.inline_outer(F.arrays_zip("productCode", "productName")))
