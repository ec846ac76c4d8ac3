"""Trip-specific expressions: payment codes, keys, durations, column names."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Payment type codes and their descriptions; any other code reads 'EMPTY'.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_OTHER = "EMPTY"

NULL_MARK = "_null_"


def payment_description(code: Column) -> Column:
    """Describe a payment type code."""
    expr = None
    for value, text in PAYMENT_TYPES.items():
        expr = (F.when(code == value, text) if expr is None else expr.when(code == value, text))
    return expr.otherwise(PAYMENT_OTHER)


def surrogate_key(*cols: Column) -> Column:
    """MD5 key over several columns, equal exactly when all parts are equal.

    Each part is written as ``<length>:<text>`` and a NULL part as a marker
    that cannot start that way, so no two different part lists (including
    (NULL, 'a') and ('a', NULL), or ('a-b', 'c') and ('a', 'b-c')) share a key
    text.
    """
    parts = []
    for c in cols:
        text = c.cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit(NULL_MARK)))
    return F.md5(F.concat_ws("|", *parts))


def trip_seconds(pickup: Column, dropoff: Column) -> Column:
    """Signed whole seconds from pickup to dropoff."""
    return F.timestamp_diff("SECOND", pickup, dropoff)


def whole_hours(seconds: Column) -> Column:
    """Complete hours in a signed duration, truncated toward zero."""
    return F.when(seconds >= 0, F.floor(seconds / 3600)).otherwise(F.ceil(seconds / 3600)).cast("bigint")


_SNAKE = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


def snake_case(name: str) -> str:
    """Insert '_' between a lower-case letter or digit and a capital, then lower-case.

    VendorID -> vendor_id, PULocationID -> pulocation_id.
    """
    return _SNAKE.sub("_", name).lower()


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake case; two columns mapping to one name is an error."""
    names = [snake_case(c) for c in df.columns]
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"snake-case renaming collides on {dupes}")
    return df.toDF(*names)
