"""Casts that survive the dirt found in trip files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(38, 9)


def money(col: Column | str) -> Column:
    """Exact decimal(38,9) of a double amount; NaN and infinities become NULL."""
    return F.col(col).try_cast(MONEY) if isinstance(col, str) else col.try_cast(MONEY)


def lenient_long(text: Column) -> Column:
    """Integer text such as '2' or '2.0' to a long; anything else is NULL.

    Goes through a decimal so that '2.0' is accepted, then rounds half up
    before narrowing, so '1.5' gives 2 rather than truncating.
    """
    return F.round(text.try_cast(T.DecimalType(38, 9)), 0).try_cast(T.LongType())


def parse_timestamp(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text to a timestamp without zone; bad text is NULL.

    Parsed straight to a zoneless timestamp, so the session time zone (and
    its daylight-saving gaps) never shifts the wall-clock value.
    """
    return text.try_cast(T.TimestampNTZType())


def text_to(text: Column, dtype: T.DataType) -> Column:
    """Cast CSV field text to a declared type, leniently.

    Empty text is NULL; integers accept a trailing '.0'; timestamps use the
    file format. Quotes are already removed by the CSV field parser.
    """
    field = F.when(text != F.lit(""), text)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return lenient_long(field).try_cast(dtype)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return parse_timestamp(field).cast(dtype)
    if isinstance(dtype, T.StringType):
        return field
    return field.try_cast(dtype)


def unreadable(text: Column, dtype: T.DataType) -> Column:
    """Whether field text is there but ``dtype`` can't hold it; '2.0' fits an integer, '2.5' doesn't."""
    value = text_to(text, dtype)
    there = F.coalesce(text != F.lit(""), F.lit(False))
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        exact = text.try_cast(T.DecimalType(38, 9)) == value.cast(T.DecimalType(38, 9))
        return there & ~F.coalesce(exact, F.lit(False))
    return there & value.isNull()
