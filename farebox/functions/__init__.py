"""Column expressions: casts, codes, keys, date parts and durations.

All are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation on the executors.
"""

from farebox.functions.casts import lenient_long, money, parse_timestamp, text_to
from farebox.functions.trips import (
    payment_description,
    snake_case,
    snake_case_columns,
    surrogate_key,
    trip_seconds,
    whole_hours,
)

__all__ = [
    "lenient_long",
    "money",
    "parse_timestamp",
    "text_to",
    "payment_description",
    "snake_case",
    "snake_case_columns",
    "surrogate_key",
    "trip_seconds",
    "whole_hours",
]
