"""Joins against small dimensions; Spark broadcasts a side when its size in bytes is under the session's threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def single_row(df: DataFrame) -> DataFrame:
    """Broadcast a frame known to hold at most one row (an ungrouped aggregate)."""
    return F.broadcast(df)


def join_zone(
    trips: DataFrame,
    zones: DataFrame,
    trip_key: str,
    zone_key: str,
    columns: dict[str, str],
    how: str = "left",
    zone_filter: Column | None = None,
) -> DataFrame:
    """Attach zone attributes to each trip by id.

    ``columns`` maps zone column -> output name. ``how`` is 'left' (keep
    unmatched trips with NULLs) or 'inner' (drop them). ``zone_filter``
    restricts which zones may match (e.g. known boroughs only).
    """
    z = zones if zone_filter is None else zones.filter(zone_filter)
    alias = f"__z_{trip_key}"
    z = z.select(F.col(zone_key).alias(alias), *[F.col(c).alias(o) for c, o in columns.items()])
    joined = trips.join(z, trips[trip_key] == z[alias], how)
    return joined.drop(alias)
