"""Ranks, ties at an extreme, and top-k / bottom-k selections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.joins import single_row
from farebox.session import checkpoint_root


def rank_bounded(df: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """Add a global rank to a result whose size the caller knows to be small.

    For results bounded by a dimension (boroughs, zones, zone pairs, k rows):
    one window task orders them.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def rank_all(df: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """Row numbers 1..n by a total ``order`` without gathering rows in one task.

    The sorted frame is checkpointed to the shared checkpoint folder so the
    range boundaries Spark samples for the sort are fixed before the
    partition sizes are counted.
    """
    pid = "__pid"
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order).withColumn(pid, F.spark_partition_id()).checkpoint()
    sizes = sorted_df.groupBy(pid).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        pid, (F.sum("__n").over(Window.orderBy(pid)) - F.col("__n")).alias("__offset")
    )
    local = Window.partitionBy(pid).orderBy(*order)
    numbered = sorted_df.withColumn("__local", F.row_number().over(local))
    return (
        numbered.join(F.broadcast(offsets), pid)
        .withColumn(name, (F.col("__offset") + F.col("__local")).cast("int"))
        .drop(pid, "__offset", "__local")
    )


def rank_within(df: DataFrame, name: str, keys: list[str], order: list[Column], dense: bool = True) -> DataFrame:
    """Rank rows inside each group of ``keys``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.dense_rank() if dense else F.row_number()
    return df.withColumn(name, fn.over(w).cast("int"))


def rows_at_max(df: DataFrame, value: Column | str, largest: bool = True) -> DataFrame:
    """Every row whose ``value`` equals the overall maximum (or minimum).

    The extreme is a one-row aggregate broadcast back to the rows, so no row
    is gathered to one task and ties are all kept.
    """
    v = F.col(value) if isinstance(value, str) else value
    probe = "__extreme"
    agg = F.max(v) if largest else F.min(v)
    extreme = df.agg(agg.alias(probe))
    return df.join(single_row(extreme), v == F.col(probe), "inner").drop(probe)


def rows_at_max_bounded(df: DataFrame, value: str, largest: bool = True) -> DataFrame:
    """Rows tied at the maximum (or minimum) of a result bounded by a dimension.

    One pass: the extreme is a window aggregate over the whole (small) result,
    so the result is not computed twice.
    """
    probe = "__extreme"
    agg = F.max(value) if largest else F.min(value)
    return df.withColumn(probe, agg.over(Window.partitionBy())).filter(F.col(value) == F.col(probe)).drop(probe)


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows by a total order (planned as a per-task top-k)."""
    return df.orderBy(*order).limit(k)
