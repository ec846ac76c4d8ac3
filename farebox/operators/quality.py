"""Declared data tests and batch assertions.

Each check returns its violating rows (or keys) as a DataFrame, so it can be
inspected, written, or counted. Counting runs as one aggregate per check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their counts.

    Partial aggregation collapses a hot value to one row per task before the
    shuffle.
    """
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_relationships(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows whose non-NULL ``column`` has no match in ``parent.parent_column``."""
    keys = parent.select(F.col(parent_column).alias("__parent_key")).distinct()
    child = df.filter(F.col(column).isNotNull())
    return child.join(keys, child[column] == F.col("__parent_key"), "left_anti")


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Rows whose non-NULL ``column`` lies outside ``values``."""
    return df.filter(F.col(column).isNotNull() & ~F.col(column).isin(values))


@dataclass(frozen=True)
class DataTest:
    """One declared test: which model and column, which check, how severe."""

    model: str
    test: str
    column_name: str
    severity: str
    violations: DataFrame


def failure_counts(tests: list[DataTest]) -> DataFrame:
    """``(model, test, column_name, severity, failures)``, one row per test."""
    parts = [
        t.violations.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(t.model).alias("model"),
            F.lit(t.test).alias("test"),
            F.lit(t.column_name).alias("column_name"),
            F.lit(t.severity).alias("severity"),
            F.col("failures").cast("bigint").alias("failures"),
        )
        for t in tests
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class DataTestError(RuntimeError):
    """Raised when an error-level test or an assertion finds violations."""


def raise_on_errors(report_rows: list) -> None:
    bad = [r for r in report_rows if r["severity"] == "error" and r["failures"] > 0]
    if bad:
        desc = ", ".join(f"{r['model']}.{r['column_name']} {r['test']}: {r['failures']}" for r in bad)
        raise DataTestError(f"error-level data tests failed: {desc}")


def clean_batch_counts(
    df: DataFrame,
    vendor: str,
    passengers: str,
    distance: str,
    vendors: list[int] | None = (1, 2),
) -> DataFrame:
    """One row of counts of rows that must not be loaded, plus ``passed``.

    unknown_vendor: vendor NULL or not accepted; bad_passengers: NULL or not
    above 0; bad_distance: NULL, NaN or not above 0. With ``vendors=None``
    the vendor check only asks that the value occurs in the batch, which
    every value (NULL included) does.
    """
    v = F.col(vendor)
    unknown = F.lit(False) if vendors is None else (v.isNull() | ~v.isin(list(vendors)))
    p, d = F.col(passengers), F.col(distance)
    counts = df.agg(
        F.count_if(unknown).alias("unknown_vendor"),
        F.count_if(p.isNull() | ~(p > 0)).alias("bad_passengers"),
        F.count_if(d.isNull() | F.isnan(d) | ~(d > 0)).alias("bad_distance"),
    )
    return counts.withColumn(
        "passed",
        (F.col("unknown_vendor") == 0) & (F.col("bad_passengers") == 0) & (F.col("bad_distance") == 0),
    )


def assert_clean(counts: DataFrame) -> DataFrame:
    """Raise before any write when the counts show rows that must not load."""
    row = counts.first()
    if row is None or not row["passed"]:
        raise DataTestError(f"batch failed its assertions: {row.asDict() if row else 'no result'}")
    return counts
