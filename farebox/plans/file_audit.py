"""Checks on monthly trip files before they are loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import schemas
from farebox.functions.casts import unreadable
from farebox.sources.csv_lines import csv_fields
from farebox.sources.tables import read_table

DECLARED = {"green_": schemas.GREEN_COLUMNS, "fhv_": schemas.FHV_COLUMNS}
WHOLE_AS_DECIMAL = r"^[+-]?\d+\.0+$"
INTEGERS = (T.LongType(), T.IntegerType())


def _by_service(choose) -> Column:
    """``choose`` applied to the declared columns of the file's service; none are declared for other files."""
    out = None
    for prefix, columns in DECLARED.items():
        starts = F.col("source_file").startswith(prefix)
        out = F.when(starts, choose(columns)) if out is None else out.when(starts, choose(columns))
    return out.otherwise(F.array().cast("array<string>"))


def audit_files(lines: DataFrame) -> DataFrame:
    """One row per file: how its header departs from the declared columns, and how many records are damaged.

    The header side has one row per file and tells each record the declared
    type of every field, so all files are read once, whatever their layout.
    """
    header = lines.filter(F.col("line_number") == 1).select("source_file", csv_fields(F.col("line")).alias("header"))
    declared = _by_service(lambda columns: F.array(*[F.lit(name) for name, _ in columns]))
    kinds = _by_service(lambda columns: F.array(*[F.lit(dtype.simpleString()) for _, dtype in columns]))
    header = header.withColumns({"declared": declared, "declared_kinds": kinds})
    kind = lambda name: F.get("declared_kinds", F.array_position("declared", name).cast("int") - 1)
    header = header.select(
        "source_file",
        F.size("header").alias("width"),
        F.transform("header", kind).alias("kinds"),
        F.array_join(F.array_except("declared", "header"), ",").alias("missing_columns"),
        F.array_join(F.filter("header", lambda c: ~F.array_contains("declared", c)), ",").alias("extra_columns"),
        (
            F.array_distinct(F.filter("header", lambda c: F.array_contains("declared", c)))
            != F.filter("declared", lambda c: F.array_contains("header", c))
        ).alias("reordered"),
    )
    types = {dtype.simpleString(): dtype for columns in DECLARED.values() for _, dtype in columns}

    def damaged(pair: Column) -> Column:
        out = F.lit(False)
        for name, dtype in types.items():
            out = F.when(pair["kinds"] == name, unreadable(pair["fields"], dtype)).otherwise(out)
        return out

    whole = lambda pair: pair["kinds"].isin([t.simpleString() for t in INTEGERS]) & pair["fields"].rlike(WHOLE_AS_DECIMAL)
    records = lines.filter(F.col("line_number") != 1).select("source_file", csv_fields(F.col("line")).alias("fields"))
    pairs = records.join(header.select("source_file", "width", "kinds"), "source_file").select(
        "source_file", (F.size("fields") != F.col("width")).alias("misfit"), F.arrays_zip("fields", "kinds").alias("pairs")
    )
    damage = pairs.groupBy("source_file").agg(
        F.count_if("misfit").alias("misfit_records"),
        F.count_if(F.exists("pairs", whole)).alias("decimal_integer_records"),
        F.count_if(F.exists("pairs", damaged)).alias("unreadable_records"),
    )
    counts = lines.groupBy("source_file").agg(F.count_if(F.col("line_number") != 1).alias("records"))
    out = counts.join(header, "source_file", "left").join(damage, "source_file", "left")
    has_header = F.col("width").isNotNull()
    zero_if_empty = lambda c: F.when(has_header, F.coalesce(F.col(c), F.lit(0))).alias(c)
    return out.select(
        "source_file",
        "missing_columns",
        "extra_columns",
        "reordered",
        "records",
        *[zero_if_empty(c) for c in ("misfit_records", "decimal_integer_records", "unreadable_records")],
    )


def monthly_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Departures and damage of every monthly trip file held as text lines."""
    return audit_files(read_table(spark, folder, "trip_csv_lines"))
