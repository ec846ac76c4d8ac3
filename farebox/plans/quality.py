"""Declared data tests over the trip models, batch validation, and the full model build.

The suite has 13 tests. Row-level tests of one model (not_null,
relationships, accepted_values) are counted together in a single pass over
that model, with the zone keys broadcast; the unique test is one grouped
aggregate. Results are ``(model, test, column_name, severity, failures)``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.quality import DataTestError, assert_clean, clean_batch_counts, raise_on_errors
from farebox.plans import models
from farebox.session import run_folder
from farebox.sources.tables import read_table

REPORT_COLUMNS = ["model", "test", "column_name", "severity", "failures"]
PAYMENT_CODES = [1, 2, 3, 4, 5, 6]


def _rows(model: str, checks: list[tuple[str, str, str, Column]], frame: DataFrame) -> DataFrame:
    """Count every check's violations in one pass over ``frame``, one output row each."""
    counts = frame.agg(*[F.count_if(v).alias(f"c{i}") for i, (_, _, _, v) in enumerate(checks)])
    return _explode_counts(model, [(t, c, s) for t, c, s, _ in checks], counts)


def _explode_counts(model: str, checks: list[tuple[str, str, str]], counts: DataFrame) -> DataFrame:
    """Turn a one-row frame of counts ``c0..cn`` into one report row per check."""
    structs = [
        F.struct(
            F.lit(model).alias("model"),
            F.lit(test).alias("test"),
            F.lit(col).alias("column_name"),
            F.lit(sev).alias("severity"),
            F.col(f"c{i}").cast("bigint").alias("failures"),
        )
        for i, (test, col, sev) in enumerate(checks)
    ]
    return counts.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def keyed_model_tests(
    model: str, df: DataFrame, key: str, row_checks: list[tuple[str, str, str, Column]], severity: str = "warn"
) -> DataFrame:
    """The unique test on ``key`` plus row-level checks, in one aggregation.

    Rows are grouped by the key with partial aggregation (a repeated key costs
    one row per task), carrying per-key counts of each row-level violation;
    a second, tiny aggregate sums them and counts keys seen more than once.
    """
    per_key = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(v).alias(f"__v{i}") for i, (_, _, _, v) in enumerate(row_checks)],
    )
    counts = per_key.agg(
        F.count_if(F.col(key).isNotNull() & (F.col("__n") > 1)).alias("c0"),
        *[F.coalesce(F.sum(f"__v{i}"), F.lit(0)).alias(f"c{i + 1}") for i in range(len(row_checks))],
    )
    checks = [("unique", key, severity)] + [(t, c, s) for t, c, s, _ in row_checks]
    return _explode_counts(model, checks, counts)


def unique_failures(model: str, df: DataFrame, column: str, severity: str = "warn") -> DataFrame:
    """Distinct non-NULL values of ``column`` that occur more than once, counted."""
    return keyed_model_tests(model, df, column, [], severity)


def _with_zone_match(df: DataFrame, zone_ids: DataFrame, column: str) -> tuple[DataFrame, Column]:
    key = f"__zone_{column}"
    keys = zone_ids.select(F.col("LocationID").cast("bigint").alias(key)).distinct()
    out = df.join(keys, df[column] == F.col(key), "left")
    return out, F.col(column).isNotNull() & F.col(key).isNull()


def taxi_model_tests(model: str, staged: DataFrame, zones: DataFrame, dropoff_severity: str) -> DataFrame:
    """The five tests of a staged taxi model, in one pass over it."""
    frame = staged.select("tripid", "pickup_locationid", "dropoff_locationid", "payment_type")
    frame, pu_orphan = _with_zone_match(frame, zones, "pickup_locationid")
    frame, do_orphan = _with_zone_match(frame, zones, "dropoff_locationid")
    pay = F.col("payment_type")
    row_checks = [
        ("not_null", "tripid", "warn", F.col("tripid").isNull()),
        ("relationships", "pickup_locationid", "warn", pu_orphan),
        ("relationships", "dropoff_locationid", dropoff_severity, do_orphan),
        ("accepted_values", "payment_type", "warn", pay.isNotNull() & ~pay.isin(PAYMENT_CODES)),
    ]
    return keyed_model_tests(model, frame, "tripid", row_checks)


def run_suite(
    stg_green: DataFrame, stg_yellow: DataFrame, stg_fhv: DataFrame, mart: DataFrame, zones: DataFrame
) -> DataFrame:
    """All 13 declared tests, one row each."""
    fhv_checks = [("not_null", "tripid", "warn", F.col("tripid").isNull())]
    parts = [
        taxi_model_tests("stg_green_tripdata", stg_green, zones, "error"),
        taxi_model_tests("stg_yellow_tripdata", stg_yellow, zones, "warn"),
        keyed_model_tests("stg_fhv_tripdata", stg_fhv.select("tripid"), "tripid", fhv_checks),
        _rows(
            "dm_monthly_zone_revenue",
            [("not_null", "revenue_monthly_total_amount", "error", F.col("revenue_monthly_total_amount").isNull())],
            mart.select("revenue_monthly_total_amount"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REPORT_SCHEMA = "model string, test string, column_name string, severity string, failures bigint"


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Violation counts of the declared test suite over the staged models and the mart.

    Each staged model is computed once and kept (memory, spilling to disk) while
    its tests and the mart read it; the 13-row report is returned as a small
    frame after the models are released.
    """
    zones = read_table(spark, folder, "zones")
    keep = StorageLevel.MEMORY_AND_DISK
    green = models.stg_green_tripdata(spark, folder).persist(keep)
    yellow = models.stg_yellow_tripdata(spark, folder).persist(keep)
    fhv = models.stg_fhv_tripdata(spark, folder).select("tripid").persist(keep)
    try:
        mart = models.build_monthly_zone_revenue(models.build_fact_trips(green, yellow, models.build_dim_zones(zones)))
        rows = run_suite(green, yellow, fhv, mart, zones).collect()
    finally:
        for df in (green, yellow, fhv):
            df.unpersist()
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def build_result(report: DataFrame) -> DataFrame:
    """One row that says whether a build passed, with its violated tests of either severity."""
    violated = F.col("failures") > 0
    return report.agg(
        F.count_if(violated & (F.col("severity") == "error")).alias("error_tests"),
        F.count_if(violated & (F.col("severity") == "warn")).alias("warn_tests"),
    ).select(F.when(F.col("error_tests") > 0, "failed").otherwise("passed").alias("status"), "*")


def build_trip_models(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    fhv_year: int = 2019,
    fail_on_error: bool = False,
) -> DataFrame:
    """Build every model as a stored table in dependency order, then test them.

    Staged models, the zone dimension, both facts and the mart are written
    under ``warehouse``; each layer reads the stored layer below it, so no
    model is computed twice. The 13 test results are stored in
    ``quality_report`` and the outcome in ``build_result``: one row with
    ``status`` 'failed' if an error-level test found violations, else 'passed'.
    With ``fail_on_error=True`` a failed build also raises, after everything
    has been written. Returns the stored mart.
    """
    wh = (warehouse or f"{run_folder(spark, 'models')}/warehouse").rstrip("/")

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{wh}/{name}")
        return spark.read.parquet(f"{wh}/{name}")

    zones = read_table(spark, folder, "zones")
    stg_green = store(models.stg_green_tripdata(spark, folder), "stg_green_tripdata")
    stg_yellow = store(models.stg_yellow_tripdata(spark, folder), "stg_yellow_tripdata")
    stg_fhv = store(models.stg_fhv_tripdata(spark, folder, fhv_year), "stg_fhv_tripdata")
    dim = store(models.build_dim_zones(zones), "dim_zones")
    fact = store(models.build_fact_trips(stg_green, stg_yellow, dim), "fact_trips")
    store(models.build_fact_fhv(stg_fhv, dim), "fact_fhv_trips")
    mart = store(models.build_monthly_zone_revenue(fact), "dm_monthly_zone_revenue")
    report = store(run_suite(stg_green, stg_yellow, stg_fhv, mart, zones), "quality_report")
    store(build_result(report), "build_result")
    if fail_on_error:
        raise_on_errors(report.collect())
    return mart


def assert_clean_trips(spark: SparkSession, folder: str, vendors: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Counts of green rows that must not be loaded, and whether the batch passes.

    ``load_clean_trips`` loads the same rows only if it does.
    """
    green = read_table(spark, folder, "green_trips")
    return clean_batch_counts(green, "VendorID", "passenger_count", "trip_distance", list(vendors))


def load_clean_trips(spark: SparkSession, folder: str, target: str, vendors: tuple[int, ...] = (1, 2)) -> DataFrame:
    """Store the green trips at ``target``, or raise before anything is written if the batch does not pass."""
    assert_clean(assert_clean_trips(spark, folder, vendors))
    read_table(spark, folder, "green_trips").write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


__all__ = [
    "DataTestError",
    "assert_clean_trips",
    "build_trip_models",
    "load_clean_trips",
    "quality_report",
    "run_suite",
]
