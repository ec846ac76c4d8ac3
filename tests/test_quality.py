import pytest
from pyspark.sql import functions as F

from farebox.operators.quality import DataTestError
from farebox.plans import adhoc, quality
from tests.duckdb_compare import duck

QUALITY_JOBS = ["quality_report", "build_trip_models", "assert_clean_trips"]


def test_report_has_thirteen_tests(spark, sf01):
    rows = quality.quality_report(spark, sf01).collect()
    assert len(rows) == 13
    assert {r["severity"] for r in rows} == {"warn", "error"}


def test_build_fails_after_writing_on_error_level_violation(spark, sf01, scratch):
    with pytest.raises(DataTestError):
        quality.build_trip_models(spark, sf01, warehouse=f"{scratch}/wh", fail_on_error=True)
    assert spark.read.parquet(f"{scratch}/wh/build_result").first()["status"] == "failed"
    report = spark.read.parquet(f"{scratch}/wh/quality_report")
    assert report.count() == 13
    assert spark.read.parquet(f"{scratch}/wh/dm_monthly_zone_revenue").count() > 0


def test_approx_distinct_zones_within_tolerance(spark, sf01):
    got = {(r["service"], r["pickup_month"]): r["approx_zones"] for r in adhoc.approx_distinct_pickup_zones(spark, sf01).collect()}
    con = duck(sf01)
    exact = con.sql(
        """
        SELECT s, m, count(DISTINCT z) FROM (
          SELECT 'Yellow' s, CAST(date_trunc('month', tpep_pickup_datetime) AS DATE) m, PULocationID z FROM yellow_trips
          UNION ALL SELECT 'Green', CAST(date_trunc('month', lpep_pickup_datetime) AS DATE), PULocationID FROM green_trips
          UNION ALL SELECT 'FHV', CAST(date_trunc('month', pickup_datetime) AS DATE), PUlocationID FROM fhv_trips)
        GROUP BY 1, 2
        """
    ).fetchall()
    assert len(exact) == len(got)
    for s, m, n in exact:
        est = got[(s, m)]
        assert abs(est - n) <= max(1, 0.05 * n), (s, m, est, n)


def test_clean_batch_flags_nan_and_unknown_vendor(spark):
    from farebox.operators.quality import clean_batch_counts

    rows = [(1, 1, 1.0), (5, 1, 1.0), (None, 1, float("nan")), (2, 0, -1.0), (2, None, None)]
    df = spark.createDataFrame(rows, "v long, p long, d double")
    r = clean_batch_counts(df, "v", "p", "d", [1, 2]).first()
    assert (r["unknown_vendor"], r["bad_passengers"], r["bad_distance"], r["passed"]) == (2, 2, 3, False)
    assert clean_batch_counts(df.filter(F.col("v") == 1), "v", "p", "d", [1, 2]).first()["passed"]


def test_check_operators_return_violating_rows(spark):
    from farebox.operators.quality import (
        DataTest,
        check_accepted_values,
        check_not_null,
        check_relationships,
        check_unique,
        failure_counts,
    )

    trips = spark.createDataFrame(
        [("a", 1, 1), ("a", 2, 7), ("b", None, 0), (None, 300, None), (None, 300, 2)],
        "tripid string, zone long, payment long",
    )
    zones = spark.createDataFrame([(1,), (2,)], "LocationID int")
    assert [tuple(r) for r in check_unique(trips, "tripid").collect()] == [("a", 2)]
    assert check_not_null(trips, "tripid").count() == 2
    assert sorted(r["zone"] for r in check_relationships(trips, "zone", zones, "LocationID").collect()) == [300, 300]
    assert sorted(r["payment"] for r in check_accepted_values(trips, "payment", [1, 2, 3, 4, 5, 6]).collect()) == [0, 7]
    report = failure_counts(
        [
            DataTest("trips", "unique", "tripid", "warn", check_unique(trips, "tripid")),
            DataTest("trips", "relationships", "zone", "error", check_relationships(trips, "zone", zones, "LocationID")),
        ]
    )
    assert sorted(tuple(r) for r in report.collect()) == [
        ("trips", "relationships", "zone", "error", 2),
        ("trips", "unique", "tripid", "warn", 1),
    ]
    from farebox.operators.quality import raise_on_errors

    with pytest.raises(DataTestError):
        raise_on_errors(report.collect())


def test_warnings_do_not_fail_a_build(spark):
    report = [("m", "unique", "c", "warn", 3), ("m", "not_null", "c", "error", 0)]
    assert tuple(quality.build_result(spark.createDataFrame(report, quality.REPORT_SCHEMA)).first()) == ("passed", 0, 1)
