"""Loads that meet odd files, bad batches or an earlier crash."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.operators.loads import VersionedTable
from farebox.operators.quality import DataTestError
from farebox.plans import people, pipelines, quality
from farebox.sources.csv_lines import records_by_header
from farebox.sources.files import read_csv_by_name

LINES = "source_file string, line_number long, line string"


def test_the_last_of_seventy_columns_is_bound(spark):
    rows = [("f.csv", 1, ",".join(f"c{i}" for i in range(70))), ("f.csv", 2, ",".join(map(str, range(70))))]
    got = records_by_header(spark.createDataFrame(rows, LINES), [("c69", T.LongType()), ("gone", T.LongType())], keep=())
    assert [tuple(r) for r in got.collect()] == [(69, None)]


def test_a_file_without_header_fails_by_name(spark):
    rows = [("good.csv", 1, "a"), ("good.csv", 2, "1"), ("headless.csv", 2, "2")]
    with pytest.raises(Exception, match="no header line in headless.csv"):
        records_by_header(spark.createDataFrame(rows, LINES), [("a", T.LongType())]).collect()


def test_files_with_swapped_headers_land_in_the_right_columns(spark, tmp_path):
    (tmp_path / "one.csv").write_text("VendorID,trip_distance\n1,2.5\n")
    (tmp_path / "two.csv").write_text("trip_distance,VendorID\n3.5,2\n")
    got = read_csv_by_name(spark, str(tmp_path), [("VendorID", T.LongType()), ("trip_distance", T.DoubleType())])
    assert sorted(map(tuple, got.collect())) == [(1, 2.5), (2, 3.5)]


def test_a_half_written_version_is_ignored_and_replaced(spark, scratch):
    table = VersionedTable(spark, scratch)
    table.replace(spark.range(5))
    spark.range(99).write.parquet(f"{scratch}/version=000002")
    os.remove(f"{scratch}/version=000002/_SUCCESS")  # as a job leaves it that is lost before its commit
    table = VersionedTable(spark, scratch)
    table.append(spark.range(5, 7))
    assert table.current_version() == 1 and table.read().count() == 7
    table.replace(spark.range(3))
    assert table.current_version() == 2 and table.read().count() == 3


def test_a_bad_vendor_stops_loads_before_anything_is_written(spark, sf001, scratch):
    with pytest.raises(DataTestError):
        quality.load_clean_trips(spark, sf001, f"{scratch}/trips", vendors=(1,))
    with pytest.raises(DataTestError):
        pipelines.green_taxi_etl(spark, sf001, lake_dir=f"{scratch}/lake", vendors=[1])
    assert os.listdir(scratch) == []


def test_ages_keep_their_type_when_no_record_has_one(spark, tmp_path):
    # Made-up person records.
    loads = spark.createDataFrame([(1, "Ana", None, "Lima", None, 1)], "ID long, Name string, Age long, City string, Occupation string, load_id long")
    loads.withColumn("updated_at", F.current_timestamp()).write.parquet(f"{tmp_path}/person_loads.parquet")
    assert dict(people.load_replace(spark, str(tmp_path)).dtypes)["Age"] == "bigint"


def test_base_comparison_ignores_case_and_blanks(spark, tmp_path):
    from farebox.plans.adhoc import base_affiliation_mismatch

    rows = [("B1", " b1 "), (" b1", "B2"), ("B1", None), ("B1", "  "), ("B3", None)]
    trips = spark.createDataFrame(rows, "dispatching_base_num string, Affiliated_base_number string")
    trips.withColumn("pickup_datetime", F.lit("2019-05-06 01:02:03").cast("timestamp_ntz")).write.parquet(f"{tmp_path}/fhv_trips.parquet")
    got = sorted(base_affiliation_mismatch(spark, str(tmp_path)).drop("pickup_month").collect())
    assert list(map(tuple, got)) == [("B1", 4, 2, 1, 0.5), ("B3", 1, 0, 0, None)]
