import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from farebox.operators.quality import DataTestError
from farebox.plans import pipelines as P
from tests.duckdb_compare import assert_matches, rows_equal, spark_rows

PIPELINE_JOBS = [
    "green_taxi_etl",
    "ingest_trips_and_zones",
    "land_monthly_files",
    "reload_trips_date_range",
    "fhv_month_six_files",
    "export_trips_csv",
    "stray_month_rows",
    "partition_cluster_trips",
    "june_distinct_zones",
]


@pytest.mark.parametrize("name", PIPELINE_JOBS)
def test_pipeline_matches_reference_sql(spark, sf01, name):
    assert_matches(getattr(P, name)(spark, sf01), sf01, name)


@pytest.mark.parametrize("name", PIPELINE_JOBS)
def test_pipeline_on_odd_rows(spark, odd, name):
    assert_matches(getattr(P, name)(spark, odd), odd, name)


def test_etl_rerun_gives_same_lake(spark, sf01, scratch):
    first = spark_rows(P.green_taxi_etl(spark, sf01, lake_dir=f"{scratch}/lake"))
    second = spark_rows(P.green_taxi_etl(spark, sf01, lake_dir=f"{scratch}/lake"))
    ok, why = rows_equal(first, second)
    assert ok, why


def test_etl_stops_before_writing_on_bad_batch(spark, scratch):
    rows = [(1, 0, 1.0), (2, 1, 2.5)]  # zero passengers slips past no filter here
    df = spark.createDataFrame(rows, "vendor_id long, passenger_count long, trip_distance double")
    from farebox.operators.quality import assert_clean, clean_batch_counts

    with pytest.raises(DataTestError):
        assert_clean(clean_batch_counts(df, "vendor_id", "passenger_count", "trip_distance"))


def test_six_files_written(spark, sf01, scratch):
    out = f"{scratch}/six"
    P.fhv_month_six_files(spark, sf01, out_dir=out)
    files = [f for f in os.listdir(out) if f.endswith(".parquet")]
    assert len(files) == 6


def test_reload_twice_is_idempotent_and_leaves_other_dates(spark, sf01, scratch):
    ds = f"{scratch}/ds"
    once = spark_rows(P.reload_trips_date_range(spark, sf01, dataset_dir=ds))
    again_rows = P.green_file_records(spark.read.parquet(f"{sf01}/trip_csv_lines.parquet"), months=["2020-06"])
    P.reload_date_range(spark, again_rows, ds, f"{scratch}/q", "2020-06-01", "2020-06-30")
    twice = spark_rows(spark.read.parquet(ds))
    ok, why = rows_equal(once, twice)
    assert ok, why


def test_reload_quarantines_rows_outside_range(spark, scratch):
    base = dt.datetime(2020, 6, 1, 8)
    cols = "VendorID long, lpep_pickup_datetime timestamp_ntz, x double"
    stored = spark.createDataFrame([(1, base - dt.timedelta(days=3), 1.0), (1, base, 2.0), (1, base, 3.0)], cols)
    P.load_by_date(stored, f"{scratch}/ds")
    incoming = spark.createDataFrame([(2, base + dt.timedelta(days=1), 9.0), (2, base + dt.timedelta(days=40), 8.0)], cols)
    P.reload_date_range(spark, incoming, f"{scratch}/ds", f"{scratch}/q", "2020-06-01", "2020-06-30")
    got = sorted((r["VendorID"], r["x"]) for r in spark.read.parquet(f"{scratch}/ds").collect())
    assert got == [(1, 1.0), (2, 9.0)]
    assert spark.read.parquet(f"{scratch}/q").count() == 1


def test_date_filter_prunes_partitions(spark, sf01, scratch):
    table = f"{scratch}/t"
    P.partition_cluster_trips(spark, sf01, table_dir=table)
    df = spark.read.parquet(table).filter(F.col("pickup_date").between(dt.date(2020, 6, 1), dt.date(2020, 6, 30)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "pickup_date" in plan
    total = spark.read.parquet(table).select(F.input_file_name()).distinct().count()
    june = df.select(F.input_file_name()).distinct().count()
    assert 0 < june < total / 6


def test_land_rerun_replaces_only_its_year(spark, sf01, scratch):
    lake = f"{scratch}/lake"
    P.land_monthly_files(spark, sf01, year=2019, lake_dir=lake)
    P.land_monthly_files(spark, sf01, year=2020, lake_dir=lake)
    before = spark.read.parquet(lake).count()
    P.land_monthly_files(spark, sf01, year=2019, lake_dir=lake)
    assert spark.read.parquet(lake).count() == before
    years = {r[0] for r in spark.read.parquet(lake).select("year").distinct().collect()}
    assert years == {2019, 2020}


def test_etl_returns_only_its_batch_from_a_shared_lake(spark, sf01, scratch):
    lake = f"{scratch}/shared"
    earlier = P.green_taxi_etl(spark, sf01, months=("2020-01",), lake_dir=lake).count()
    batch = P.green_taxi_etl(spark, sf01, lake_dir=lake)
    assert earlier > 0
    assert_matches(batch, sf01, "green_taxi_etl")


def test_clustered_table_files_are_sorted_by_pickup_zone(spark, sf01, scratch):
    import glob

    import pyarrow.parquet as pq

    table = f"{scratch}/clustered"
    P.partition_cluster_trips(spark, sf01, table_dir=table)
    files = glob.glob(f"{table}/pickup_date=*/*.parquet")
    assert files
    for f in files:
        zones = pq.read_table(f, columns=["PULocationID"]).column(0).to_pylist()
        assert zones == sorted(zones), f


def test_ingest_writes_zone_table_unchanged(spark, sf01):
    from farebox.sinks.database import read_table_back

    P.ingest_trips_and_zones(spark, sf01, schema="ingest_check", zones_table="zones")
    stored = read_table_back(spark, "ingest_check", "zones")
    source = spark.read.parquet(f"{sf01}/zones.parquet")
    assert stored.columns == source.columns and stored.dtypes == source.dtypes
    ok, why = rows_equal(spark_rows(stored), spark_rows(source))
    assert ok, why


def test_etl_database_table_holds_the_lake_rows(spark, sf01):
    from farebox.sinks.database import read_table_back

    lake_rows = spark_rows(P.green_taxi_etl(spark, sf01, schema="etl_check", table="green_taxi"))
    ok, why = rows_equal(spark_rows(read_table_back(spark, "etl_check", "green_taxi")), lake_rows)
    assert ok, why


def test_day_table_is_written_once_for_each_state_of_its_source(spark, tmp_path, sf001):
    trips = spark.read.parquet(f"{sf001}/green_trips.parquet")
    trips.write.parquet(f"{tmp_path}/green_trips.parquet")
    path = P.day_table(spark, str(tmp_path))
    files = {f: os.stat(f.removeprefix("file://")).st_mtime_ns for f in spark.read.parquet(path).inputFiles()}
    assert P.day_table(spark, str(tmp_path)) == path
    assert {f: os.stat(f.removeprefix("file://")).st_mtime_ns for f in spark.read.parquet(path).inputFiles()} == files
    trips.limit(5).write.mode("append").parquet(f"{tmp_path}/green_trips.parquet")
    again = P.day_table(spark, str(tmp_path))
    assert again != path and spark.read.parquet(again).count() == trips.count() + 5
