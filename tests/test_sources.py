import gzip
import os
from farebox.sinks.database import create_table_as, materialize, read_table_back, replace_table
from farebox.sources import files
from tests.duckdb_compare import rows_equal, spark_rows


def _write(path, text, compress=False):
    if compress:
        with gzip.open(path, "wt") as f:
            f.write(text)
    else:
        with open(path, "w") as f:
            f.write(text)


# Made-up monthly files for the tests: headers in different orders, '2.0' integers.
JAN = "VendorID,lpep_pickup_datetime,passenger_count,trip_distance\n1,2019-01-01 00:10:00,1,1.5\n2,2019-01-02 00:00:00,,0.0\n"
FEB = "passenger_count,VendorID,trip_distance,lpep_pickup_datetime,congestion_surcharge\n2.0,2.0,3.25,2019-02-01 08:00:00,2.75\n"


def test_inferred_and_column_reads(spark, scratch):
    _write(f"{scratch}/z.csv", "LocationID,Borough,Zone,service_zone\n1,EWR,Newark Airport,EWR\n2,Queens,Jamaica Bay,Boro Zone\n")
    inferred = files.read_csv_inferred(spark, f"{scratch}/z.csv")
    assert dict(inferred.dtypes)["LocationID"] == "int"
    assert files.read_csv_columns(spark, f"{scratch}/z.csv", ["Zone"]).columns == ["Zone"]
    seed = files.read_zone_seed(spark, f"{scratch}/z.csv")
    assert dict(seed.dtypes)["LocationID"] == "bigint"


def test_records_schema_grows_and_concat_by_name(spark, scratch):
    os.makedirs(f"{scratch}/people")
    _write(f"{scratch}/people/1.json", '{"ID": 1, "Name": "Person_1", "Age": 26}\n')
    _write(f"{scratch}/people/2.json", '{"ID": 3, "Name": "Person_3", "Age": 33, "Occupation": "Job_3"}\n')
    df = files.read_records(spark, f"{scratch}/people")
    assert set(df.columns) == {"ID", "Name", "Age", "Occupation"}
    a = spark.createDataFrame([(1, "x")], "ID long, Name string")
    b = spark.createDataFrame([(2, "job")], "ID long, Occupation string")
    got = spark_rows(files.concat_by_name([a, b]))
    ok, why = rows_equal(got, [(1, "x", None), (2, None, "job")])
    assert ok, why


def test_sql_over_views_and_tables(spark, scratch):
    trips = spark.createDataFrame([(1, 10.0), (1, 5.0), (2, 1.0)], "zone long, total double")
    out = files.sql_over_views(spark, {"trips_v": trips}, "SELECT zone, sum(total) AS t FROM trips_v GROUP BY zone")
    ok, why = rows_equal(spark_rows(out), [(1, 15.0), (2, 1.0)])
    assert ok, why
    stored = create_table_as(out, "zone_totals_t", f"{scratch}/zt")
    assert stored.count() == 2
    view = materialize(out, "zone_totals_v")
    assert view.count() == 2
    replace_table(trips, "farebox_test_db", "trips", location=f"{scratch}/db")
    replace_table(trips.limit(1), "farebox_test_db", "trips", location=f"{scratch}/db")
    assert read_table_back(spark, "farebox_test_db", "trips").count() == 1


def test_external_table_and_views_query_files_in_place(spark, sf001):
    from farebox.sources.tables import external_table, register_views

    external_table(spark, "green_ext", f"{sf001}/green_*.parquet")
    n_ext = spark.sql("SELECT count(*) FROM green_ext").first()[0]
    register_views(spark, sf001, ["green_trips", "zones"])
    n_view = spark.sql("SELECT count(*) FROM green_trips").first()[0]
    assert n_ext == n_view == spark.read.parquet(f"{sf001}/green_trips.parquet").count()
    joined = spark.sql("SELECT z.Borough, count(*) FROM green_trips g JOIN zones z ON g.PULocationID = z.LocationID GROUP BY 1")
    assert joined.count() > 0
