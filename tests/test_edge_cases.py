import datetime as dt
import decimal

from pyspark.sql import functions as F

from farebox.functions.casts import lenient_long, money
from farebox.functions.trips import payment_description, snake_case, surrogate_key, trip_seconds, whole_hours
from farebox.plans import adhoc, models
from farebox.plans.pipelines import clean_green_batch
from tests.duckdb_compare import rows_equal

T0 = dt.datetime(2019, 1, 1, 10, 0, 0)

GREEN_DDL = (
    "VendorID long, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID long, PULocationID long, DOLocationID long, passenger_count long, "
    "trip_distance double, fare_amount double, extra double, mta_tax double, tip_amount double, "
    "tolls_amount double, ehail_fee double, improvement_surcharge double, total_amount double, "
    "payment_type long, trip_type long, congestion_surcharge double"
)


def green_row(vendor=1, pickup=T0, dropoff=None, pu=1, do=2, pax=1, dist=1.0, fare=1.75, pay=1):
    dropoff = dropoff or pickup + dt.timedelta(minutes=10)
    return (vendor, pickup, dropoff, "N", 1, pu, do, pax, dist, fare, 0.5, 0.5, 0.0, 0.0, None, 0.3, fare + 1.3, pay, 1, 2.75)


def test_survivor_does_not_depend_on_input_order(spark):
    a = green_row(dropoff=T0 + dt.timedelta(minutes=5), fare=9.0)
    b = green_row(dropoff=T0 + dt.timedelta(minutes=3), fare=7.0)
    one = models.stage_green(spark.createDataFrame([a, b], GREEN_DDL)).collect()
    two = models.stage_green(spark.createDataFrame([b, a], GREEN_DDL)).collect()
    assert len(one) == len(two) == 1
    assert one[0]["fare_amount"] == two[0]["fare_amount"] == decimal.Decimal("7.000000000")


def test_money_is_exact_and_payment_codes_decode(spark):
    rows = [green_row(fare=1.75, pay=None), green_row(vendor=2, fare=1.75, pay=7), green_row(vendor=1, pickup=T0 + dt.timedelta(hours=1), pay=3)]
    got = {(r["vendorid"], r["payment_type"]): (r["fare_amount"], r["payment_type_description"]) for r in models.stage_green(spark.createDataFrame(rows, GREEN_DDL)).collect()}
    assert got[(1, 0)] == (decimal.Decimal("1.750000000"), "EMPTY")
    assert got[(2, 7)][1] == "EMPTY"
    assert got[(1, 3)][1] == "No charge"


def test_null_vendor_rows_drop(spark):
    staged = models.stage_green(spark.createDataFrame([green_row(vendor=None), green_row()], GREEN_DDL))
    assert staged.count() == 1


def test_lenient_integer_text(spark):
    df = spark.createDataFrame([("1",), ("1.0",), ("x",), (None,), ("2.5",)], "t string")
    got = [r[0] for r in df.select(lenient_long(F.col("t"))).collect()]
    assert got == [1, 1, None, None, 3]


def test_whole_and_fractional_hours(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 1, 1, 0, 45), dt.datetime(2019, 1, 1, 2, 15))], "a timestamp_ntz, b timestamp_ntz")
    r = df.select(trip_seconds(F.col("a"), F.col("b")).alias("s")).select("s", whole_hours(F.col("s")).alias("h"), (F.col("s") / 3600.0).alias("f")).first()
    assert (r["s"], r["h"], r["f"]) == (5400, 1, 1.5)
    neg = spark.createDataFrame([(-5400,)], "s long").select(whole_hours(F.col("s"))).first()[0]
    assert neg == -1


def test_surrogate_key_separates_null_positions(spark):
    df = spark.createDataFrame([(None, "a"), ("a", None)], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key(F.col("x"), F.col("y"))).collect()]
    assert keys[0] != keys[1]


def test_snake_case_names():
    assert snake_case("VendorID") == "vendor_id"
    assert snake_case("PULocationID") == "pulocation_id"
    assert snake_case("lpep_pickup_datetime") == "lpep_pickup_datetime"
    assert snake_case("RatecodeID") == "ratecode_id"


def test_empty_trips_filtered_including_nan(spark):
    ddl = "VendorID long, lpep_pickup_datetime timestamp_ntz, passenger_count long, trip_distance double"
    rows = [(1, T0, 1, 0.0), (1, T0, 1, -1.0), (1, T0, 1, None), (1, T0, 1, float("nan")), (1, T0, 0, 2.0), (1, T0, 2, 2.0)]
    out = clean_green_batch(spark.createDataFrame(rows, ddl))
    assert out.columns == ["vendor_id", "lpep_pickup_datetime", "passenger_count", "trip_distance", "lpep_pickup_date"]
    assert [tuple(r)[2:4] for r in out.collect()] == [(2, 2.0)]


YELLOW_DDL = "VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID long, DOLocationID long"


def _zones(spark):
    return spark.createDataFrame([(1, "B", "A"), (2, "B", "B"), (3, "B", "A")], "LocationID int, Borough string, Zone string")


def test_trailing_window_bound_is_strict_and_orphans_set_it(spark):
    latest = dt.datetime(2022, 1, 3, 17, 0, 0)
    rows = [
        (1, latest, latest, 999, 1),  # orphan zone holds the latest pickup
        (1, latest - dt.timedelta(hours=17), latest, 1, 1),  # exactly 17 hours before: excluded
        (1, latest - dt.timedelta(hours=17) + dt.timedelta(seconds=1), latest, 1, 1),
        (1, latest - dt.timedelta(hours=2), latest, 2, 1),
    ]
    got = adhoc.trailing_pickups(spark.createDataFrame(rows, YELLOW_DDL), _zones(spark)).collect()
    ok, why = rows_equal([tuple(r) for r in got], [("A", 1, 1), ("B", 1, 2)])
    assert ok, why


def test_zone_pairs_are_directed_and_names_merge(spark):
    rows = [
        (1, T0, T0 + dt.timedelta(seconds=60), 1, 2),
        (1, T0, T0 + dt.timedelta(seconds=120), 2, 1),
        (1, T0, T0 + dt.timedelta(seconds=180), 3, 2),  # zone 3 shares the name 'A' with zone 1
    ]
    got = adhoc.zone_pair_stats(spark.createDataFrame(rows, YELLOW_DDL), _zones(spark)).collect()
    ok, why = rows_equal([tuple(r) for r in got], [("A", "B", 60, 180, 120.0, 2), ("B", "A", 120, 120, 120.0, 1)])
    assert ok, why


def test_latest_dropoff_keeps_ties_and_drops_unmatched(spark):
    late = dt.datetime(2022, 1, 3, 17, 24, 54)
    rows = [(1, T0, late, 1, 1), (1, T0, late, 1, 1), (1, T0, late, 1, 999), (1, T0, T0, 1, 2)]
    got = adhoc.latest_dropoffs(spark.createDataFrame(rows, YELLOW_DDL), _zones(spark)).collect()
    assert [tuple(r) for r in got] == [("A", late), ("A", late)]


def test_money_helper_turns_nan_into_null(spark):
    df = spark.createDataFrame([(float("nan"),), (2.5,)], "x double")
    assert [r[0] for r in df.select(money("x")).collect()] == [None, decimal.Decimal("2.500000000")]


def test_payment_description_covers_codes(spark):
    df = spark.createDataFrame([(i,) for i in range(0, 8)], "p long")
    got = [r[0] for r in df.select(payment_description(F.col("p"))).collect()]
    assert got == ["EMPTY", "Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip", "EMPTY"]


def test_rank_all_numbers_rows_in_order(spark):
    from farebox.operators.ranking import rank_all

    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id")).repartition(7)
    order = [F.col("k").desc(), F.col("id").asc()]
    got = {(r["k"], r["id"]): r["r"] for r in rank_all(df, "r", order).collect()}
    want = sorted(((r["k"], r["id"]) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [got[t] for t in want] == list(range(1, 5001))


def test_last_fraction_of_a_second_counts_for_the_day_but_not_the_range(spark):
    rows = [(dt.datetime(2019, 10, 15, 23, 59, 59, 500000),), (dt.datetime(2019, 10, 15, 0, 0, 0),), (dt.datetime(2019, 10, 16, 0, 0, 0),)]
    df = spark.createDataFrame(rows, "pickup_datetime timestamp_ntz")
    r = adhoc.pickups_on_day(df, "2019-10-15").first()
    assert (r["by_date"], r["by_timestamp_range"]) == (2, 1)


def test_date_range_and_file_name_helpers(spark):
    from farebox.functions.dates import in_dates
    from farebox.sources.csv_lines import file_month, file_month_start, file_service, file_year

    rows = [(dt.datetime(2020, 6, 1, 0, 0),), (dt.datetime(2020, 6, 30, 23, 59, 59, 900000),), (dt.datetime(2020, 7, 1),)]
    df = spark.createDataFrame(rows, "t timestamp_ntz")
    assert df.filter(in_dates("t", "2020-06-01", "2020-06-30")).count() == 2
    names = spark.createDataFrame([("fhv_tripdata_2019-10-003.csv",), ("green_tripdata_2020-01.csv",)], "n string")
    got = [tuple(r) for r in names.select(file_service(F.col("n")), file_year(F.col("n")), file_month(F.col("n")), file_month_start(F.col("n"))).collect()]
    assert got == [("fhv", 2019, 10, dt.date(2019, 10, 1)), ("green", 2020, 1, dt.date(2020, 1, 1))]
