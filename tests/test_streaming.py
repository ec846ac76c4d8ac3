import datetime as dt

import pytest

from farebox.plans import adhoc
from farebox.streaming import views
from tests.duckdb_compare import rows_equal, spark_rows


YELLOW_DDL = "VendorID long, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID long, DOLocationID long"
ZONES = [(1, "B", "A"), (2, "B", "B"), (3, "B", None)]


def _yellow_rows():
    base = dt.datetime(2022, 1, 1, 0, 0, 0)
    rows = []
    for i in range(60):
        pu = base + dt.timedelta(hours=i)
        rows.append((1, pu, pu + dt.timedelta(minutes=5 + i % 7), 1 + i % 3, 1 + (i * 7) % 4))
    rows.append(rows[-1])  # a repeated trip tied at the latest times
    return rows


def _batches(rows, n):
    shuffled = rows[::-1]  # newest first: out of order
    return [shuffled[i::n] for i in range(n)]


def _grow(spark, folder, rows, ddl, name):
    """Add a part file to a table, as a delivery would."""
    spark.createDataFrame(rows, ddl).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("view,batch", [("mv_zone_pair_stats", "zone_pair_trip_stats"), ("mv_latest_dropoff", "latest_dropoff_zones"), ("mv_busiest_zones", "trailing_window_pickups")])
def test_views_resume_when_the_table_has_grown(spark, scratch, view, batch):
    _grow(spark, scratch, ZONES, "LocationID int, Borough string, Zone string", "zones")
    for part in _batches(_yellow_rows(), 3):
        _grow(spark, scratch, part, YELLOW_DDL, "yellow_trips")
        got = getattr(views, view)(spark, scratch, run_dir=f"{scratch}/run")
        ok, why = rows_equal(spark_rows(got), spark_rows(getattr(adhoc, batch)(spark, scratch)))
        assert ok, why
    again = getattr(views, view)(spark, scratch, run_dir=f"{scratch}/run")  # nothing new
    assert rows_equal(spark_rows(again), spark_rows(got))[0]


ENVELOPE_DDL = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def _message(offset, payload, second=None):
    return (None, payload, "t", 0, offset, dt.datetime(2021, 2, 1, 0, 0, offset if second is None else second), 0)


def _payload(zone, pickup="2020-10-01 00:00:00", extra=""):
    """A made-up trip payload."""
    return f'{{"lpep_pickup_datetime": "{pickup}", "lpep_dropoff_datetime": "2020-10-01 00:09:00", "PULocationID": {zone}{extra}}}'.encode()
