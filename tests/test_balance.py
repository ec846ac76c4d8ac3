import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.plans import balance, models


def test_balance_of_four_trips(spark):
    at = lambda text: dt.datetime.fromisoformat(text)
    rows = [
        (1, "A", at("2020-01-01 08:10"), 2, "B", at("2020-01-01 09:20")),
        (2, "B", at("2020-01-01 09:59:59"), 1, "A", at("2020-01-01 10:00")),
        (1, "A", at("2020-01-01 08:59"), 1, "A", at("2020-01-02 00:05")),
        (1, "A", at("2020-01-01 10:30"), 2, "B", at("2019-12-31 23:00")),  # dropped off before it began
    ]
    columns = "pickup_locationid long, pickup_zone string, pickup_datetime timestamp_ntz, dropoff_locationid long, dropoff_zone string, dropoff_datetime timestamp_ntz"
    got = balance.taxi_balance(spark.createDataFrame(rows, columns)).drop("zone").collect()
    assert sorted((z, f"{h:%d %H}", *rest) for z, h, *rest in got) == [
        (1, "01 08", 2, 0, -2, -2),
        (1, "01 10", 1, 1, 0, -2),
        (1, "02 00", 0, 1, 1, 1),
        (2, "01 09", 1, 1, 0, 0),
        (2, "31 23", 0, 1, 1, 1),
    ]


def test_every_event_of_the_fact_is_counted(spark, sf01):
    found = balance.zone_taxi_balance(spark, sf01).agg(F.sum("pickups"), F.sum("dropoffs")).first()
    assert found[0] == found[1] == models.fact_trips(spark, sf01).count()


def test_the_mart_and_the_reconciliation_agree(spark, sf01):
    found = balance.revenue_mart_reconciliation(spark, sf01).collect()
    for r in found:
        for kind in ("trips", "amount"):
            assert r[f"raw_{kind}"] == sum(r[f"{fate}_{kind}"] for fate in balance.FATES)
    mart = models.dm_monthly_zone_revenue(spark, sf01).groupBy("service_type", "revenue_month")
    mart = mart.agg(F.sum("total_monthly_trips"), F.sum("revenue_monthly_total_amount")).collect()
    assert {tuple(r) for r in mart} == {(r.service_type, r.trip_month, r.mart_trips, r.mart_amount) for r in found if r.mart_trips}
