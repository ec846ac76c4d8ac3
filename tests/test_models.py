import pytest

from farebox.plans import models

MODEL_JOBS = [
    "stg_green_tripdata",
    "stg_yellow_tripdata",
    "stg_fhv_tripdata",
    "dim_zones",
    "fact_trips",
    "fact_fhv_trips",
    "dm_monthly_zone_revenue",
    "borough_monthly_revenue",
    "monthly_trips_by_service",
]


def test_for_hire_staging_takes_a_year(spark, sf01):
    from farebox.sources.tables import read_table

    fhv = read_table(spark, sf01, "fhv_trips")
    years = {r[0] for r in models.stage_fhv(fhv, year=2020).selectExpr("year(pickup_datetime)").distinct().collect()}
    assert years == {2020}
