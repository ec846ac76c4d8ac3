"""Physical-plan properties the jobs rely on at scale."""

import pytest

from farebox.plans import adhoc, models


def _plan(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


BATCH_JOBS = [
    (models, "dm_monthly_zone_revenue"),
    (models, "fact_fhv_trips"),
    (adhoc, "borough_revenue"),
    (adhoc, "trips_per_zone"),
    (adhoc, "zone_pair_trip_stats"),
    (adhoc, "trailing_window_pickups"),
    (adhoc, "latest_dropoff_zones"),
    (models, "monthly_trips_by_service"),
]


@pytest.mark.parametrize("module,name", BATCH_JOBS, ids=[n for _, n in BATCH_JOBS])
def test_no_python_evaluation_and_zones_broadcast(spark, sf001, module, name):
    plan = _plan(spark, getattr(module, name)(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_date_ranges_reach_the_scan(spark, sf001):
    plan = _plan(spark, adhoc.trips_on_day(spark, sf001))
    assert "GreaterThanOrEqual(lpep_pickup_datetime,2019-09-18T00:00)" in plan
    assert "LessThan(lpep_pickup_datetime,2019-09-19T00:00)" in plan
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,lpep_dropoff_datetime:timestamp_ntz>" in plan


def test_dedup_is_trimmed_before_the_shuffle(spark, sf001):
    plan = _plan(spark, models.stg_green_tripdata(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_tail_is_a_per_task_top_k(spark, sf001):
    plan = _plan(spark, adhoc.fhv_tail_by_duration(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_aggregations_are_partial_before_the_shuffle(spark, sf001):
    plan = _plan(spark, models.dm_monthly_zone_revenue(spark, sf001))
    assert plan.count("HashAggregate") >= 2


def test_june_query_filters_on_the_partition_column(spark, sf001):
    from farebox.plans import pipelines

    import re

    plan = _plan(spark, pipelines.june_distinct_zones(spark, sf001))
    filters = re.search(r"PartitionFilters: \[(.*)\]", plan).group(1)
    assert re.search(r"pickup_date#\d+ >= 2020-06-01", filters)
    assert re.search(r"pickup_date#\d+ <= 2020-06-30", filters)
