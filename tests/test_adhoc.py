import pytest

from farebox.plans import adhoc
from tests.duckdb_compare import assert_matches

ADHOC_JOBS = [
    "trips_on_day",
    "trips_on_day_18_any_month",
    "longest_trip_day",
    "longest_trip_per_day",
    "borough_revenue",
    "max_tip_by_dropoff_zone",
    "green_year_counts",
    "fhv_trips_on_day",
    "longest_fhv_trip",
    "fhv_tail_by_duration",
    "trips_per_zone",
    "least_frequent_zone",
    "distinct_vendors",
    "latest_dropoff_zones",
    "trailing_window_pickups",
    "zone_pair_trip_stats",
    "slowest_zone_pair",
    "base_affiliation_mismatch",
    "fhv_trips_by_base",
    "fhv_shared_ride_share",
]


@pytest.mark.parametrize("name", ADHOC_JOBS)
def test_adhoc_matches_reference_sql(spark, sf01, name):
    assert_matches(getattr(adhoc, name)(spark, sf01), sf01, name)


@pytest.mark.parametrize("name", ADHOC_JOBS)
def test_adhoc_on_odd_rows(spark, odd, name):
    assert_matches(getattr(adhoc, name)(spark, odd), odd, name)


def test_duration_percentiles_within_rank_error(spark, sf01):
    import math

    from tests.duckdb_compare import duck

    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in adhoc.zone_pair_duration_percentiles(spark, sf01).collect()}
    con = duck(sf01)
    groups = con.sql(
        """
        SELECT p.Zone, d.Zone, list(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) ORDER BY 1)
        FROM yellow_trips y JOIN zones p ON y.PULocationID = p.LocationID JOIN zones d ON y.DOLocationID = d.LocationID
        GROUP BY 1, 2
        """
    ).fetchall()
    assert len(groups) == len(got)
    for pu, do, secs in groups:
        secs = sorted(secs)
        n = len(secs)
        median, p95, trips = got[(pu, do)]
        assert trips == n
        slack = math.ceil(n / 10_000)
        for q, value in ((0.5, median), (0.95, p95)):
            rank = max(1, math.ceil(q * n))
            lo, hi = secs[max(0, rank - 1 - slack)], secs[min(n - 1, rank - 1 + slack)]
            assert lo <= value <= hi, (pu, do, q, value, lo, hi)
