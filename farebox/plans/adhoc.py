"""Ad hoc trip questions: day counts, longest trips, revenue, tips, zones.

Each job reads only the columns it needs, filters with ranges that reach the
Parquet scan, joins the zone lookup by broadcast after a size check, and
aggregates with partial aggregation before any shuffle. Rankings run only
over aggregated results whose size is bounded by the zone table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.casts import MONEY
from farebox.functions.dates import day_start, in_month, in_year, month_start, ntz, on_day
from farebox.functions.trips import trip_seconds, whole_hours
from farebox.operators.joins import join_zone
from farebox.operators.ranking import rank_bounded, rows_at_max, rows_at_max_bounded, top_k
from farebox.sources.tables import read_table

GREEN_PICKUP, GREEN_DROPOFF = "lpep_pickup_datetime", "lpep_dropoff_datetime"
YELLOW_PICKUP, YELLOW_DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"


def _green(spark, folder):
    return read_table(spark, folder, "green_trips")


def _zones(spark, folder):
    return read_table(spark, folder, "zones")


def trips_on_day(spark: SparkSession, folder: str, day: str = "2019-09-18") -> DataFrame:
    """Green trips that start and end on one calendar date."""
    g = _green(spark, folder)
    return g.filter(on_day(GREEN_PICKUP, day) & on_day(GREEN_DROPOFF, day)).agg(
        F.count(F.lit(1)).alias("trips")
    )


def trips_on_day_18_any_month(spark: SparkSession, folder: str, day_of_month: int = 18) -> DataFrame:
    """Green trips whose pickup and dropoff both fall on a given day of any month."""
    g = _green(spark, folder)
    cond = (F.dayofmonth(GREEN_PICKUP) == day_of_month) & (F.dayofmonth(GREEN_DROPOFF) == day_of_month)
    return g.filter(cond).agg(F.count(F.lit(1)).alias("trips"))


def longest_trip_day(spark: SparkSession, folder: str) -> DataFrame:
    """Pickup date(s) of the longest green trip by distance, ties all returned."""
    g = _green(spark, folder).select(F.to_date(GREEN_PICKUP).alias("pickup_date"), "trip_distance")
    return rows_at_max(g, "trip_distance").select("pickup_date", "trip_distance").distinct()


def longest_trip_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Longest green trip distance on each pickup date."""
    g = _green(spark, folder)
    return g.groupBy(F.to_date(GREEN_PICKUP).alias("pickup_date")).agg(
        F.max("trip_distance").alias("max_trip_distance")
    )


def borough_revenue(
    spark: SparkSession,
    folder: str,
    day: str = "2019-09-18",
    drop_unknown: bool = False,
    min_total: float | None = None,
) -> DataFrame:
    """Total amount of green trips picked up on one day, per pickup borough, ranked.

    Unmatched pickup zones are kept as a NULL borough. Sums are exact decimals
    turned into doubles at the end. ``drop_unknown`` and ``min_total`` are
    optional filters, off by default.
    """
    g = _green(spark, folder).filter(on_day(GREEN_PICKUP, day)).select("PULocationID", "total_amount")
    g = join_zone(g, _zones(spark, folder), "PULocationID", "LocationID", {"Borough": "borough"}, how="left")
    if drop_unknown:
        g = g.filter(F.col("borough").isNull() | (F.col("borough") != "Unknown"))
    out = g.groupBy("borough").agg(F.sum(F.col("total_amount").cast(MONEY)).cast("double").alias("total_amount"))
    if min_total is not None:
        out = out.filter(F.col("total_amount") > F.lit(min_total))
    return rank_bounded(out, "revenue_rank", [F.col("total_amount").desc(), F.col("borough").asc_nulls_last()])


def zone_id_by_name(zones: DataFrame, name: str) -> int:
    """The one zone id whose Zone equals ``name`` exactly; fails on none or several."""
    ids = [r[0] for r in zones.filter(F.col("Zone") == F.lit(name)).select("LocationID").distinct().limit(2).collect()]
    if len(ids) != 1:
        raise ValueError(f"zone name {name!r} matches {len(ids) if ids else 'no'} zone ids")
    return ids[0]


def max_tip_by_dropoff_zone(
    spark: SparkSession, folder: str, pickup_zone: str = "Café Row", month: str | None = None
) -> DataFrame:
    """Largest tip per dropoff zone for green trips picked up in one named zone, in one month if given."""
    zones = _zones(spark, folder)
    zone_id = zone_id_by_name(zones, pickup_zone)
    g = _green(spark, folder).filter(F.col("PULocationID") == F.lit(zone_id))
    if month is not None:
        g = g.filter(in_month(GREEN_PICKUP, month))
    g = g.select("DOLocationID", "tip_amount")
    g = join_zone(g, zones, "DOLocationID", "LocationID", {"Zone": "dropoff_zone"}, how="left")
    out = g.groupBy("dropoff_zone").agg(F.max("tip_amount").alias("max_tip"))
    return rank_bounded(out, "tip_rank", [F.col("max_tip").desc(), F.col("dropoff_zone").asc_nulls_last()])


def green_year_counts(spark: SparkSession, folder: str, year: int = 2020) -> DataFrame:
    """Rows, zero-fare rows and exact distinct pickup zones of one year of green trips."""
    g = _green(spark, folder).filter(in_year(GREEN_PICKUP, year))
    return g.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("fare_amount") == 0).alias("zero_fare_rows"),
        F.count_distinct("PULocationID").alias("distinct_pickup_zones"),
    )


def _fhv(spark, folder):
    return read_table(spark, folder, "fhv_trips")


def pickups_on_day(trips: DataFrame, day: str | dt.date, ts: str = "pickup_datetime") -> DataFrame:
    """Pickups on one day, by calendar date and by a to-the-second range.

    The second count uses the inclusive range 00:00:00 to 23:59:59, so a
    pickup in the last fraction of a second of the day is left out.
    """
    start = day_start(day)
    last_second = start + dt.timedelta(days=1, seconds=-1)
    t = F.col(ts)
    return trips.filter(on_day(t, day)).select(t).agg(
        F.count(F.lit(1)).alias("by_date"),
        F.count_if(t.between(ntz(start), ntz(last_second))).alias("by_timestamp_range"),
    )


def fhv_trips_on_day(spark: SparkSession, folder: str, day: str = "2019-10-15") -> DataFrame:
    """For-hire pickups on one day, by calendar date and by the to-the-second range."""
    return pickups_on_day(_fhv(spark, folder), day)


def _fhv_with_duration(spark, folder):
    f = _fhv(spark, folder).filter(F.col("pickup_datetime").isNotNull() & F.col("dropOff_datetime").isNotNull())
    return f.withColumn("duration_seconds", trip_seconds(F.col("pickup_datetime"), F.col("dropOff_datetime")))


def longest_fhv_trip(spark: SparkSession, folder: str) -> DataFrame:
    """The longest for-hire trip(s) by duration, in fractional and whole hours."""
    f = _fhv_with_duration(spark, folder).select(
        "dispatching_base_num", "pickup_datetime", "dropOff_datetime", "duration_seconds"
    )
    return rows_at_max(f, "duration_seconds").select(
        "dispatching_base_num",
        "pickup_datetime",
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        (F.col("duration_seconds") / F.lit(3600.0)).alias("hours"),
        whole_hours(F.col("duration_seconds")).alias("whole_hours"),
    )


FHV_TAIL_ORDER = [
    "pickup_datetime",
    "dispatching_base_num",
    "PUlocationID",
    "DOlocationID",
    "SR_Flag",
    "Affiliated_base_number",
]


def fhv_tail_by_duration(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` for-hire trips with the longest durations, shortest of them first.

    The last ``n`` rows of the ascending order are the first ``n`` of the
    reversed order, so the job is a per-task top-k with no global sort.
    """
    f = _fhv_with_duration(spark, folder)
    reverse = [F.col("duration_seconds").desc()] + [F.col(c).desc_nulls_last() for c in FHV_TAIL_ORDER]
    tail = top_k(f, n, reverse)
    forward = [F.col("duration_seconds").asc()] + [F.col(c).asc_nulls_first() for c in FHV_TAIL_ORDER]
    return rank_bounded(tail, "position", forward).select(
        "position",
        "dispatching_base_num",
        "pickup_datetime",
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        "duration_seconds",
    )


def _fhv_zone_counts(spark, folder, month):
    f = _fhv(spark, folder).filter(in_month("pickup_datetime", month)).select("PUlocationID")
    f = join_zone(f, _zones(spark, folder), "PUlocationID", "LocationID", {"Zone": "zone"}, how="left")
    return f.groupBy("zone").agg(F.count(F.lit(1)).alias("trips"))


def trips_per_zone(spark: SparkSession, folder: str, month: str = "2019-10") -> DataFrame:
    """For-hire trips of one month per pickup zone name; unmatched ids form a NULL group."""
    return _fhv_zone_counts(spark, folder, month)


def least_frequent_zone(spark: SparkSession, folder: str, month: str = "2019-10") -> DataFrame:
    """Pickup zone name(s) with the fewest for-hire trips in a month."""
    return rows_at_max_bounded(_fhv_zone_counts(spark, folder, month), "trips", largest=False)


def distinct_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct vendor codes of the green trips, NULL included."""
    return _green(spark, folder).select("VendorID").distinct()


def _yellow(spark, folder):
    return read_table(spark, folder, "yellow_trips")


def latest_dropoffs(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone of each trip whose dropoff equals the latest dropoff time."""
    latest = rows_at_max(trips.select("DOLocationID", YELLOW_DROPOFF), YELLOW_DROPOFF)
    out = join_zone(latest, zones, "DOLocationID", "LocationID", {"Zone": "taxi_zone"}, how="inner")
    return out.select("taxi_zone", F.col(YELLOW_DROPOFF).alias("latest_dropoff_time"))


def latest_dropoff_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Dropoff zone of the yellow trip(s) with the latest dropoff time."""
    return latest_dropoffs(_yellow(spark, folder), _zones(spark, folder))


def trailing_pickups(trips: DataFrame, zones: DataFrame, hours: float = 17) -> DataFrame:
    """Pickups per zone strictly within ``hours`` before the latest pickup, ranked.

    The latest pickup is taken over all trips before the zone match, so a trip
    in an unknown zone can still set the window.
    """
    ts = F.col(YELLOW_PICKUP)
    latest = trips.agg(F.max(ts).alias("__latest"))
    seconds = int(round(hours * 3600))
    recent = trips.select("PULocationID", ts).join(
        F.broadcast(latest), ts > F.col("__latest") - F.make_dt_interval(secs=F.lit(seconds)), "inner"
    )
    recent = join_zone(recent, zones, "PULocationID", "LocationID", {"Zone": "zone"}, how="inner")
    counts = recent.groupBy("zone").agg(F.count(F.lit(1)).alias("trips"))
    return rank_bounded(counts, "busy_rank", [F.col("trips").desc(), F.col("zone").asc_nulls_last()])


def trailing_window_pickups(spark: SparkSession, folder: str, hours: float = 17) -> DataFrame:
    """Yellow pickups per zone in the hours before the latest pickup, busiest first."""
    return trailing_pickups(_yellow(spark, folder), _zones(spark, folder), hours)


def zone_pair_stats(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Min, max and mean trip seconds and trip count per directed zone-name pair."""
    t = trips.select(
        "PULocationID",
        "DOLocationID",
        trip_seconds(F.col(YELLOW_PICKUP), F.col(YELLOW_DROPOFF)).alias("secs"),
    )
    zones = zones
    t = join_zone(t, zones, "PULocationID", "LocationID", {"Zone": "pickup_zone"}, how="inner")
    t = join_zone(t, zones, "DOLocationID", "LocationID", {"Zone": "dropoff_zone"}, how="inner")
    return t.groupBy("pickup_zone", "dropoff_zone").agg(
        F.min("secs").alias("min_trip_seconds"),
        F.max("secs").alias("max_trip_seconds"),
        (F.sum("secs") / F.count("secs")).alias("avg_trip_seconds"),
        F.count(F.lit(1)).alias("trips"),
    )


def zone_pair_trip_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Trip-time statistics per directed pair of yellow pickup and dropoff zone names."""
    return zone_pair_stats(_yellow(spark, folder), _zones(spark, folder))


def slowest_zone_pair(spark: SparkSession, folder: str) -> DataFrame:
    """The zone pair(s) with the highest average trip time."""
    return rows_at_max_bounded(zone_pair_trip_stats(spark, folder), "avg_trip_seconds")


def fhv_trips_by_base(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire trips per dispatching base and pickup month, base numbers normalised.

    Base numbers arrive in mixed case and with stray blanks; they are trimmed
    and upper-cased so one base is one group. ``spellings`` counts the raw
    forms seen. A few bases carry most trips; partial aggregation collapses
    each base to one row per task before the shuffle.
    """
    raw = F.col("dispatching_base_num")
    f = _fhv(spark, folder).select(
        F.upper(F.trim(raw)).alias("base_num"),
        F.trunc(F.to_date("pickup_datetime"), "month").alias("trip_month"),
        raw,
        "SR_Flag",
    )
    return f.groupBy("base_num", "trip_month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("SR_Flag") == "1").alias("shared_trips"),
        F.count_distinct(raw).alias("spellings"),
    )


def approx_distinct_pickup_zones(spark: SparkSession, folder: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct pickup zones per service and pickup month (HyperLogLog++).

    Each task keeps a fixed-size sketch per group, so the cost does not grow
    with the number of trips per zone; ``rsd`` is the target relative error.
    """
    parts = [
        ("Yellow", "yellow_trips", "tpep_pickup_datetime", "PULocationID"),
        ("Green", "green_trips", "lpep_pickup_datetime", "PULocationID"),
        ("FHV", "fhv_trips", "pickup_datetime", "PUlocationID"),
    ]
    frames = [
        read_table(spark, folder, table).select(
            F.lit(service).alias("service"),
            month_start(ts).alias("pickup_month"),
            F.col(zone).cast("bigint").alias("zone"),
        )
        for service, table, ts, zone in parts
    ]
    trips = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return trips.groupBy("service", "pickup_month").agg(
        F.approx_count_distinct("zone", rsd).cast("bigint").alias("approx_zones")
    )


def zone_pair_duration_percentiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th-percentile trip seconds per directed zone-name pair.

    ``percentile_approx`` keeps a fixed-size summary per group on each task
    and merges them after the shuffle, so a busy pair costs no more memory
    than a quiet one; the rank error is at most ``trips / accuracy``. A pair
    whose 95th percentile sits far above its median has a long tail worth a
    look, without fixing a ratio in advance.
    """
    t = _yellow(spark, folder).select(
        "PULocationID", "DOLocationID", trip_seconds(F.col(YELLOW_PICKUP), F.col(YELLOW_DROPOFF)).alias("secs")
    )
    zones = _zones(spark, folder)
    t = join_zone(t, zones, "PULocationID", "LocationID", {"Zone": "pickup_zone"}, how="inner")
    t = join_zone(t, zones, "DOLocationID", "LocationID", {"Zone": "dropoff_zone"}, how="inner")
    out = t.groupBy("pickup_zone", "dropoff_zone").agg(
        F.percentile_approx("secs", [0.5, 0.95], accuracy).alias("p"),
        F.count(F.lit(1)).alias("trips"),
    )
    return out.select(
        "pickup_zone",
        "dropoff_zone",
        F.col("p")[0].alias("median_trip_seconds"),
        F.col("p")[1].alias("p95_trip_seconds"),
        "trips",
    )


def fhv_shared_ride_share(spark: SparkSession, folder: str) -> DataFrame:
    """Trips, shared trips and the shared share per for-hire pickup zone name and month.

    Unmatched or missing pickup ids form the NULL zone group; a ride is shared
    when its flag is '1'.
    """
    f = _fhv(spark, folder).select("PUlocationID", "pickup_datetime", "SR_Flag")
    f = join_zone(f, _zones(spark, folder), "PUlocationID", "LocationID", {"Zone": "zone"}, how="left")
    out = f.groupBy("zone", month_start("pickup_datetime").alias("trip_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("SR_Flag") == "1").alias("shared_trips"),
    )
    return out.withColumn("shared_share", F.col("shared_trips") / F.col("trips"))


def base_affiliation_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """For-hire trips whose dispatching and affiliated bases differ, per dispatching base and pickup month.

    Base numbers are compared trimmed and in upper case. The share is taken of
    the trips that name an affiliated base, and is NULL where none does.
    """
    base, other = (F.upper(F.trim(c)) for c in ("dispatching_base_num", "Affiliated_base_number"))
    out = _fhv(spark, folder).groupBy(base.alias("base"), month_start("pickup_datetime").alias("pickup_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(other != "").alias("affiliated_trips"),
        F.count_if((other != "") & (other != base)).alias("mismatched_trips"),
    )
    share = F.when(F.col("affiliated_trips") > 0, F.col("mismatched_trips") / F.col("affiliated_trips"))
    return out.withColumn("mismatch_share", share)
