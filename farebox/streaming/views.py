"""Views kept current as yellow trips arrive, in any order and batching.

* Zone-pair statistics are an ordinary stateful aggregation: a stream-static
  join with the zone table, then min / max / sum / count per directed pair
  of zone names, emitted in complete mode. State is bounded by the number of
  zone pairs.
* The latest-dropoff and trailing-window views are dynamic filters: a row
  belongs to the view only while it is tied at, or close enough to, the
  latest time seen. With append-only input the latest time never falls, so a
  row that leaves the view never returns. Each micro-batch unions what the
  previous batch retained with its own rows, recomputes the latest time and
  keeps what still qualifies; the retained rows or counts are a versioned
  table, so a replayed batch gives the same result.

The trip table is streamed in place. Given a ``run_dir``, a later call takes
only the trips that have arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.joins import join_zone
from farebox.operators.ranking import rank_bounded, rows_at_max
from farebox.plans.adhoc import YELLOW_DROPOFF, YELLOW_PICKUP
from farebox.session import run_folder
from farebox.sources.tables import read_table, stream_table, table_path
from farebox.streaming.state import BatchState, run_available


YELLOW_COLUMNS = ["PULocationID", "DOLocationID", YELLOW_PICKUP, YELLOW_DROPOFF]


def yellow_stream(spark: SparkSession, folder: str, columns: list[str] = YELLOW_COLUMNS) -> DataFrame:
    """The yellow trip table as a stream, read in place; only ``columns`` are read."""
    return stream_table(spark, table_path(folder, "yellow_trips"), read_table(spark, folder, "yellow_trips").schema).select(*columns)


def _keep_current(trips: DataFrame, update, checkpoint: str) -> None:
    """Run ``update`` on the trips that have arrived since the last run."""
    run_available(
        lambda: trips.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


# --- latest dropoff ---------------------------------------------------------

LATEST_SCHEMA = f"DOLocationID long, {YELLOW_DROPOFF} timestamp_ntz"


def latest_dropoff_update(state: BatchState):
    """Per batch: keep only the rows tied at the latest dropoff seen so far."""

    def update(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("DOLocationID", YELLOW_DROPOFF).filter(F.col(YELLOW_DROPOFF).isNotNull())
        prev = state.previous(batch_id)
        if prev is not None:
            rows = prev.unionByName(rows)
        state.write(rows_at_max(rows, YELLOW_DROPOFF), batch_id)

    return update


def latest_dropoff_view(state: BatchState, zones: DataFrame) -> DataFrame:
    latest = state.read_latest(LATEST_SCHEMA)
    out = join_zone(latest, zones, "DOLocationID", "LocationID", {"Zone": "taxi_zone"}, how="inner")
    return out.select("taxi_zone", F.col(YELLOW_DROPOFF).alias("latest_dropoff_time"))


def mv_latest_dropoff(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Zone(s) of the latest yellow dropoff, maintained batch by batch."""
    run = run_dir or run_folder(spark, "mv_latest")
    state = BatchState(spark, f"{run}/state")
    _keep_current(yellow_stream(spark, folder, ["DOLocationID", YELLOW_DROPOFF]), latest_dropoff_update(state), f"{run}/checkpoint")
    return latest_dropoff_view(state, read_table(spark, folder, "zones"))


# --- trailing window of pickups ---------------------------------------------

WINDOW_SCHEMA = f"PULocationID long, {YELLOW_PICKUP} timestamp_ntz, trips long"


def trailing_window_update(state: BatchState, hours: float):
    """Per batch: keep counts of pickups strictly within ``hours`` of the latest pickup seen.

    One count per zone and second, so the state is bounded by the window and
    the zones, however many trips arrive.
    """
    seconds = int(round(hours * 3600))

    def update(batch: DataFrame, batch_id: int) -> None:
        key = ["PULocationID", YELLOW_PICKUP]
        rows = batch.filter(F.col(YELLOW_PICKUP).isNotNull()).groupBy(*key).agg(F.count(F.lit(1)).alias("trips"))
        prev = state.previous(batch_id)
        if prev is not None:
            rows = prev.unionByName(rows).groupBy(*key).agg(F.sum("trips").alias("trips"))
        latest = rows.agg(F.max(YELLOW_PICKUP).alias("__latest"))
        kept = rows.join(
            F.broadcast(latest),
            F.col(YELLOW_PICKUP) > F.col("__latest") - F.make_dt_interval(secs=F.lit(seconds)),
        ).drop("__latest")
        state.write(kept, batch_id)

    return update


def busiest_zones_view(state: BatchState, zones: DataFrame) -> DataFrame:
    kept = state.read_latest(WINDOW_SCHEMA)
    out = join_zone(kept, zones, "PULocationID", "LocationID", {"Zone": "zone"}, how="inner")
    counts = out.groupBy("zone").agg(F.sum("trips").alias("trips"))
    return rank_bounded(counts, "busy_rank", [F.col("trips").desc(), F.col("zone").asc_nulls_last()])


def mv_busiest_zones(spark: SparkSession, folder: str, hours: float = 17, run_dir: str | None = None) -> DataFrame:
    """Pickups per zone within the hours before the latest pickup, maintained batch by batch."""
    run = run_dir or run_folder(spark, "mv_busiest")
    state = BatchState(spark, f"{run}/state")
    _keep_current(yellow_stream(spark, folder, ["PULocationID", YELLOW_PICKUP]), trailing_window_update(state, hours), f"{run}/checkpoint")
    return busiest_zones_view(state, read_table(spark, folder, "zones"))


# --- zone-pair statistics ---------------------------------------------------

PAIR_SCHEMA = (
    "pickup_zone string, dropoff_zone string, min_trip_seconds bigint, max_trip_seconds bigint, "
    "sum_trip_seconds bigint, trips bigint"
)


def zone_pair_aggregate(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Streaming-safe running totals per directed zone-name pair."""
    t = trips.select(
        "PULocationID",
        "DOLocationID",
        F.timestamp_diff("SECOND", F.col(YELLOW_PICKUP), F.col(YELLOW_DROPOFF)).alias("secs"),
    )
    t = join_zone(t, zones, "PULocationID", "LocationID", {"Zone": "pickup_zone"}, how="inner")
    t = join_zone(t, zones, "DOLocationID", "LocationID", {"Zone": "dropoff_zone"}, how="inner")
    return t.groupBy("pickup_zone", "dropoff_zone").agg(
        F.min("secs").alias("min_trip_seconds"),
        F.max("secs").alias("max_trip_seconds"),
        F.sum("secs").alias("sum_trip_seconds"),
        F.count(F.lit(1)).alias("trips"),
    )


def zone_pair_view(totals: DataFrame) -> DataFrame:
    return totals.select(
        "pickup_zone",
        "dropoff_zone",
        "min_trip_seconds",
        "max_trip_seconds",
        (F.col("sum_trip_seconds") / F.col("trips")).alias("avg_trip_seconds"),
        "trips",
    )


def run_zone_pairs(trips: DataFrame, zones: DataFrame, state: BatchState, checkpoint: str) -> None:
    """Bring the stored totals up to date with the trips that have arrived."""
    run_available(
        lambda: zone_pair_aggregate(trips, zones)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: state.write(batch, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def mv_zone_pair_stats(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Per-zone-pair trip-time statistics, maintained as yellow trips arrive."""
    run = run_dir or run_folder(spark, "mv_pairs")
    state = BatchState(spark, f"{run}/state")
    run_zone_pairs(yellow_stream(spark, folder), read_table(spark, folder, "zones"), state, f"{run}/checkpoint")
    return zone_pair_view(state.read_latest(PAIR_SCHEMA))


def mv_trip_time_anomalies(spark: SparkSession, folder: str, factor: float = 10, run_dir: str | None = None) -> DataFrame:
    """Zone pairs whose longest trip is at least ``factor`` times their average trip time."""
    view = mv_zone_pair_stats(spark, folder, run_dir)
    return view.filter(F.col("max_trip_seconds") >= F.lit(factor) * F.col("avg_trip_seconds"))
