"""Keeping the stored revenue mart up to date from newly delivered monthly files.

A store holds two tables, both kept by service and month: the staged trips
and the revenue mart. A delivery touches the months in which its trips were
picked up. Only those months are merged and summed again; the files of all
other months stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas
from farebox.functions.dates import month_start
from farebox.operators.partitions import PartitionedTable
from farebox.plans import models
from farebox.session import run_folder
from farebox.sources.csv_lines import checked_records, files_of
from farebox.sources.tables import read_table

TRIP_KEY = ["vendorid", "pickup_datetime"]
MART_COLUMNS = [
    "revenue_zone",
    "revenue_month",
    "service_type",
    *[f"revenue_monthly_{'fare' if c == 'fare_amount' else c}" for c in models.MONEY_COLUMNS],
    "total_monthly_trips",
    "avg_monthly_passenger_count",
    "avg_monthly_trip_distance",
]


@dataclass(frozen=True)
class MartStore:
    """Stored trips and mart below one folder, and the quarantine of rejected lines."""

    trips: PartitionedTable
    mart: PartitionedTable
    quarantine: str


def mart_store(spark: SparkSession, root: str) -> MartStore:
    root = root.rstrip("/")
    return MartStore(
        PartitionedTable(spark, f"{root}/trips", ["service_type", "pickup_month"]),
        PartitionedTable(spark, f"{root}/mart", ["service_type", "revenue_month"]),
        f"{root}/quarantine",
    )


def _by_month(staged: DataFrame, service: str) -> DataFrame:
    return staged.withColumns({"service_type": F.lit(service), "pickup_month": month_start("pickup_datetime")})


def _revenue(trips: DataFrame, dim: DataFrame) -> DataFrame:
    return models.build_monthly_zone_revenue(models.with_both_zones(trips, dim))


def fill_store(store: MartStore, green: DataFrame, yellow: DataFrame, dim: DataFrame) -> None:
    """Store staged green and yellow trips and the mart over all of them."""
    store.trips.update(_by_month(green, "Green").unionByName(_by_month(yellow, "Yellow")), ["pickup_datetime"])
    store.mart.update(_revenue(store.trips.read(), dim), ["revenue_zone"])


def merge_delivery(store: MartStore, lines: DataFrame, dim: DataFrame, label: str) -> list:
    """Merge delivered green file lines into the stored trips and renew the mart of their months.

    A line without a pickup time, or with a value that its column's type
    can't hold, goes to the quarantine folder of this ``label`` with its file,
    line number and unreadable columns. The others are staged like all green
    trips. Each replaces the stored green trip of the same vendor and pickup
    time, or is added. Merging the same lines again changes no row, so a
    delivery that stopped half-way is simply repeated. Returns the months
    touched.
    """
    records = checked_records(lines, schemas.GREEN_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    accepted = F.col("lpep_pickup_datetime").isNotNull() & (F.size("unreadable") == 0)
    raw = records.filter(accepted).select(*[name for name, _ in schemas.GREEN_COLUMNS])
    delivered = _by_month(models.stage_green(raw), "Green").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejected = records.filter(~accepted).select("source_file", "line_number", "line", "unreadable")
        rejected.write.mode("overwrite").parquet(f"{store.quarantine}/delivery={label}")
        # One value per calendar month that the delivered trips fall in.
        months = sorted(r[0] for r in delivered.select("pickup_month").distinct().collect())
        if not months:
            return []
        stored = store.trips.read().filter((F.col("service_type") == "Green") & F.col("pickup_month").isin(months))
        kept = stored.join(delivered.select(*TRIP_KEY), TRIP_KEY, "left_anti")
        store.trips.update(kept.unionByName(delivered), ["pickup_datetime"])
    finally:
        delivered.unpersist()
        records.unpersist()
    merged = store.trips.read().filter((F.col("service_type") == "Green") & F.col("pickup_month").isin(months))
    revenue = _revenue(merged, dim).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # A month whose trips now all start or end in unknown zones leaves the mart.
        left = {r[0] for r in revenue.select("revenue_month").distinct().collect()}
        gone = [{"service_type": "Green", "revenue_month": m.isoformat()} for m in months if m not in left]
        store.mart.update(revenue, ["revenue_zone"], emptied=gone)
    finally:
        revenue.unpersist()
    return months


def refresh_revenue_mart(spark: SparkSession, folder: str, month: str = "2020-12", store_dir: str | None = None) -> DataFrame:
    """Merge one month of delivered green files into the stored trips and bring the revenue mart up to date.

    A store that doesn't exist yet is filled from the trip tables first.
    Returns the whole mart afterwards.
    """
    store = mart_store(spark, store_dir or run_folder(spark, "revenue_mart"))
    dim = models.dim_zones(spark, folder)
    if store.mart.latest_version() is None:
        fill_store(store, models.stg_green_tripdata(spark, folder), models.stg_yellow_tripdata(spark, folder), dim)
    merge_delivery(store, files_of(read_table(spark, folder, "trip_csv_lines"), "green", months=[month]), dim, month)
    return store.mart.read().select(*MART_COLUMNS)
