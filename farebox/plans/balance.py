"""Where taxis gather, where they run short, and where raw trips end up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.casts import MONEY, money
from farebox.functions.dates import hour_start, month_start
from farebox.operators.dedup import asc_nulls_last
from farebox.plans import models
from farebox.sources.tables import read_table


def taxi_balance(fact: DataFrame) -> DataFrame:
    """Pickups, dropoffs and the day's running balance per zone and clock hour.

    Each trip counts twice, as a pickup in one zone and hour and as a dropoff
    in another. Counts are partial before the shuffle, so a hot zone costs one
    row per task and hour; the running sum sees at most 24 rows per zone and day.
    """
    event = lambda end, pickup: F.struct(
        F.col(f"{end}_locationid").alias("locationid"),
        hour_start(f"{end}_datetime").alias("hour_start"),
        F.col(f"{end}_zone").alias("zone"),
        F.lit(pickup).alias("pickup"),
    )
    events = fact.select(F.explode(F.array(event("pickup", True), event("dropoff", False))).alias("e")).select("e.*")
    hours = events.groupBy("locationid", "hour_start", "zone").agg(
        F.count_if("pickup").alias("pickups"), F.count_if(~F.col("pickup")).alias("dropoffs")
    )
    day = Window.partitionBy("locationid", F.to_date("hour_start")).orderBy("hour_start")
    net = F.col("dropoffs") - F.col("pickups")
    return hours.withColumn("net_arrivals", net).withColumn("day_balance", F.sum("net_arrivals").over(day))


def zone_taxi_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Dropoffs against pickups per zone and hour, with a running balance from midnight on."""
    return taxi_balance(models.fact_trips(spark, folder))


FATES = ["no_vendor", "repeat", "unknown_zone", "mart"]


def with_fate(raw: DataFrame, prefix: str, dim: DataFrame) -> DataFrame:
    """Every raw taxi row with its ``fate`` on the way to the revenue mart.

    no_vendor: dropped for want of a vendor. repeat: another row stands for
    its vendor and pickup time. unknown_zone: staged, but a zone isn't known.
    mart: counted there. The rows are the input of the staged models, labelled
    instead of filtered.
    """
    per_trip = Window.partitionBy("VendorID", f"{prefix}_pickup_datetime").orderBy(*asc_nulls_last(models.survivor_columns(raw, prefix)))
    ranked = raw.withColumn("__rank", F.row_number().over(per_trip))
    for end in ("PU", "DO"):
        known = dim.filter(models.known_borough()).select(F.col("locationid").alias(f"__{end}"))
        ranked = ranked.join(known, F.col(f"{end}LocationID") == F.col(f"__{end}"), "left")
    fate = (
        F.when(F.col("VendorID").isNull(), "no_vendor")
        .when(F.col("__rank") > 1, "repeat")
        .when(F.col("__PU").isNull() | F.col("__DO").isNull(), "unknown_zone")
        .otherwise("mart")
    )
    return ranked.withColumn("fate", fate).select(*raw.columns, "fate")


def revenue_mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Raw trips and their money per service and pickup month: in the mart, or why not."""
    dim = models.dim_zones(spark, folder)
    parts = [
        with_fate(read_table(spark, folder, f"{service.lower()}_trips"), prefix, dim).select(
            F.lit(service).alias("service_type"),
            month_start(f"{prefix}_pickup_datetime").alias("trip_month"),
            money("total_amount").alias("amount"),
            "fate",
        )
        for service, prefix in (("Green", "lpep"), ("Yellow", "tpep"))
    ]
    rows = reduce(DataFrame.unionByName, parts)

    def totals(name: str, chosen):
        amount = F.sum(F.when(chosen, F.col("amount"))).cast(MONEY)
        return F.count_if(chosen).alias(f"{name}_trips"), F.coalesce(amount, F.lit(0).cast(MONEY)).alias(f"{name}_amount")

    measures = [*totals("raw", F.lit(True)), *[m for fate in FATES for m in totals(fate, F.col("fate") == fate)]]
    return rows.groupBy("service_type", "trip_month").agg(*measures)
