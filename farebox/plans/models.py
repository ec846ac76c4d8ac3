"""Layered trip models: staging views, zone dimension, facts and revenue mart.

raw trips --stage--> stg_* --join zones--> fact_* --aggregate--> dm_monthly_zone_revenue

Staging drops rows without a vendor, keeps one row per (vendor, pickup time)
by an explicit total order, casts money to exact decimals and decodes the
payment type. Facts keep trips whose pickup and dropoff zones are both known.
The mart sums the fare components per pickup zone name, month and service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.casts import MONEY, money
from farebox.functions.dates import month_start
from farebox.functions.trips import payment_description, surrogate_key
from farebox.operators.dedup import asc_nulls_last, first_per_key
from farebox.operators.joins import join_zone
from farebox.operators.ranking import rank_within
from farebox.sources.tables import read_table

MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
]

STAGED_COLUMNS = [
    "tripid",
    "vendorid",
    "ratecodeid",
    "pickup_locationid",
    "dropoff_locationid",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    *MONEY_COLUMNS,
    "payment_type",
    "payment_type_description",
]

# Columns that decide which copy survives when several rows share a vendor and
# pickup time, in priority order; the remaining source columns follow.
SURVIVOR_ORDER = [
    "PULocationID",
    "DOLocationID",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "payment_type",
]


def survivor_columns(raw: DataFrame, prefix: str) -> list[str]:
    """The columns, in order, whose smallest values decide which row stands for a vendor and pickup time."""
    priority = [f"{prefix}_dropoff_datetime", *SURVIVOR_ORDER]
    return priority + [c for c in raw.columns if c not in priority and c not in ("VendorID", f"{prefix}_pickup_datetime")]


def stage_taxi(raw: DataFrame, prefix: str, trip_type=None, ehail_fee=None) -> DataFrame:
    """Stage a taxi trip table (green ``prefix='lpep'`` or yellow ``'tpep'``).

    ``trip_type`` / ``ehail_fee`` override the source column with a constant
    (yellow trips have neither).
    """
    pickup, dropoff = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
    kept = raw.filter(F.col("VendorID").isNotNull())
    survivors = first_per_key(kept, ["VendorID", pickup], asc_nulls_last(survivor_columns(raw, prefix)))

    def col_or(name, const, dtype):
        return F.lit(const).cast(dtype) if const is not None else F.col(name).cast(dtype)

    staged = survivors.select(
        surrogate_key(F.col("VendorID"), F.col(pickup)).alias("tripid"),
        F.col("VendorID").cast("bigint").alias("vendorid"),
        F.col("RatecodeID").cast("bigint").alias("ratecodeid"),
        F.col("PULocationID").cast("bigint").alias("pickup_locationid"),
        F.col("DOLocationID").cast("bigint").alias("dropoff_locationid"),
        F.col(pickup).alias("pickup_datetime"),
        F.col(dropoff).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("bigint").alias("passenger_count"),
        money("trip_distance").alias("trip_distance"),
        col_or("trip_type", trip_type, "bigint").alias("trip_type"),
        *[
            (F.lit(ehail_fee).cast(MONEY) if (c == "ehail_fee" and ehail_fee is not None) else money(c)).alias(c)
            for c in MONEY_COLUMNS
        ],
        F.coalesce(F.col("payment_type").cast("bigint"), F.lit(0).cast("bigint")).alias("payment_type"),
    ).withColumn("payment_type_description", payment_description(F.col("payment_type")))
    return staged


def stage_green(raw: DataFrame) -> DataFrame:
    return stage_taxi(raw, "lpep")


def stage_yellow(raw: DataFrame) -> DataFrame:
    return stage_taxi(raw, "tpep", trip_type=1, ehail_fee=0)


def stage_fhv(raw: DataFrame, year: int = 2019) -> DataFrame:
    """Stage for-hire trips of one pickup year; repeated rows are kept on purpose."""
    start, end = f"{year}-01-01 00:00:00", f"{year + 1}-01-01 00:00:00"
    ts = F.col("pickup_datetime")
    in_year = (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))
    staged = raw.filter(in_year).select(
        surrogate_key(F.col("dispatching_base_num"), ts).alias("tripid"),
        F.col("dispatching_base_num"),
        F.col("SR_Flag").try_cast(MONEY).alias("is_shared"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
        F.col("PUlocationID").cast("bigint").alias("pickup_locationid"),
        F.col("DOlocationID").cast("bigint").alias("dropoff_locationid"),
        ts.alias("pickup_datetime"),
        F.col("dropOff_datetime").alias("dropoff_datetime"),
    )
    return staged


def build_dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: snake-case columns, 'Boro' service zones renamed 'Green'."""
    return zones.select(
        F.col("LocationID").cast("bigint").alias("locationid"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )


def known_borough():
    """Zones that may match a fact row: every borough but 'Unknown'."""
    return F.col("borough") != F.lit("Unknown")


def with_both_zones(trips: DataFrame, dim: DataFrame) -> DataFrame:
    """Inner-join pickup and dropoff zones, keeping only known boroughs."""
    known = dim.filter(known_borough())
    out = join_zone(
        trips, known, "pickup_locationid", "locationid",
        {"borough": "pickup_borough", "zone": "pickup_zone"}, how="inner",
    )
    return join_zone(
        out, known, "dropoff_locationid", "locationid",
        {"borough": "dropoff_borough", "zone": "dropoff_zone"}, how="inner",
    )


FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid",
    "pickup_locationid", "pickup_borough", "pickup_zone",
    "dropoff_locationid", "dropoff_borough", "dropoff_zone",
    *STAGED_COLUMNS[STAGED_COLUMNS.index("pickup_datetime"):],
]

FHV_FACT_COLUMNS = [
    "tripid", "dispatching_base_num", "is_shared", "affiliated_base_number",
    "pickup_locationid", "pickup_borough", "pickup_zone",
    "dropoff_locationid", "dropoff_borough", "dropoff_zone",
    "pickup_datetime", "dropoff_datetime",
]


def build_fact_trips(green_staged: DataFrame, yellow_staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Green and yellow staged trips, tagged by service, with both zones known."""
    both = green_staged.withColumn("service_type", F.lit("Green")).unionByName(
        yellow_staged.withColumn("service_type", F.lit("Yellow"))
    )
    return with_both_zones(both, dim).select(*FACT_COLUMNS)


def build_fact_fhv(fhv_staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Staged for-hire trips with both zones known; missing shared flag is 0."""
    out = fhv_staged.withColumn("is_shared", F.coalesce(F.col("is_shared"), F.lit(0)).cast("int"))
    return with_both_zones(out, dim).select(*FHV_FACT_COLUMNS)


def build_monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, pickup month and service.

    Sums stay exact decimals; averages are doubles. Aggregation is partial on
    each task before the shuffle, so a hot pickup zone costs one row per task.
    """
    sums = [
        F.sum(c).cast(MONEY).alias(f"revenue_monthly_{'fare' if c == 'fare_amount' else c}")
        for c in MONEY_COLUMNS
    ]
    return (
        fact.groupBy(
            F.col("pickup_zone").alias("revenue_zone"),
            F.trunc(F.to_date("pickup_datetime"), "month").alias("revenue_month"),
            F.col("service_type"),
        )
        .agg(
            *sums,
            F.count(F.lit(1)).alias("total_monthly_trips"),
            F.avg("passenger_count").alias("avg_monthly_passenger_count"),
            F.try_divide(F.sum("trip_distance").cast("double"), F.count("trip_distance")).alias(
                "avg_monthly_trip_distance"
            ),
        )
    )


# --- jobs over a folder of input tables -------------------------------------


def stg_green_tripdata(spark: SparkSession, folder: str) -> DataFrame:
    """Staged green trips (21 columns, one row per vendor and pickup time)."""
    return stage_green(read_table(spark, folder, "green_trips"))


def stg_yellow_tripdata(spark: SparkSession, folder: str) -> DataFrame:
    """Staged yellow trips in green's 21 columns, trip type 1, e-hail fee 0."""
    return stage_yellow(read_table(spark, folder, "yellow_trips"))


def stg_fhv_tripdata(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """Staged for-hire trips of one pickup year, without deduplication."""
    return stage_fhv(read_table(spark, folder, "fhv_trips"), year)


def dim_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Zone dimension, Unknown zones kept."""
    return build_dim_zones(read_table(spark, folder, "zones"))


def fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Green and yellow trip fact with pickup and dropoff zone names."""
    dim = dim_zones(spark, folder)
    return build_fact_trips(stg_green_tripdata(spark, folder), stg_yellow_tripdata(spark, folder), dim)


def fact_fhv_trips(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """For-hire trip fact with zone names and a 0/1 shared flag."""
    return build_fact_fhv(stg_fhv_tripdata(spark, folder, year), dim_zones(spark, folder))


def dm_monthly_zone_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue mart per pickup zone name, month and service."""
    return build_monthly_zone_revenue(fact_trips(spark, folder))


def borough_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and trips per pickup borough, pickup month and service, from the trip fact."""
    fact = fact_trips(spark, folder)
    return fact.groupBy(
        F.col("pickup_borough").alias("borough"),
        F.trunc(F.to_date("pickup_datetime"), "month").alias("revenue_month"),
        "service_type",
    ).agg(
        F.sum("total_amount").cast(MONEY).alias("revenue_total_amount"),
        F.sum("fare_amount").cast(MONEY).alias("revenue_fare"),
        F.count(F.lit(1)).alias("trips"),
    )


def monthly_trips_by_service(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per month for Green, Yellow and FHV from the facts, ranked within each month."""
    taxi = fact_trips(spark, folder).select("service_type", month_start("pickup_datetime").alias("trip_month"))
    fhv = fact_fhv_trips(spark, folder).select(
        F.lit("FHV").alias("service_type"), month_start("pickup_datetime").alias("trip_month")
    )
    counts = taxi.unionByName(fhv).groupBy("service_type", "trip_month").agg(F.count(F.lit(1)).alias("trips"))
    return rank_within(counts, "rank_in_month", ["trip_month"], [F.col("trips").desc()], dense=True)
