"""Load jobs: monthly CSV text to lake folders, database tables and CSV exports.

Every job parses the monthly files with Spark's CSV field parser, binds
fields to the declared schema, and writes with Spark writers. Output folders
default to a fresh folder under ``spark.checkpoint.dir`` so that reruns never
collide and every executor sees the same storage; a caller may pass its own.
Each job returns what it stored, read back from storage.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox import schemas
from farebox.functions.dates import as_date
from farebox.functions.trips import snake_case_columns
from farebox.operators.quality import assert_clean, clean_batch_counts
from farebox.session import checkpoint_root, run_folder, was_committed
from farebox.sinks.database import read_table_back, replace_table
from farebox.sinks.lake import average_file_size, read_csv, write_csv, write_n_files, write_partitioned
from farebox.sources.csv_lines import (
    file_month,
    file_month_start,
    files_of,
    records_by_header,
    records_by_position,
)
from farebox.sources.tables import read_table, source_fingerprint, table_path

log = logging.getLogger(__name__)

GREEN_PICKUP = "lpep_pickup_datetime"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trip_csv_lines")


def green_file_records(lines: DataFrame, months: list[str] | None = None, year: int | None = None) -> DataFrame:
    """Green record lines of the given months (or year), typed by header name."""
    return records_by_header(files_of(lines, "green", months=months, year=year), schemas.GREEN_COLUMNS, keep=())


def positive(col: str):
    c = F.col(col)
    return c.isNotNull() & (c > 0) & ~F.isnan(c.cast("double"))


def clean_green_batch(raw: DataFrame) -> DataFrame:
    """Drop empty trips, add the pickup date, snake-case the column names."""
    kept = raw.filter(positive("passenger_count") & positive("trip_distance"))
    dated = kept.withColumn("lpep_pickup_date", F.to_date(GREEN_PICKUP))
    return snake_case_columns(dated)


def green_taxi_etl(
    spark: SparkSession,
    folder: str,
    months: tuple[str, ...] = ("2020-10", "2020-11", "2020-12"),
    lake_dir: str | None = None,
    jdbc_url: str | None = None,
    schema: str = "trips",
    table: str = "green_taxi",
    vendors: list[int] | None = None,
) -> DataFrame:
    """Three months of green CSV to a date-partitioned lake copy and a database table.

    Assertions run as one aggregate before anything is written; with a list of
    ``vendors``, a trip of another vendor fails them. The lake write
    overwrites only the dates present, so a rerun leaves the same contents;
    the database table is replaced from the lake copy rather than recomputed.
    """
    cleaned = clean_green_batch(green_file_records(_lines(spark, folder), months=list(months)))
    # Parsed once, read by the assertion and by the lake write.
    cleaned = cleaned.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        assert_clean(clean_batch_counts(cleaned, "vendor_id", "passenger_count", "trip_distance", vendors=vendors))
        run = run_folder(spark, "green_taxi_etl")
        lake = lake_dir or f"{run}/lake"
        write_partitioned(cleaned, lake, ["lpep_pickup_date"], [GREEN_PICKUP])
        # The batch's dates (at most one per calendar day) select its partitions
        # when the lake also holds earlier loads.
        days = [r[0] for r in cleaned.select("lpep_pickup_date").distinct().collect()]
    finally:
        cleaned.unpersist()
    date = F.col("lpep_pickup_date")
    known = [d for d in days if d is not None]
    mine = date.isin(known) if known else F.lit(False)
    if len(known) < len(days):
        mine = mine | date.isNull()
    stored = spark.read.parquet(lake).filter(mine)
    replace_table(stored, schema, table, jdbc_url=jdbc_url, location=None if jdbc_url else f"{run}/db")
    return stored


def ingest_trips_and_zones(
    spark: SparkSession,
    folder: str,
    month: str = "2019-03",
    jdbc_url: str | None = None,
    schema: str = "ny_taxi",
    trips_table: str = "green_taxi_trips",
    zones_table: str = "zones",
    batch_rows: int = 100_000,
) -> DataFrame:
    """Load one month of green CSV and the zone lookup into database tables.

    Both tables are replaced; trips are inserted in batches of ``batch_rows``.
    Returns the trip table as read back from the database.
    """
    trips = green_file_records(_lines(spark, folder), months=[month])
    zones = read_table(spark, folder, "zones")
    location = None if jdbc_url else f"{run_folder(spark, 'ingest')}/db"
    replace_table(trips, schema, trips_table, jdbc_url=jdbc_url, batch_rows=batch_rows, location=location)
    replace_table(zones, schema, zones_table, jdbc_url=jdbc_url, batch_rows=batch_rows, location=location)
    return read_table_back(spark, schema, trips_table, jdbc_url=jdbc_url, split_by='"PULocationID"')


SERVICE_COLUMNS = {"green": schemas.GREEN_COLUMNS, "fhv": schemas.FHV_COLUMNS}


def land_monthly_files(
    spark: SparkSession,
    folder: str,
    service: str = "green",
    year: int = 2019,
    lake_dir: str | None = None,
) -> DataFrame:
    """Land a service's monthly files of one year in a lake folder.

    Each file's fields are cast to the declared schema by its own header
    before the months are combined, so moved or missing columns line up.
    Service, year and month come from the file name. The write replaces only
    ``service=<service>/year=<year>``.
    """
    columns = SERVICE_COLUMNS[service]
    lines = files_of(_lines(spark, folder), service, year=year)
    parsed = records_by_header(lines, columns, keep=("source_file",))
    dated = parsed.withColumn("month", file_month(F.col("source_file"))).drop("source_file")
    lake = lake_dir or f"{run_folder(spark, 'land')}/lake"
    target = f"{lake.rstrip('/')}/service={service}/year={year}"
    write_partitioned(dated, target, ["month"], [columns[1][0]], replace="all")
    stored = spark.read.option("basePath", lake).parquet(target)
    return stored.select("service", "year", "month", *[c for c, _ in columns])


def months_between(first: dt.date, last: dt.date) -> list[str]:
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def load_by_date(df: DataFrame, dataset: str, ts: str = GREEN_PICKUP) -> None:
    """Replace a whole dataset with ``df`` partitioned by the pickup date."""
    write_partitioned(df.withColumn("pickup_date", F.to_date(ts)), dataset, ["pickup_date"], [ts], replace="all")


def reload_date_range(
    spark: SparkSession,
    rows: DataFrame,
    dataset: str,
    quarantine: str,
    first: str | dt.date,
    last: str | dt.date,
    ts: str = GREEN_PICKUP,
) -> None:
    """Reload dates [first, last] of a date-partitioned dataset from ``rows``.

    Rows dated inside the range replace those dates; rows dated outside it (or
    undated) are set aside in ``quarantine`` and never touch other dates.
    Dates in the range that the new rows no longer cover are emptied. Running
    the same reload again gives the same dataset.
    """
    lo, hi = as_date(first), as_date(last)
    # Parsed once, read by the quarantine write, the date check and the reload write.
    dated = rows.withColumn("pickup_date", F.to_date(ts)).persist(StorageLevel.MEMORY_AND_DISK)
    in_range = F.col("pickup_date").between(F.lit(lo), F.lit(hi))
    fresh = dated.filter(in_range)
    try:
        dated.filter(~in_range | F.col("pickup_date").isNull()).write.mode("overwrite").parquet(
            f"{quarantine.rstrip('/')}/range={lo.isoformat()}_{hi.isoformat()}"
        )
        # Dates stored now but absent from the reload: at most one per day of the range.
        stored_days = spark.read.parquet(dataset).filter(in_range).select("pickup_date").distinct()
        stale_days = stored_days.join(fresh.select("pickup_date").distinct(), "pickup_date", "left_anti")
        stale = [r[0] for r in stale_days.collect()]
        write_partitioned(fresh, dataset, ["pickup_date"], [ts], replace="dynamic")
    finally:
        dated.unpersist()
    # Empty the stale dates by overwriting each date's folder with no rows;
    # the writes are independent Spark jobs and run side by side.
    empty = spark.createDataFrame([], fresh.drop("pickup_date").schema)

    def clear(day):
        empty.write.mode("overwrite").parquet(f"{dataset.rstrip('/')}/pickup_date={day.isoformat()}")

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(clear, stale))


def reload_trips_date_range(
    spark: SparkSession,
    folder: str,
    first: str = "2020-06-01",
    last: str = "2020-06-30",
    dataset_dir: str | None = None,
) -> DataFrame:
    """Load all green trips by pickup date, then reload one date range from the monthly files."""
    run = run_folder(spark, "reload")
    dataset = dataset_dir or f"{run}/dataset"
    load_by_date(read_table(spark, folder, "green_trips"), dataset)
    lo, hi = as_date(first), as_date(last)
    rows = green_file_records(_lines(spark, folder), months=months_between(lo, hi))
    reload_date_range(spark, rows, dataset, f"{run}/quarantine", lo, hi)
    return spark.read.parquet(dataset)


def fhv_month_six_files(
    spark: SparkSession, folder: str, month: str = "2019-10", out_dir: str | None = None, files: int = 6
) -> DataFrame:
    """One month of for-hire CSV, bound by position, rewritten as ``files`` Parquet files.

    A round-robin repartition gives every file an equal share of the rows; a
    month with fewer records than ``files`` yields one file per record. The
    average file size is logged where Python shows it by default.
    """
    lines = files_of(_lines(spark, folder), "fhv", months=[month])
    parsed = records_by_position(lines, schemas.FHV_COLUMNS)
    out = out_dir or f"{run_folder(spark, 'fhv_month')}/parquet"
    write_n_files(parsed, out, files)
    sizes = average_file_size(spark, out).first()
    log.warning("wrote %s files, %.0f bytes on average", sizes["files"], sizes["avg_bytes"] or 0)
    return spark.read.parquet(out)


def export_trips_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Green trips as header CSV files without an index column, read back with their schema."""
    green = read_table(spark, folder, "green_trips")
    out = out_dir or f"{run_folder(spark, 'export')}/csv"
    write_csv(green, out)
    return read_csv(spark, out, green.schema)


def stray_month_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Files holding records whose pickup month differs from the month in the file name."""
    lines = _lines(spark, folder).filter(
        F.col("source_file").startswith("green_tripdata_") | F.col("source_file").startswith("fhv_tripdata_")
    )
    cols = [(GREEN_PICKUP, schemas.TS), ("pickup_datetime", schemas.TS)]
    rec = records_by_header(lines, cols, keep=("source_file",))
    pickup = F.coalesce(F.col(GREEN_PICKUP), F.col("pickup_datetime"))
    named = file_month_start(F.col("source_file"))
    stray = pickup.isNull() | (F.trunc(F.to_date(pickup), "month") != named)
    out = rec.groupBy("source_file", named.alias("file_month")).agg(
        F.count_if(stray).alias("stray_rows"), F.count(F.lit(1)).alias("records")
    )
    return out.filter(F.col("stray_rows") > 0)


def write_partition_cluster(df: DataFrame, path: str, ts: str = GREEN_PICKUP, cluster: str = "PULocationID") -> None:
    """Store trips partitioned by pickup day, rows sorted by ``cluster`` within each file.

    Sorting by zone lets Parquet row-group statistics skip zones as well.
    """
    write_partitioned(df.withColumn("pickup_date", F.to_date(ts)), path, ["pickup_date"], [cluster], replace="all")


def day_table(spark: SparkSession, folder: str) -> str:
    """Path of the green trips partitioned by pickup day, kept under the checkpoint folder.

    The path names the state of the source files, so the table is written once
    for each state and reused until a file changes. A table that a lost job
    left half-written is written again.
    """
    root = f"{checkpoint_root(spark).rstrip('/')}/farebox/green_trips_by_day"
    path = f"{root}/source={source_fingerprint(spark, table_path(folder, 'green_trips'))}"
    if not was_committed(spark, path):
        write_partition_cluster(read_table(spark, folder, "green_trips"), path)
    return path


def partition_cluster_trips(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Green trips stored partitioned by pickup day and clustered by pickup zone."""
    if table_dir is None:
        return spark.read.parquet(day_table(spark, folder))
    write_partition_cluster(read_table(spark, folder, "green_trips"), table_dir)
    return spark.read.parquet(table_dir)


def june_distinct_zones(
    spark: SparkSession,
    folder: str,
    first: str = "2020-06-01",
    last: str = "2020-06-30",
    table_dir: str | None = None,
) -> DataFrame:
    """Distinct pickup zones in a date range, read from the day-partitioned table.

    The filter is on the partition column, so only the matching day folders
    are listed and read. Without ``table_dir`` the kept day table is used.
    """
    table = spark.read.parquet(table_dir or day_table(spark, folder))
    days = table.filter(F.col("pickup_date").between(F.lit(as_date(first)), F.lit(as_date(last))))
    return days.agg(F.count_distinct("PULocationID").alias("distinct_pickup_zones"))
