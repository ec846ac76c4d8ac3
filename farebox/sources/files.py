"""Trip files on storage: CSV (plain or gzip), JSON records, and SQL over views.

Spark splits plain CSV files across tasks; a gzip file is read by one task
each, so many monthly gzip files parallelise by file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.casts import text_to

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def read_csv_inferred(spark: SparkSession, paths: str | list[str], infer_types: bool = True) -> DataFrame:
    """Header CSV with column types inferred from the data (or all strings)."""
    return (
        spark.read.option("header", "true")
        .option("inferSchema", str(infer_types).lower())
        .option("timestampNTZFormat", CSV_TIME_FORMAT)
        .option("preferDate", "false")
        .csv(paths)
    )


def read_csv_by_name(spark: SparkSession, paths: str | list[str], columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Header CSV bound to declared columns by header name, cast leniently.

    Fields are read as text and cast by name, so a file whose columns are in
    another order, or whose integers are written as '2.0', still lands in the
    right typed columns; a declared column missing from the header is NULL.
    Files are read in groups that share one header line.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for row in spark.read.format("binaryFile").load(paths).select("path").sort("path").collect():
        header = spark.read.option("header", "true").csv(row.path).columns
        groups.setdefault(tuple(header), []).append(row.path)
    frames = [_bound_by_name(spark, files, columns) for files in groups.values()]
    return reduce(lambda a, b: a.unionByName(b), frames)


def _bound_by_name(spark: SparkSession, paths: list[str], columns: list[tuple[str, T.DataType]]) -> DataFrame:
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(paths)
    present = {c.lower(): c for c in raw.columns}
    out = []
    for name, dtype in columns:
        src = present.get(name.lower())
        text = F.col(f"`{src}`") if src else F.lit(None).cast("string")
        out.append(text_to(text, dtype).alias(name))
    return raw.select(*out)


def read_csv_by_position(spark: SparkSession, paths: str | list[str], columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Header CSV bound to declared columns by position.

    Read as text (``enforceSchema`` off, header names ignored) and cast
    leniently, so '2.0' in an integer column becomes 2 instead of NULL.
    """
    text_schema = T.StructType([T.StructField(n, T.StringType(), True) for n, _ in columns])
    raw = spark.read.option("header", "true").option("enforceSchema", "true").schema(text_schema).csv(paths)
    return raw.select(*[text_to(F.col(n), t).alias(n) for n, t in columns])


def read_monthly_csv(spark: SparkSession, paths: list[str], columns: list[tuple[str, T.DataType]]) -> DataFrame:
    """Several monthly files as one table: each cast to the declared schema, then stacked by name."""
    frames = [read_csv_by_name(spark, p, columns) for p in paths]
    return reduce(lambda a, b: a.unionByName(b), frames)


def read_csv_columns(spark: SparkSession, paths: str | list[str], names: list[str]) -> DataFrame:
    """Only the named columns of a header CSV (Spark prunes the rest while parsing)."""
    return spark.read.option("header", "true").csv(paths).select(*[F.col(f"`{n}`") for n in names])


def read_zone_seed(spark: SparkSession, path: str, overrides: dict[str, T.DataType] | None = None) -> DataFrame:
    """The zone lookup CSV, with optional per-column type overrides (ids as long by default)."""
    raw = spark.read.option("header", "true").csv(path)
    types = {"LocationID": T.LongType(), **(overrides or {})}
    return raw.select(*[text_to(F.col(c), types[c]).alias(c) if c in types else F.col(c) for c in raw.columns])


def read_records(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """JSON-lines records as a table; the schema is inferred from the records unless given.

    Records of later deliveries may carry extra fields; inference takes the
    union of the fields seen.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def concat_by_name(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column missing from a frame is NULL there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], statement: str) -> DataFrame:
    """Register frames as temporary views and run a Spark SQL statement over them."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
