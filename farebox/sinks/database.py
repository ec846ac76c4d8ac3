"""Database tables: replace a table inside a named schema, read it back.

With a JDBC URL the rows go to that database: the schema is created first if it
is missing, and rows are inserted in batches of ``batch_rows``.
Spark commits per task, so a JDBC load is not atomic as a whole.

Without a URL the table is a Parquet table in the Spark catalog, in a catalog
database of that name stored under ``location``; files are cut at
``batch_rows`` rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def replace_table(
    df: DataFrame,
    schema: str,
    table: str,
    jdbc_url: str | None = None,
    batch_rows: int = 100_000,
    location: str | None = None,
    properties: dict[str, str] | None = None,
    max_connections: int = 8,
) -> None:
    """Replace ``schema.table`` with the rows of ``df``.

    Over JDBC at most ``max_connections`` tasks write at once (Spark coalesces
    to that many partitions), so a large cluster does not flood the database.
    """
    name = f"{schema}.{table}"
    if jdbc_url:
        _create_schema(df.sparkSession, jdbc_url, schema, properties or {})
        writer = (
            df.write.format("jdbc")
            .mode("overwrite")
            .option("url", jdbc_url)
            .option("dbtable", name)
            .option("batchsize", str(batch_rows))
            .option("numPartitions", str(max_connections))
        )
        for key, value in (properties or {}).items():
            writer = writer.option(key, value)
        writer.save()
        return
    spark = df.sparkSession
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema} LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    writer = df.write.mode("overwrite").format("parquet").option("maxRecordsPerFile", str(batch_rows))
    if location:
        writer = writer.option("path", f"{location.rstrip('/')}/{table}")
    writer.saveAsTable(name)


def _create_schema(spark: SparkSession, url: str, schema: str, properties: dict[str, str]) -> None:
    """Create the schema if it is missing, through Spark's catalog for JDBC databases."""
    catalog = f"jdbc_{uuid.uuid4().hex[:8]}"
    spark.conf.set(f"spark.sql.catalog.{catalog}", "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog")
    for key, value in {"url": url, **properties}.items():
        spark.conf.set(f"spark.sql.catalog.{catalog}.{key}", value)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {catalog}.{schema}")


def read_table_back(
    spark: SparkSession,
    schema: str,
    table: str,
    jdbc_url: str | None = None,
    properties: dict[str, str] | None = None,
    split_by: str | None = None,
    parts: int = 8,
) -> DataFrame:
    """The rows of ``schema.table`` as stored.

    Over JDBC, ``parts`` tasks read ranges of the numeric column ``split_by``.
    """
    name = f"{schema}.{table}"
    if jdbc_url:
        reader = spark.read.format("jdbc").option("url", jdbc_url).option("dbtable", name)
        for key, value in (properties or {}).items():
            reader = reader.option(key, value)
        if split_by:
            ends = f"(SELECT min({split_by}) AS low, max({split_by}) AS high FROM {name}) ends"
            low, high = reader.option("dbtable", ends).load().first()
            reader = reader.option("dbtable", name)
            if low is not None:
                reader = reader.options(partitionColumn=split_by, lowerBound=low, upperBound=high, numPartitions=parts)
        return reader.load()
    return spark.table(name)


def create_table_as(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Store a query result as a catalog table, replacing an earlier one of that name."""
    writer = df.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def materialize(df: DataFrame, name: str, as_table: bool = False, path: str | None = None) -> DataFrame:
    """Publish a model under ``name``: a view (recomputed on read) or a stored table."""
    if as_table:
        return create_table_as(df, name, path)
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
