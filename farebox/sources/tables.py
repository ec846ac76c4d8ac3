"""Named Parquet tables in a folder, queried in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Files that one micro-batch of a streamed table takes up, together.
BATCH_BYTES = 8 << 30


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(folder, name))


def external_table(spark: SparkSession, view: str, path_glob: str, fmt: str = "parquet") -> DataFrame:
    """Expose files matching a glob as a view that SQL can query in place."""
    df = spark.read.format(fmt).load(path_glob)
    df.createOrReplaceTempView(view)
    return df


def register_views(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Register each named table in ``folder`` as a temporary view for SQL."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)


def stream_table(spark: SparkSession, path: str, schema: StructType, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream a Parquet table in place: what it holds now, then files that are added to it.

    The checkpoint records the files consumed, so a restart goes on where the
    last run stopped.
    """
    # A pattern that only the path itself matches lets the table be a single file as well as a folder.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes).parquet(pattern)


def source_fingerprint(spark: SparkSession, path: str) -> str:
    """A text that changes whenever a file of the table is added, removed or written again.

    Files are listed by Spark, not read, and summed up without bringing the list to the driver.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    row = files.agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("bytes"), F.bit_xor(F.xxhash64(*files.columns)).alias("all")).first()
    return f"{row['n']}-{row['bytes'] or 0}-{(row['all'] or 0) & (2**64 - 1):016x}"
