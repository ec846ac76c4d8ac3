"""Keyed tables with a write disposition: replace, append, merge.

A table is a folder of numbered Parquet versions, and the highest one whose
write was committed is current. Replace and merge write a new version, so a
reader never sees a half-written table; append adds files to the current
version and lets the schema grow (new columns are NULL for older rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.operators.dedup import first_per_key
from farebox.session import finished_versions


def present_columns(df: DataFrame) -> list[str]:
    """Columns with at least one non-NULL value in ``df`` (one aggregate pass).

    Delivered records carry only the fields they have; a column that is NULL
    throughout a delivery is treated as absent from it.
    """
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    return [c for c in df.columns if counts[c] > 0]


class VersionedTable:
    """A Parquet table stored as numbered versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current_version(self) -> int | None:
        """The highest version whose write was committed."""
        return max(finished_versions(self.spark, self.root, "version"), default=None)

    def _path(self, version: int) -> str:
        return f"{self.root}/version={version:06d}"

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no table at {self.root}")
        return self.spark.read.option("mergeSchema", "true").parquet(self._path(version))

    def _publish(self, df: DataFrame) -> None:
        version = (self.current_version() or 0) + 1
        df.write.mode("overwrite").parquet(self._path(version))

    def replace(self, df: DataFrame) -> None:
        """The table afterwards holds exactly the rows of ``df``."""
        self._publish(df)

    def append(self, df: DataFrame) -> None:
        """Add rows without rewriting stored ones; new columns widen the schema."""
        version = self.current_version()
        if version is None:
            self._publish(df)
        else:
            df.write.mode("append").parquet(self._path(version))

    def merge(self, incoming: DataFrame, key: str, order: list[Column]) -> None:
        """Upsert whole rows by ``key``: per key the first incoming row by ``order`` wins.

        Every stored row with that key is replaced by the winner, all columns
        taken from it; other keys keep their stored rows. Incoming rows with a
        NULL key are rejected.
        """
        fresh = incoming.filter(F.col(key).isNotNull())
        w = Window.partitionBy(key).orderBy(*order)
        winners = fresh.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")
        stored = self.read()
        keys = fresh.select(key).distinct()
        kept = stored.join(keys, key, "left_anti")
        self._publish(kept.unionByName(winners, allowMissingColumns=True))


class History:
    """Every version of each record across numbered loads, under ``root``.

    Only the openings of versions are stored, in one folder per load: the
    key, the values and the load that brought them. A later load adds its own
    folder and never rewrites earlier ones. A version's number and the load
    that replaced it follow from the order of a key's openings.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, values: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = key
        self.values = values

    def _openings(self, records: DataFrame, current: DataFrame | None, order: list[Column]) -> DataFrame:
        """The records that open a version: new keys, and values that differ from the key's load before."""
        known = records.filter(F.col(self.key).isNotNull())
        winners = first_per_key(known, [self.key, "from_load"], order).select(self.key, "from_load", *self.values)
        if current is not None:
            winners = winners.unionByName(current.select(self.key, F.lit(None).cast("bigint").alias("from_load"), *self.values))
        by_load = Window.partitionBy(self.key).orderBy(F.col("from_load").asc_nulls_first())
        values = F.struct(*self.values)
        changed = winners.withColumn("__opens", ~values.eqNullSafe(F.lag(values).over(by_load)))
        return changed.filter(F.col("__opens") & F.col("from_load").isNotNull()).drop("__opens")

    def create(self, records: DataFrame, load: str, order: list[Column]) -> None:
        """Start the history from any number of loads at once, ``load`` naming the column with their numbers.

        Of several records of one key in a load, the first by ``order`` counts.
        """
        opened = self._openings(records.withColumn("from_load", F.col(load).cast("bigint")), None, order)
        opened.write.mode("overwrite").partitionBy("from_load").parquet(self.root)

    def extend(self, records: DataFrame, load_id: int, order: list[Column]) -> None:
        """Apply one more load, or the last one again, which changes nothing."""
        stored = self._stored()
        if stored.filter(F.col("from_load") > load_id).limit(1).count():
            raise ValueError(f"load {load_id} is older than the last one stored")
        earlier = stored.filter(F.col("from_load") < load_id)
        latest = F.max_by(F.struct(*self.values), "from_load").alias("__last")
        current = earlier.groupBy(self.key).agg(latest).select(self.key, "__last.*")
        opened = self._openings(records.withColumn("from_load", F.lit(load_id).cast("bigint")), current, order)
        opened.drop("from_load").write.mode("overwrite").parquet(f"{self.root}/from_load={load_id}")

    def _stored(self) -> DataFrame:
        return self.spark.read.parquet(self.root).withColumn("from_load", F.col("from_load").cast("bigint"))

    def read(self) -> DataFrame:
        """One row per version: ``version`` from 1 per key, ``to_load`` NULL for the current one."""
        by_load = Window.partitionBy(self.key).orderBy("from_load")
        return self._stored().select(
            self.key,
            F.row_number().over(by_load).alias("version"),
            *self.values,
            "from_load",
            F.lead("from_load").over(by_load).alias("to_load"),
        )
