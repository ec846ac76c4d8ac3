"""Loading delivered batches of person records with each write disposition.

``person_loads`` holds numbered deliveries (``load_id``); load 1 is the first
full load, later loads carry changes and new people and add ``Occupation``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.loads import History, VersionedTable, present_columns
from farebox.session import run_folder
from farebox.sources.tables import read_table

PERSON_COLUMNS = ["ID", "Name", "Age", "City", "Occupation"]


def delivery(loads: DataFrame, load_id: int) -> DataFrame:
    """The records of one delivery, with only the fields it carries."""
    batch = loads.filter(F.col("load_id") == load_id)
    return batch.select(*present_columns(batch.select(*PERSON_COLUMNS)))


def _table(spark: SparkSession, table_dir: str | None, label: str) -> VersionedTable:
    return VersionedTable(spark, table_dir or f"{run_folder(spark, label)}/person")


def _result(table: VersionedTable, loads: DataFrame) -> DataFrame:
    """The stored table with all person columns; one that no delivery carried is NULL, in its own type."""
    df = table.read()
    missing = {c: F.lit(None).cast(loads.schema[c].dataType).alias(c) for c in PERSON_COLUMNS if c not in df.columns}
    return df.select(*[missing.get(c, c) for c in PERSON_COLUMNS])


def load_ids(loads: DataFrame) -> list[int]:
    """Delivery numbers present, in order (one small aggregate)."""
    return sorted(r[0] for r in loads.select("load_id").distinct().collect())


def load_replace(spark: SparkSession, folder: str, load_id: int = 1, table_dir: str | None = None) -> DataFrame:
    """Replace the person table with one delivery."""
    table = _table(spark, table_dir, "load_replace")
    loads = read_table(spark, folder, "person_loads")
    table.replace(delivery(loads, load_id))
    return _result(table, loads)


def load_append(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Replace with the first delivery, then append every later one in order."""
    loads = read_table(spark, folder, "person_loads")
    ids = load_ids(loads)
    table = _table(spark, table_dir, "load_append")
    table.replace(delivery(loads, ids[0]))
    for load_id in ids[1:]:
        table.append(delivery(loads, load_id))
    return _result(table, loads)


# Winner among incoming rows sharing an ID: latest updated_at, then the last
# in ascending order of the other fields (NULLs first).
def merge_order():
    return [
        F.col("updated_at").desc(),
        F.col("Name").desc_nulls_last(),
        F.col("Age").desc_nulls_last(),
        F.col("City").desc_nulls_last(),
        F.col("Occupation").desc_nulls_last(),
    ]


def load_merge(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Replace with the first delivery, then upsert each later one by ``ID``."""
    loads = read_table(spark, folder, "person_loads")
    ids = load_ids(loads)
    table = _table(spark, table_dir, "load_merge")
    table.replace(delivery(loads, ids[0]))
    for load_id in ids[1:]:
        batch = loads.filter(F.col("load_id") == load_id).select(*PERSON_COLUMNS, "updated_at")
        table.merge(batch, "ID", merge_order())
    return _result(table, loads)


def load_history(spark: SparkSession, folder: str, table_dir: str | None = None) -> DataFrame:
    """Every version of each person, with the load that brought it and the one that replaced it.

    All deliveries but the last start the history; the last one extends the
    stored table, as each later delivery would.
    """
    loads = read_table(spark, folder, "person_loads")
    history = History(spark, table_dir or f"{run_folder(spark, 'load_history')}/person", "ID", PERSON_COLUMNS[1:])
    *first, last = load_ids(loads)
    history.create(loads.filter(F.col("load_id").isin(first)), "load_id", merge_order())
    history.extend(loads.filter(F.col("load_id") == last), last, merge_order())
    return history.read()
