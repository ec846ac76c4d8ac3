"""Loose JSON records to a typed table whose columns are found from the records themselves."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import run_folder
from farebox.sources.tables import read_table

# All text up to a bare NaN token; texts in quotes are passed over whole.
BEFORE_NAN = r'\G((?:[^"N]++|"[^"\\]*+(?:\\.[^"\\]*+)*+"|N(?!aN))*+)NaN'


def parsed_records(messages: DataFrame) -> DataFrame:
    """Messages with their JSON ``text`` and its ``record``, NULL unless the text is one JSON object.

    The bare token NaN reads as null. An object that repeats a field name, at
    any depth, is malformed.
    """
    text = F.try_validate_utf8(F.col("value").cast("string"))
    text = F.when(F.contains(text, F.lit("NaN")), F.regexp_replace(text, BEFORE_NAN, "$1null")).otherwise(text)
    # Inside brackets anything that follows the object makes the text invalid or a second element.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("text"), F.lit("]")))
    rows = messages.withColumn("text", text).withColumn("__list", listed)
    single = F.schema_of_variant(F.try_variant_get("__list", "$[0]", "variant")).startswith("OBJECT")
    single &= F.try_variant_get("__list", "$[1]", "variant").isNull()
    return rows.withColumn("record", F.when(single, F.try_variant_get("__list", "$[0]", "variant"))).drop("__list")


def found_fields(records: DataFrame) -> DataFrame:
    """One row per top-level field name: the narrowest type that holds its values, its records and nulls.

    Each value names its own type and the names are summed up per field, so
    one aggregate finds the schema, in any order of records.
    """
    view = f"records_{id(records)}"
    records.filter(F.col("record").isNotNull()).createOrReplaceTempView(view)
    try:
        values = records.sparkSession.sql(
            f"SELECT e.key AS field, schema_of_variant(e.value) AS kind FROM {view}, LATERAL variant_explode(record) AS e"
        )
    finally:
        records.sparkSession.catalog.dropTempView(view)
    kind = F.col("kind")
    number = (kind == "BIGINT") | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    only = lambda kinds: F.bool_and(F.when(kind != "VOID", kinds))
    narrowest = (
        F.when(only(kind == "BOOLEAN"), "boolean").when(only(kind == "BIGINT"), "bigint").when(only(number), "double").otherwise("string")
    )
    return values.groupBy("field").agg(narrowest.alias("type"), F.count(F.lit(1)).alias("records"), F.count_if(kind == "VOID").alias("nulls"))


def load_records(messages: DataFrame, table_dir: str, quarantine_dir: str) -> DataFrame:
    """Store all good records with the columns and types found; return the schema found.

    Names that differ in case only get their place as a suffix in the stored
    table, since table columns ignore case. Malformed messages go to
    ``quarantine_dir`` with partition and offset.
    """
    spark = messages.sparkSession
    rows = parsed_records(messages.select("partition", "offset", "value")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = F.col("record").isNotNull()
        counts = rows.agg(F.count_if(good).alias("good"), F.count_if(~good).alias("malformed")).first()
        # A table's columns, so few.
        fields = sorted(found_fields(rows).collect())
        values, taken, columns = F.col("record").cast("map<string, variant>"), set(), []
        for i, field in enumerate(fields):
            name = field["field"] if field["field"].lower() not in taken else f"{field['field']}_{i}"
            taken.add(name.lower())
            value = F.try_element_at(values, F.lit(field["field"]))
            columns.append(F.try_variant_get(value, "$", field["type"]).alias(name))
        # Records without any field still count as rows.
        columns = columns or [F.lit(None).cast("string").alias("empty")]
        rows.filter(good).select(*columns).write.mode("overwrite").parquet(table_dir)
        rows.filter(~good).select("partition", "offset", "value").write.mode("overwrite").parquet(quarantine_dir)
    finally:
        rows.unpersist()
    report = "field string, type string, records bigint, nulls bigint, good_records bigint, malformed_records bigint"
    return spark.createDataFrame([(*f, counts["good"], counts["malformed"]) for f in fields], report)


def records_scan(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Load the trip messages' payloads as loose records and report the fields and types found."""
    run = run_dir or run_folder(spark, "records")
    return load_records(read_table(spark, folder, "trip_messages"), f"{run}/records", f"{run}/quarantine")
