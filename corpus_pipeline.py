"""Turn raw documents into packed training sequences, one stored stage after another.

Every stage gets the documents that the one before it kept, and its result is written as Parquet and read back, so a
lost executor costs one stage at most. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.decontamination import leaked_passages
from farebox.llm.line_dedup import dedup_lines
from farebox.llm.near_duplicates import near_duplicates
from farebox.llm.packing import packed
from farebox.llm.quality_model import fit, judge
from farebox.llm.shared import shared_folder, stored
from farebox.llm.tokens import word_ids, word_tokenizer


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules or the trained models reject."""
    models = fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return judge(docs, models).where("_found.kept").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that an earlier document has; documents of which nothing is left go."""
    found = dedup_lines(docs)
    return found.where((F.col("_removed") == 0) | F.col("text").rlike(r"\S")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return docs.join(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = leaked_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences, related documents together."""
    return packed(docs, word_ids(docs, word_tokenizer()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table below `folder`."""
    target, docs = shared_folder(spark, "corpus"), spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), f"{target}/{number}")
    return docs
