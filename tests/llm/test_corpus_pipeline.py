import os

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_clean_documents(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
    assert corpus_pipeline.run(spark, odd).select("sequence_id").distinct().count() > 10


def test_near_copies_and_leaks_go(spark, documents, folder_of):
    words = [f"w{i}" for i in range(200)]
    docs = documents(" ".join(words), " ".join(words[:199] + ["x"]), "free " + " ".join(words[100:]), None, "").withColumn("note", F.lit(1))
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [0, 2, 3, 4]
    folder = folder_of(benchmark=spark.createDataFrame([(1, " ".join(words[20:60]))], "item_id long, text string"))
    assert sorted(r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()) == [2, 3, 4]
