"""farebox: trip-record analytics on Spark.

Ingest, clean, model, test and analyse taxi and for-hire trip records with
Spark DataFrames, Spark SQL and Structured Streaming. Every public job is a
function of a SparkSession and a folder of input tables (or of DataFrames),
returning a DataFrame, so it composes with the rest of a Spark application.
"""

__all__ = ["session"]
