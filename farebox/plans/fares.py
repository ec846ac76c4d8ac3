"""Fare quotes learnt from past trips."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.dates import day_start, ntz
from farebox.plans import models

BOROUGHS = ["Bronx", "Brooklyn", "EWR", "Manhattan", "Queens", "Staten Island"]
# Trips outside these bounds are faulty records or refunds; nothing is learnt from them.
FARES, MILES = (2.5, 500.0), (0.1, 100.0)


def _known_at_start() -> Column:
    """What is known when a trip starts, as one feature vector: distance, boroughs, hour, weekday, service and vendor."""
    miles = F.least(F.col("trip_distance").cast("double"), F.lit(MILES[1]))
    one_hot = lambda value, options: [(value == F.lit(o)).cast("double") for o in options]
    features = [
        miles,
        F.least(miles, F.lit(2.0)),
        F.greatest(miles - 15, F.lit(0.0)),
        *one_hot(F.col("pickup_borough"), BOROUGHS),
        *one_hot(F.col("dropoff_borough"), BOROUGHS),
        *one_hot(F.hour("pickup_datetime"), range(1, 24)),
        *one_hot(F.dayofweek("pickup_datetime"), range(2, 8)),
        *one_hot(F.col("service_type"), ["Green"]),
        *one_hot(F.col("vendorid"), [1]),
    ]
    return array_to_vector(F.array(*[F.coalesce(f, F.lit(0.0)) for f in features]))


def quote_fares(fact: DataFrame, cut_off: str) -> DataFrame:
    """Quote the fare of every trip picked up from ``cut_off`` on, learning from the earlier ones.

    A linear regression, solved from sums over the past trips in one pass.
    Its few dozen features keep these sums small, whatever the number of
    trips. Some trips cost far more than usual and pull the line up, so a
    second pass moves it to where half of the past trips cost less. Quotes are
    never below 0; without past trips to learn from they are 0.
    """
    start = ntz(day_start(cut_off))
    trips = fact.withColumn("features", _known_at_start()).withColumn("fare", F.col("fare_amount").cast("double"))
    past = trips.filter((F.col("pickup_datetime") < start) & F.col("fare").between(*FARES) & F.col("trip_distance").between(*MILES))
    later = trips.filter(F.col("pickup_datetime") >= start)
    if past.isEmpty():
        quoted = later.withColumn("quote", F.lit(0.0))
    else:
        learner = LinearRegression(labelCol="fare", predictionCol="quote", solver="normal", regParam=1e-6)
        model = learner.fit(past.select("fare", "features"))
        above = model.transform(past).agg(F.percentile_approx(F.col("fare") - F.col("quote"), 0.5)).first()[0]
        quoted = model.transform(later).withColumn("quote", F.col("quote") + above)
    return quoted.select(
        "service_type", "vendorid", "pickup_datetime", "fare_amount", F.greatest("quote", F.lit(0.0)).alias("predicted_fare")
    )


def fare_quotes(spark: SparkSession, folder: str, cut_off: str = "2020-10-01") -> DataFrame:
    """Quoted and charged fares of the trips from ``cut_off`` on."""
    return quote_fares(models.fact_trips(spark, folder), cut_off)
