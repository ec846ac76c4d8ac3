import math
import statistics

from pyspark.sql import functions as F

from farebox.plans import fares, models

CUT_OFF = "2020-10-01"


def test_quotes_beat_the_median_fare(spark, sf01):
    fact = models.fact_trips(spark, sf01)
    rows = fares.fare_quotes(spark, sf01).collect()
    past, later = fact.filter(f"pickup_datetime < '{CUT_OFF}'"), fact.filter(f"pickup_datetime >= '{CUT_OFF}'")
    assert len(rows) == later.count() and all(math.isfinite(r.predicted_fare) and r.predicted_fare >= 0 for r in rows)
    median = float(past.agg(F.median("fare_amount")).first()[0])
    error = statistics.median(abs(r.predicted_fare - float(r.fare_amount)) for r in rows)
    assert error <= 0.6 * statistics.median(abs(median - float(r.fare_amount)) for r in rows)


def test_later_facts_affect_no_quote(spark, sf001):
    fact = models.fact_trips(spark, sf001)
    later = F.col("pickup_datetime") >= CUT_OFF
    changed = {c: F.when(later, F.lit(999).cast(fact.schema[c].dataType)).otherwise(F.col(c)) for c in (*models.MONEY_COLUMNS, "payment_type")}
    changed["dropoff_datetime"] = F.when(later, F.lit("2041-01-01").cast("timestamp_ntz")).otherwise(F.col("dropoff_datetime"))
    quotes = lambda trips: sorted((r.service_type, r.vendorid, r.pickup_datetime, round(r.predicted_fare, 6)) for r in fares.quote_fares(trips, CUT_OFF).collect())
    assert quotes(fact) == quotes(fact.withColumns(changed))


def test_without_past_trips(spark, sf001):
    found = fares.quote_fares(models.fact_trips(spark, sf001), "1999-01-01")
    assert found.filter("predicted_fare != 0").isEmpty() and not found.isEmpty()
