"""Connected components of links held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.shared import stored


def components(links: DataFrame, folder: str) -> DataFrame:
    """Return (`id`, `component`) for every id that has a link; a component is named by its smallest id.

    `links` has two columns of ids. Each pass ties the larger neighbours of every id to its smallest one, then does the
    same for its smaller neighbours, until nothing changes; passes grow with the logarithm of a component's length.
    Every pass is written below `folder`, so a lost executor costs one pass at most.
    """
    a, b = (F.col(name) for name in links.columns)
    state = links.select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).where("id > to").distinct()
    state, last, step = stored(state, f"{folder}/links-0"), None, 0
    while (now := state.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()) != last:
        last, step = now, step + 1
        both = state.union(state.select("to", "id"))
        least = both.groupBy("id").agg(F.least("id", F.min("to")).alias("least"))
        larger = both.join(least, "id").where("to > id").select(F.col("to").alias("id"), F.col("least").alias("to"))
        larger = larger.distinct()
        least = larger.groupBy("id").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "id").select(F.col("to").alias("id"), F.col("least").alias("to")).where("id > to")
        state = least.select("id", F.col("least").alias("to")).union(smaller).distinct()
        state = stored(state, f"{folder}/links-{step}")
    roots = state.select(F.col("to").alias("id"), F.col("to").alias("component")).distinct()
    return state.select("id", F.col("to").alias("component")).union(roots)
