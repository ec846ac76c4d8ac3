"""Jobs: models, ad hoc analytics, warehouse layouts, pipelines and checks.

Each public job takes a SparkSession and the folder holding the input tables
and returns a DataFrame; the DataFrame-level functions beside them hold the
logic so they can be reused on any source.
"""
