"""Writers: partitioned Parquet lakes, fixed file counts, CSV, database tables."""
