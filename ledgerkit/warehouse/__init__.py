"""Named Parquet tables in the Spark catalog, with committed range tracking and maintenance."""
