"""Feed readers, and the Parquet and database tables maintained by the jobs."""
