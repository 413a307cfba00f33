"""Built-in jobs and reports over a data directory (see ``millrace.sources.dataset``).

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. The directory is treated as read-only: jobs write
any output to a new workspace under ``spark.checkpoint.dir`` and return the data stored there.

Where a result can be expressed in SQL, a ``<NAME>_SQL`` constant next to the function holds a DuckDB reference query
that is independent of the Spark code. The tests compare the two.
"""
