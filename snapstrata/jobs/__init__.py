"""Built-in batch jobs for the retail tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist tables also take a
``lake_dir``. Rerunning with the same directory resumes from the stored state, and omitting it
uses a new directory under ``spark.checkpoint.dir``. The ``*_sql`` module next to each job module
defines equivalent DuckDB reference queries, and the tests compare the results.
"""
