"""Named queries. Each takes a SparkSession and an input table directory and returns a DataFrame.

Queries that write tables or run streams use a new directory under ``spark.checkpoint.dir`` and
return the written data. To persist tables to a custom location, use ``wickline.jobs`` and
``wickline.streaming`` or the CLI.

The ``*_sql`` modules define equivalent DuckDB queries that the tests use as a reference.
"""
