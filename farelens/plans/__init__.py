"""Predefined queries over a directory of warehouse tables.

Each query takes a SparkSession and that directory, ``sf_dir``, and returns a DataFrame. Queries
that run a job write its output to a new directory under ``spark.checkpoint.dir``. Where a query can
be expressed in plain SQL, the matching ``*_sql`` module holds a DuckDB reference implementation,
and the tests compare the two results.
"""
