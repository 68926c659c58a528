"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use a working directory under
``spark.checkpoint.dir``; use the CLI or ``patchmine.plans`` to write to a persistent store. Each ``*_sql`` module
holds the DuckDB reference SQL for the corresponding query module.
"""
