"""Predefined queries over a data directory. Each query is a function taking ``(spark, data_dir)``.

The directory contains one ``<name>.parquet`` per table (see :mod:`tillsight.queries.inputs`) and the saved
model. Queries that run a job write its output to a new directory under ``spark.checkpoint.dir``.

A ``*_SQL`` constant next to a query is an independent reference implementation in DuckDB SQL, over views
named after the tables. The tests compare each query's result with that of its reference SQL.
"""
