"""Retail back-office jobs, built from the operators, sources and sinks.

A job has up to three parts, kept together:

* a function over DataFrames or tables, which takes every date, path and limit as an argument;
* a query `(spark, data_dir)`, which runs that function on a directory of tables with the settings
  in `retail` and writes to a new location in the shared directory;
* `<query>.sql`, a reference implementation in DuckDB SQL, which the tests compare results against.
"""
