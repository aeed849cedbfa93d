"""Predefined queries over a directory of Parquet tables.

Each query is a function of `(spark, data_dir)` that returns a DataFrame. Queries that write tables also
take a `target`, which defaults to a new directory under `spark.checkpoint.dir`. Each module has a companion
`_sql` module with equivalent DuckDB SQL where possible, and the tests compare the results of the two.
"""
