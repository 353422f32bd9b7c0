"""Predefined jobs over a folder of tables. Each takes (spark, data_dir) and returns a DataFrame.

Jobs write any output to a new folder under `spark.checkpoint.dir`. Modules ending in `_sql` contain
equivalent DuckDB queries, used to verify the results independently.
"""
