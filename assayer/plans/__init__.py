"""Predefined queries, each a function of (spark, data_dir) that returns a DataFrame.

`data_dir` contains the tables of `assayer.sources.tables` as `<name>.parquet`. A query that runs a
batch or streaming job writes to a new directory under `spark.checkpoint.dir` and returns the stored
output. A `.sql` file next to a query holds its DuckDB equivalent, and the tests compare the results.
"""
