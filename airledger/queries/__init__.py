"""Every job and report, exposed as a function that takes a Spark session and a directory of input tables.

Queries that write tables use a new directory under `spark.checkpoint.dir`, so they always start from
empty state; the jobs in `plans` and `streaming` take persistent locations. Each module has a matching
`_sql` module with equivalent DuckDB SQL, and the tests compare their results.
"""
