"""Jobs and reports, each exposed as a function of `(spark, data_dir)` that returns a DataFrame.

`data_dir` contains the tables defined in `lakeferry.schemas` and is treated as read-only. Queries
that write use a new scratch directory and return the output read back from it.
"""
