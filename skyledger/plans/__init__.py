"""Ready-to-run jobs. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs store their tables and checkpoints in the directory set by `spark.skyledger.tables`. If it is
unset, they start with no state in a scratch directory, as jobs that replay recorded traffic always
do. Where a job's output can be expressed in SQL, `sql/` contains the equivalent query.
"""
