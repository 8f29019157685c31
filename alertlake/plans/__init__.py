"""Ready-made jobs over a folder of landed tables, one function per report.

Every job takes ``(spark, folder)`` where ``folder`` holds ``<table>.parquet``
files, and returns a lazy DataFrame.  Jobs that must write first (snapshots,
partitioned archives, streams) write under the shared ``spark.checkpoint.dir``.
Where a job's result can be stated in SQL, a DuckDB statement over the same
tables (as views named after them) sits beside it as a check.
"""
