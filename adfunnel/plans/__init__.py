"""Jobs: each reads the tables under a root folder and returns a DataFrame.

Every public job takes ``(spark, tables, ...)`` where ``tables`` is the folder
holding ``release_log.parquet`` and the other tables; jobs that write take the
target location as an explicit argument.
"""
