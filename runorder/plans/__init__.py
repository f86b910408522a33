"""Jobs: each reads the stored tables of a data folder and returns a DataFrame.

Every job takes ``(spark, base, ...)`` where ``base`` is the folder holding the
tables; further parameters have defaults. SQL constants beside a job state its
result for DuckDB over views of the same tables, and the tests compare the two.
"""
