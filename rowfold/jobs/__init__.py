"""Built-in jobs that run on a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that write a table also accept ``out_dir``, which defaults to a new location in the shared
directory. Most jobs have a matching ``<JOB>_SQL`` reference query in plain SQL (DuckDB dialect) that
is not optimized for scale. It defines the expected result, and the tests compare the job against it.
"""
