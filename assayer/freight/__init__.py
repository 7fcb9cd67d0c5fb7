"""Ready-to-run checks, thresholds and jobs that apply the library to a freight company's data lake.

Each query in the subpackages takes ``(spark, data_dir)``, where the directory contains one
``<table>.parquet`` per table, and returns a DataFrame. Jobs that write tables use a sandbox lake inside
the session's shared directory. A ``.sql`` file named after a function holds the equivalent DuckDB query.
"""
