"""Ready-to-run jobs over a folder of bronze tables (``<data_dir>/<table>.parquet``).

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs whose result can be stated in
SQL keep that SQL beside them as a ``*_SQL`` constant: it is written for DuckDB over the same
tables registered as views under their names, and the test suite compares the two.
"""
