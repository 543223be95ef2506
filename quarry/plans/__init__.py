"""Table-level jobs.

Each ``name(spark, data_dir)`` function reads the named Parquet tables of a
data folder (``<data_dir>/<table>.parquet``), runs one operator over the whole
tables and returns the result DataFrame without collecting it.  Where the
result can be stated in SQL, a ``*_SQL`` constant beside the job gives it as
DuckDB SQL over views named after the tables; the tests compare the two.

The ``run_*`` functions are the file-to-file jobs a user runs: raw text, CSV
or JSON in, the required output format out.
"""
