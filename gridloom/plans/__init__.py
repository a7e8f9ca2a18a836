"""Batch jobs. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Jobs that publish output also take ``out_dir``, which defaults to a new directory in the shared
scratch space. They read the version of the daily data that is current for that directory. Other
jobs accept any ``DataDir``, such as a workspace's ``inputs``. Where a job can be expressed in SQL,
``sql/`` holds the equivalent DuckDB query.
"""
