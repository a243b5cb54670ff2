"""Runnable jobs. Each takes a SparkSession and a raw table directory and returns a DataFrame.

Jobs that write output also accept ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. The ``.sql`` file named after a job contains the equivalent SQL query.
"""
