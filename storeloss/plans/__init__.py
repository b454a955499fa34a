"""Runnable jobs.

A job is a function that takes a SparkSession, the input data directory and keyword options, and
returns a DataFrame. Jobs that also write tables or models accept ``output_dir``, which defaults to
a new directory under ``spark.checkpoint.dir``.
"""
