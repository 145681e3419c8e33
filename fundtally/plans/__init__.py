"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Most also take the ``period`` to process. Jobs that write output take an ``out_dir``, which defaults to a scratch
directory, and return the output as read back from storage.
"""
