"""Runnable jobs. Each takes a session and a data folder, applies operators to the input tables and returns a DataFrame.

Jobs that write take an ``output`` folder, and jobs that use the trained model take a ``model_dir``. Both
default to a path under ``spark.checkpoint.dir``.
"""
