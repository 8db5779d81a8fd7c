"""Predefined queries over a directory of raw tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data also take ``output``, the
directory for their tables and files, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
