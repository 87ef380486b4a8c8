"""Entry points for jobs and queries.

Each takes a SparkSession and a directory and returns a DataFrame. Jobs that write data also accept
``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
