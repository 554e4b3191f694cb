"""Spark job entry points.

Each job takes a SparkSession and ``data_dir``, the directory of its input tables, and returns a DataFrame. Jobs that
write tables or models also take ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
