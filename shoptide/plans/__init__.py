"""Predefined queries over a directory of the shop's Parquet tables.

Each query takes ``(spark, data_dir)``, runs a job or report on the tables with its default settings
and returns a DataFrame. Queries that write output use a new directory under ``spark.checkpoint.dir``.
"""
