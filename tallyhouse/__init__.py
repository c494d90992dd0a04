"""Load, validate, update and report on expense claims and summer-camp records with PySpark.

Every job is a function ``job(spark, source, ...)`` that returns a DataFrame. ``source`` is a
directory of Parquet tables or a mapping from table names to DataFrames.
"""
