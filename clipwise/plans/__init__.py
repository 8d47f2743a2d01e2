"""End-to-end jobs and reports.

Functions that take ``(spark, data_dir)`` read a directory of Parquet tables, write only to
temporary storage and return a DataFrame. The underlying jobs take explicit inputs and output
paths. Each ``*_sql`` module is an independent DuckDB SQL reference implementation of the
corresponding Spark module, which the tests compare against.
"""
