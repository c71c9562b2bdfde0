"""Runnable jobs: read a folder of feed tables, run operators, write sinks.

Every public job takes ``(spark, tables_dir)`` and returns a DataFrame.
"""
