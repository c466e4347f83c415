"""Predefined queries: functions of `(spark, data_dir)` that run end to end from the landed tables.

Queries that load or publish data write it to a new directory under `spark.checkpoint.dir` and
return what they read back. To maintain a persistent warehouse, use `lanternway.jobs` instead.
"""
