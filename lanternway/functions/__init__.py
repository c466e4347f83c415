"""Spark SQL expression builders.

Each takes a SQL string, usually a column name, and returns a SQL string. They use only built-in
functions, so expressions composed from them run entirely in the JVM.
"""
