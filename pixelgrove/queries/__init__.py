"""Predefined queries over a folder of Parquet tables. Each query takes ``(spark, folder)``.

Queries that can be expressed in plain SQL have an equivalent DuckDB statement defined next to
them as a constant, and the tests compare the two results.
"""
