"""Predefined queries over a folder of the service's Parquet tables.

Every query takes ``(spark, folder)`` and returns a DataFrame. Queries that run a job write its
output to a new scratch folder and return that output. Each module has a companion ``*_sql`` module
with equivalent DuckDB SQL, which the tests use as the reference.
"""
