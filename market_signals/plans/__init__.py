"""Predefined queries over a landing directory.

Each query is a function of ``(spark, landing)`` that reads the raw tables and returns a DataFrame.
Queries that write data take an ``output`` directory, which defaults to a new one in the shared
scratch space. The matching ``*_sql`` modules hold equivalent DuckDB SQL queries for the tests.
"""
