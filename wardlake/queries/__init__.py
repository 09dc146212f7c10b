"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that run a job create a new lake in the shared scratch space and return the job's output.
The ``*_sql`` modules provide independent DuckDB SQL reference implementations for the tests.
"""
