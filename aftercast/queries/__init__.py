"""Predefined queries: each takes a SparkSession and a table directory and returns a DataFrame.

Any other table source, such as a warehouse, can replace the directory. By default, queries apply
the default rules to the last closed month. Queries that write output take an ``output_dir``;
without one they write to a temporary directory that exists for the lifetime of the session.
Each module has a matching ``*_sql`` module with equivalent DuckDB SQL, used by the tests.
"""
