"""Batch jobs, one package per domain.

Each job has two interfaces. Its entry point takes DataFrames and parameters. Its query, in the package's ``queries``
module, takes ``(spark, data_dir)`` and runs the job on the standard tables in that directory. Queries that write output
also take ``out_dir``, which defaults to a new directory in the shared workspace. Each package's ``sql`` module provides
DuckDB SQL reference implementations that the tests compare the queries against.
"""
