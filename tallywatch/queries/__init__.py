"""Predefined queries, each taking a Spark session and the input table directory.

Queries apply the library's jobs and operators to those tables, using the dates in ``defaults``
unless overridden. Queries that write data accept an ``output`` location, which defaults to a new
directory in shared storage. The ``*_SQL`` constant after each query is an independent reference
implementation in DuckDB SQL, which the tests compare against the Spark result.
"""
