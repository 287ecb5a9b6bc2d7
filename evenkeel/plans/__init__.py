"""Named queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

A query passes input tables to an operator or a job, using the default settings. Any output is
written to a new directory under the session's checkpoint directory; input tables are never modified.

Each module has a companion `_sql` module with an independent reference implementation in DuckDB SQL,
over views named after the tables. The tests validate the queries against it.
"""
