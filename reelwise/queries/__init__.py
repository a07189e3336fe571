"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A query runs operators or a job on the directory's tables. Jobs write to temporary storage here;
call them directly, or from the command line, to persist their output.

Queries that can be expressed in SQL are followed by a ``<QUERY>_SQL`` constant: a brute-force
reference implementation in DuckDB SQL that the tests compare the query against.
"""
