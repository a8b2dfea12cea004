"""Named queries: each takes ``(spark, data_dir)`` and runs one job or report over a directory of input tables.

Queries that write use their own working copy in the shared scratch directory; the input tables are
never modified. Each module has a ``<module>_sql.py`` counterpart with equivalent DuckDB SQL,
and the tests compare their results.
"""
