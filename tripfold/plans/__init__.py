"""Named queries, each a function that takes a Spark session and a dataset directory.

Queries run the library's operators and jobs on the tables in :mod:`tripfold.sources.dataset` and
write any output to a new scratch directory. Each module has a companion ``<module>_sql.py`` with
reference implementations in DuckDB SQL, and the tests compare their results.
"""
