"""Spark jobs: functions that take a session and an input directory and return a DataFrame.

Jobs that write output accept an `out_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. Each module has a matching `<module>_sql.py` with equivalent DuckDB
queries, and the tests compare their results.
"""
