"""Predefined jobs that run on a directory of stored tables.

Each job takes `(spark, data_dir)` and returns its result. Jobs that write tables also take an
`output` directory and return the data read back from it. Rerunning with the same directory resumes
the job; if none is given, a new temporary directory is used. Each job module has a companion
`_sql` module with equivalent DuckDB queries, which the tests use as a reference.
"""
