"""Whole jobs over the specimen tables.

Each job is a function ``(spark, table_dir) -> DataFrame`` that reads the
tables it needs from ``table_dir`` and returns its result lazily (jobs that
must write side tables or record progress do so before returning).
"""
