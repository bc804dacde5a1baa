"""Jobs for the payments data product, with one package per domain.

A job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``warehouse_dir``, which defaults to a new warehouse in the session's shared directory. Where a
job can be expressed in plain SQL, a DuckDB reference query is stored next to the code as
``<job>.sql``, and the tests compare the two results.
"""
