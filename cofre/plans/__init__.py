"""The bank's batch jobs, grouped by subject area.

A job is a function of ``(spark, data_dir)`` that reads a directory of extracts and returns a
DataFrame. Jobs that write tables also accept ``warehouse_dir``; if omitted, they use a temporary
warehouse that lasts for the lifetime of the application. Where a result can be expressed in SQL,
``JOB.sql`` next to the job contains a DuckDB reference query that tests compare the job against.
"""
