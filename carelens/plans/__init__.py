"""Batch jobs, grouped by subject area.

Each module defines DataFrame transformations, followed by the jobs that run them on a data
directory. Jobs take `(spark, data_dir)`. The `sql` directories hold equivalent plain SQL queries
that the jobs are tested against.
"""
