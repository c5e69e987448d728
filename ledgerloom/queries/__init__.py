"""Entry points for every analysis and job, called as ``query(spark, data_dir)`` on a directory of input tables.

Queries never modify their input. A query that runs a job uses a temporary warehouse in scratch storage
and returns the job's output. To persist the tables, call the job in ``plans`` or ``streaming`` with
your own warehouse. The ``sql`` directory holds reference SQL for the queries with exact results.
"""
