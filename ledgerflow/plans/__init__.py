"""Ready-to-run jobs.

Each job is a function ``(spark, root, **params)`` that reads the tables it
needs from the folder ``root`` and returns a DataFrame.  Defaults are the
everyday parameters; callers pass their own.  Where a job's result can be
stated in SQL, the module holds that statement as a constant beside the job
(``*_SQL``); it is written for DuckDB over views named like the tables, and
the test suite checks each job against it.
"""
