"""Built-in jobs that run against a directory of input tables.

A job is a function ``(spark, data_dir) -> DataFrame``; see ``inputs`` for the directory layout. Jobs
that publish tables, views or files also take a ``warehouse``, which defaults to a new trial warehouse.
Date-dependent jobs take ``as_of``, which defaults to today.
"""
