"""Entry points that expose each job as a ``(spark, folder)`` function returning a DataFrame.

``folder`` contains the tables described by :class:`~touchloom.sources.dataset.Dataset`. Job output
is written to a new folder under ``spark.checkpoint.dir``, and models default to the offline stubs.
To configure output paths, run IDs and models, call the jobs in :mod:`touchloom.plans` and
:mod:`touchloom.streaming` directly.

Each module has a matching ``*_sql`` module with equivalent queries in plain DuckDB SQL.
"""
