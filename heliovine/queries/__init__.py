"""Predefined queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory of input tables (see :mod:`heliovine.sources.tables`). A query only
wires tables to plans, models and jobs. Queries that write output use a new directory under
``spark.checkpoint.dir``; call the job directly to choose the output directory.
"""
