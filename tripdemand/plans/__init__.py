"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains ``trips``, ``pickup_events``, ``trip_messages``, ``demand_history`` and ``prediction_log``,
each as ``<name>.parquet``. Queries that write output use a new directory under ``spark.checkpoint.dir``.

Queries whose results can be reproduced exactly have a matching ``*_SQL`` constant with the DuckDB
reference SQL, and the tests compare the two results.
"""
