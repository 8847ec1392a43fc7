"""Jobs over the raw tables: each reads ``<source_dir>/<table>.parquet``.

Functions taking ``(spark, source_dir)`` only return a DataFrame.  Jobs that
keep state also take a ``warehouse`` folder where their tables live; they read
only the period they need, check keys before each write, and can be rerun.
"""
