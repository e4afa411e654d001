"""Runnable jobs: each reads the lake tables under a folder and returns a DataFrame.

Every job function has the form ``job(spark, tables_dir, **params)``; the
parameters default to the scheduled report's settings.  The ``*_SQL``
constants beside the jobs state the same results in plain SQL over tables of
the same names and serve as independent checks of the DataFrame plans.
"""
