"""Runnable jobs and reports.

Each takes ``(spark, data_dir, warehouse_dir=None)`` plus keyword options and returns a DataFrame.
Reports are read-only. Jobs also write tables under ``warehouse_dir``, in sequential steps that
stop at the first failure; rerunning a failed job completes it without losing or duplicating rows.
Without a ``warehouse_dir``, a job does a trial run into a new directory. The ``sql`` directory
contains plain SQL reference implementations, which the tests compare against these results.
"""
