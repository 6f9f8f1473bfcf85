"""Whole jobs over a folder of tables.

Each public query function takes ``(spark, data_dir)`` and returns a
DataFrame without side effects. Functions named ``run_*`` are the jobs that
also write (stores, datasets, snapshots, audit logs) and take their output
locations as arguments.
"""
