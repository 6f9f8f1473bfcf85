"""barforge: daily equity market data turned into research datasets, as Spark jobs.

The package is organised by role:

- ``functions``: column expressions (code padding, exchange inference, date
  and number parsing) that run inside Spark's generated code.
- ``sources``: readers for the landed and stored tables, and the sinks that
  write the bar store, the master, snapshots, datasets and audit logs.
- ``operators``: ``DataFrame -> DataFrame`` steps (cleaning, factors, labels,
  scaling, master rules, refresh logic).
- ``plans``: whole jobs over a folder of tables, each a function of
  ``(spark, data_dir)`` returning a DataFrame, plus the jobs that write.
- ``streaming``: Structured Streaming versions of the landing jobs.
"""

__version__ = "0.1.0"
