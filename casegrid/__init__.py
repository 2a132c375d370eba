"""casegrid: epidemic case reports and relief-supply inventory as Spark jobs.

The package turns landed crawler responses and topic messages into the
tables behind a case dashboard: decoded case and movement records,
newest-wins snapshots, national totals, trends, rankings, data-quality
checks, a running supply inventory, and an element table of raw web
pages. Every operator is a ``DataFrame -> DataFrame`` function that runs
the same way in batch and inside Structured Streaming ``foreachBatch``.

Layout:

* ``sources``   -- explicit-schema readers for landed tables and topics
* ``sinks``     -- topic publishing and keyed upserts into Parquet or JDBC
* ``functions`` -- Column helpers (JSON members, local days, blocked scans)
* ``operators`` -- the query building blocks
* ``plans``     -- whole queries of ``(spark, tables_dir)``
* ``streaming`` -- the long-running case and supply jobs
"""

__version__ = "0.1.0"
