"""Spark jobs for a small website's pages and traffic.

The package turns a page corpus into a link graph with degree statistics and
PageRank, turns raw HTTP requests into request, error, severity and alert
logs (in batch or as a stream), reports on the stored request log and on
request stage timings, normalises the log into dimension and fact tables and
trains two classifiers on it.

Sub-packages:

* ``functions`` - column expressions shared by the jobs (header lookup,
  Unicode trimming, link parsing, time parsing, collation keys).
* ``sources`` - table readers with declared schemas, folder scanners and
  idempotent writers.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``plans`` - whole jobs, and one function per query taking
  ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the request, alert and
  timing jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
