"""patrolbook: analytics over roadside traffic-stop records on Apache Spark.

The package turns raw traffic-stop exports (CSV files or an all-string table)
into a typed, deduplicated ``violations`` table, and answers descriptive
questions about it: counts by time, place, driver and vehicle, severity
league tables, shares, cross-tabs, histograms, map points and saved
dashboard filters.

Every operator is a function from ``DataFrame`` to ``DataFrame`` built from
Spark's own expressions, so Catalyst plans it and the same code runs on a
laptop or a cluster.

Subpackages:

* ``functions``  - ``Column`` rules used by cleaning (strip, flags, dates...).
* ``sources``    - reading and writing: tables, CSV exports, catalog, JDBC.
* ``operators``  - cleaning, profiling, aggregates, queries, reports, geo,
  filter sets and approximate operators.
* ``plans``      - end-to-end jobs (ingest, report, dashboard).
* ``streaming``  - Structured Streaming versions of the ingest jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
