"""Bulk access-control audit and reconciliation for a lakehouse catalog, on Spark.

Tables of warehouses, databases, roles, members and grants go in; change sets,
violations, refreshed snapshots and rendered documents come out.  Every job is a
lazy DataFrame plan, so Catalyst prunes, pushes down and plans the shuffles.

Layout:

* ``sources``   -- typed readers for the catalog exports and raw listing pages
* ``functions`` -- reusable column expressions (id building, UUID checks, JSON typing)
* ``operators`` -- DataFrame-to-DataFrame operators (reshape, validate, resolve,
  refresh, reconcile, render, hierarchy)
* ``plans``     -- whole jobs of ``(spark, root)`` that read the tables under ``root``
* ``streaming`` -- Structured Streaming versions of the refresh and ingest jobs
"""

__version__ = "0.1.0"
