"""arkivist: audit and migrate archived databases whose tables point at a document store.

The library expresses each step of an archive migration as Spark DataFrame work:
reading the archive's tables, catalog, file listing and format identification
reports; building and reconciling document paths in both directions; routing
every file by a format policy; tracking conversion outcomes (in batch or from a
stream); writing the new file-reference column back to table and catalog; and
producing the run's report and logs.

Sub-packages:

- ``sources``: readers for the archive's tables, XML dumps, listings, reports.
- ``functions``: column expressions (paths, text rendering, dates).
- ``operators``: DataFrame -> DataFrame steps (reconcile, route, outcomes, ...).
- ``plans``: whole jobs and per-question entry points taking ``(spark, root)``.
- ``streaming``: Structured Streaming jobs over the conversion feeds.
- ``sinks``: writers for tables, XML, logs and reports.
"""

__version__ = "0.1.0"
