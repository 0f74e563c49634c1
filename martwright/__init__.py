"""martwright: reporting marts and web models built as Spark DataFrame jobs.

Subpackages:

* ``sources``   - declared source tables, batch loading, table sinks and versioned tables
* ``functions`` - Column-level building blocks (business time, keys, web fields)
* ``operators`` - DataFrame -> DataFrame operators (change logs, web events, identity,
  attribution, quality checks, skew-safe ordered scans)
* ``plans``     - named jobs that read a folder of source tables and return a result
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
