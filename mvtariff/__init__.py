"""Medium-voltage time-of-use tariff analytics on Spark.

The package turns saved tariff pages and fact exports into year-partitioned
tables, audits them, and computes trends, rankings, distributions and
statistical tests as ``DataFrame -> DataFrame`` operators.  Sub-packages:

* ``operators``  -- joins, aggregates, audits, distributions, tests, catalog work
* ``functions``  -- column expressions (months, normal distribution, formatting,
  HTML table parsing)
* ``sources``    -- CSV, GeoJSON, JDBC and partitioned Parquet readers/writers
* ``plans``      -- multi-step batch jobs (annual preparation, page ingest)
* ``streaming``  -- the restartable incremental page load
* ``jobs``       -- one function per report, taking ``(spark, folder)``
"""

__version__ = "0.1.0"
