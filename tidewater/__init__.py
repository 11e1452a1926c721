"""tidewater: warehouse loading, checking and summarizing on Spark.

The package is a library of DataFrame operators and the jobs built from them:

* ``functions``  -- Column -> Column helpers (fingerprints, parsing, validation).
* ``operators``  -- relational building blocks (latest versions, change detection,
  upserts, rollups, quality gates, hierarchies, dense keys).
* ``sources``    -- readers for CSV, JSON, Parquet, JDBC, topics and fetched feeds.
* ``sinks``      -- writers: versioned tables, partitioned appends, CSV exports.
* ``streaming``  -- restartable Structured Streaming landings and merges.
* ``plans``      -- the end-to-end jobs and the reports built over the raw tables.

Every transform takes and returns DataFrames and is expressed with built-in Spark
SQL functions so that Catalyst can prune, push down and codegen it.
"""

__version__ = "0.1.0"
