"""quarry: batch and streaming analytics jobs on the Spark DataFrame API.

The package covers marketplace clickstream ingestion and reports, daily
rollups with incremental backfill and reloads, music chart analyses, skew-aware
counting and joins over a skewed event table, and call-log loading from
per-region file drops.

Layout:

* ``quarry.functions``  column expressions shared by the jobs (time parsing,
  price bins, category levels, artist lists, hashing, path parsing)
* ``quarry.sources``    declared schemas and readers (Parquet, CSV, file drops)
* ``quarry.sinks``      table writers: partition overwrite, slice replacement,
  insert-if-absent, JDBC
* ``quarry.operators``  generic DataFrame operators (aggregates, joins, windows,
  sampling, set operations, reshaping)
* ``quarry.plans``      the end-to-end jobs, each a function of DataFrames plus a
  ``run_*`` entry that reads stored tables from a folder
* ``quarry.streaming``  Structured Streaming versions of the loads and rollups
"""

__version__ = "0.1.0"
