"""Spark-native analytics for IT service tickets and their status histories.

The library reads ticket extracts, incremental ticket feeds and landed status
messages; checks keys, relationships and lifecycle rules; keeps staged and
versioned ticket history; builds a star schema with marts; and answers the
operational questions of a service desk (backlog, SLA breaches, resolution
time, team performance). Every job is a DataFrame or Structured Streaming plan
built from Spark's own expressions, so it runs unchanged from a laptop to a
large cluster.

Layout:

* ``sources``   - table readers and writers (Parquet, JSON, CSV), exports.
* ``functions`` - column expressions shared by many jobs (ticket rules,
  timestamp parsing, canonical JSON, digests, text).
* ``operators`` - generic table operators (latest row per key, upsert,
  SCD2, constraint checks, profiles).
* ``plans``     - the jobs: analytics, marts, quality suites, ingestion,
  refinement, dataset management.
* ``streaming`` - Structured Streaming jobs over landed messages and feeds.
"""

__version__ = "0.1.0"
