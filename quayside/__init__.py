"""quayside: a Spark engine that turns files delivered to a landing area into tables.

Files land under ``incoming/``. quayside matches each one to a registered table,
tells full loads from change-data-capture loads, skips versions it has already
seen, tracks each table's snapshots, packs pending files into size-bounded
batches, and converts schema-declared CSV into gzip Parquet partitioned by
snapshot and source file, in batch or with Structured Streaming.

Layout:

- ``sources``: readers for the registry, layouts, ledger, upload notices, the
  landing store and job requests, plus the CSV record parser.
- ``functions``: column expressions shared by operators (key tests, labels).
- ``operators``: DataFrame-to-DataFrame building blocks (routing, snapshots,
  version dedupe, batching, status transitions, typing).
- ``sinks``: writers for the ledger, the registry and curated Parquet.
- ``plans``: end-to-end jobs and reports, each a function of a session and a
  directory of tables.
- ``streaming``: Structured Streaming registration and ingestion.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
