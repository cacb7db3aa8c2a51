"""Schemas and readers for the landing area's own tables.

Every table is read with a fixed schema, never an inferred one, so that a
partition value such as ``001`` or a timestamp column keeps its declared type.
Timestamps are naive UTC (``timestamp_ntz``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TS = T.TimestampNTZType()

# One row per logical table: where its files land and which upload starts a snapshot.
REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("table_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("prefix", T.StringType()),
        T.StructField("snapshot", TS),
        T.StructField("marker_key", T.StringType()),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
        T.StructField("deleted_at", TS),
    ]
)

# Declared CSV layouts: one row per dataset column, bound to file fields by position.
LAYOUT_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("column_type", T.StringType()),
    ]
)

# One row per registered file version.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.LongType()),
        T.StructField("table_id", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("snapshot", TS),
        T.StructField("is_cdc", T.BooleanType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("object_modified", TS),
        T.StructField("object_size", T.LongType()),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
        T.StructField("deleted_at", TS),
    ]
)

# Raw upload notices, possibly delivered more than once.
EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("received_at", TS),
        T.StructField("body", T.StringType()),
    ]
)

# The landing store: every uploaded file version with its bytes.
LANDING_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("object_modified", TS),
        T.StructField("object_size", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# Past ingest job requests: JSON arguments as delivered to the ingest job.
REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("submitted_at", TS),
        T.StructField("env", T.StringType()),
        T.StructField("input", T.StringType()),
    ]
)

# Key prefixes of the older, queue-driven path, the landing root included.
LEGACY_PREFIX_SCHEMA = T.StructType(
    [
        T.StructField("prefix_id", T.LongType()),
        T.StructField("s3_prefix", T.StringType()),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
        T.StructField("deleted_at", TS),
    ]
)

SCHEMAS = {
    "table_registry": REGISTRY_SCHEMA,
    "dataset_columns": LAYOUT_SCHEMA,
    "load_ledger": LEDGER_SCHEMA,
    "arrival_events": EVENTS_SCHEMA,
    "landing_files": LANDING_SCHEMA,
    "ingest_requests": REQUESTS_SCHEMA,
    "legacy_prefixes": LEGACY_PREFIX_SCHEMA,
}


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet below ``source_dir``."""
    return os.path.join(source_dir, f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one of the landing area's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source_dir, name))


class LandingTables:
    """Lazy accessors for the tables of one landing area.

    Nothing is read until a DataFrame is used; each accessor returns a fresh
    scan so Catalyst can prune columns and push filters per query.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def registry(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "table_registry")

    def layouts(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "dataset_columns")

    def ledger(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "load_ledger")

    def events(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "arrival_events")

    def landing(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "landing_files")

    def requests(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "ingest_requests")

    def legacy_prefixes(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, "legacy_prefixes")
