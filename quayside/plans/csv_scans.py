"""Typed reads of the current landed CSV files, without writing curated output.

Every job here starts from the current object of each key, routes it to an
active table, keeps files whose table declares a layout for their kind (full
or change), and parses the bytes with the JVM-side record parser.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.keys import base_name, dataset_name, output_root, snapshot_label
from quayside.functions.sizing import broadcast_if_small
from quayside.operators import typing as TY
from quayside.operators.routing import route_keys
from quayside.plans.ingest import ingest_entries
from quayside.sinks.stores import new_run_folder, write_and_reread
from quayside.sources.csv_records import file_headers, file_records
from quayside.sources.landing import content_of, current_objects
from quayside.sources.tables import LandingTables

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def routed_files(t: LandingTables, with_content: bool = True) -> DataFrame:
    """Current objects routed to an active table that declares a layout for
    their kind: ``object_key, object_modified, object_size, table_id, is_cdc,
    name, dataset`` and, with ``with_content``, ``content``."""
    current = current_objects(t.landing())
    routed = route_keys(current.select("object_key"), t.registry()).where(F.col("table_id").isNotNull())
    names = broadcast_if_small(t.registry().select("table_id", "name"))
    datasets = broadcast_if_small(t.layouts().select("dataset").distinct())
    files = (
        current.join(routed, "object_key", "inner")
        .join(names, "table_id", "inner")
        .withColumn("dataset", dataset_name("name", "is_cdc"))
        .join(datasets, "dataset", "left_semi")
    )
    if not with_content:
        return files
    return content_of(t.landing(), files)


def typed_csv_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every record of every current full-load file, one row per declared column,
    with the typed value in ``int_value`` or ``string_value``."""
    t = LandingTables(spark, source_dir)
    files = routed_files(t).where(~F.col("is_cdc")).select("object_key", "dataset", "content")
    records = file_records(files)
    layout = broadcast_if_small(t.layouts().select("dataset", "ordinal", "column_name", "column_type").distinct())
    cells = records.join(layout, "dataset", "inner")
    value = F.try_element_at(F.col("fields"), F.col("ordinal"))
    return cells.select(
        "object_key",
        "record_no",
        "ordinal",
        "column_name",
        F.when(F.col("column_type") == "int", TY.as_int(value)).alias("int_value"),
        F.when(F.col("column_type") != "int", TY.non_empty(value)).alias("string_value"),
    )


def change_records(t: LandingTables) -> DataFrame:
    """Every record of every current change file with its envelope and entity id."""
    files = routed_files(t).where(F.col("is_cdc")).select("object_key", "table_id", "content")
    records = file_records(files)

    def field(i: int):
        return F.try_element_at(F.col("fields"), F.lit(i))

    return records.select(
        "object_key",
        "table_id",
        "record_no",
        TY.non_empty(field(1)).alias("seq"),
        TY.non_empty(field(2)).alias("oper"),
        TY.non_empty(field(3)).alias("change_ts"),
        TY.as_int(field(4)).alias("entity_id"),
        "fields",
    )


def cdc_csv_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every change record of every current change file, none merged or dropped."""
    recs = change_records(LandingTables(spark, source_dir))
    return recs.select("object_key", "record_no", "seq", "oper", "change_ts", "entity_id")


def cdc_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change records and contributing files per table and operation code."""
    recs = change_records(LandingTables(spark, source_dir))
    return recs.groupBy("table_id", "oper").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("object_key").alias("files")
    )


def _ascii_lower(arr):
    return F.transform(arr, lambda x: F.translate(x, _ASCII_UPPER, _ASCII_LOWER))


def validate_file_headers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each current file's header compared with its declared layout."""
    t = LandingTables(spark, source_dir)
    files = routed_files(t).select("object_key", "object_size", "dataset", "content")
    headers = file_headers(files)
    summary = broadcast_if_small(TY.layout_summary(t.layouts()))
    checked = headers.join(summary, "dataset", "inner")
    status = (
        F.when(F.col("object_size") == 0, F.lit("empty"))
        .when(F.col("header") == F.col("column_names"), F.lit("ok"))
        .when(_ascii_lower(F.col("header")) == _ascii_lower(F.col("column_names")), F.lit("case_differs"))
        .otherwise(F.lit("mismatch"))
    )
    return checked.select(
        "object_key",
        F.col("column_count").alias("declared_count"),
        F.size("header").cast("int").alias("header_count"),
        status.alias("status"),
    )


def quarantine_bad_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the well-formed records of all current files into the run's curated folder,
    write the others with their raw text to its quarantine, and return the latter."""
    t, folder = LandingTables(spark, source_dir), new_run_folder(spark, "quarantine")
    tables = broadcast_if_small(t.registry().select("table_id", "prefix", snapshot_label("snapshot").alias("snapshot")))
    entries = routed_files(t, with_content=False).join(tables, "table_id").select(
        F.col("object_key").alias("entry_id"), "object_key", "dataset", output_root("prefix", "is_cdc").alias("output_root"),
        "snapshot", base_name("object_key").alias("identifier"), F.lit(True).alias("eligible"),
    )
    entries = write_and_reread(entries, os.path.join(folder, "current_files"))
    bad = os.path.join(folder, "quarantined_records")
    ingest_entries(entries, t.landing(), t.layouts(), os.path.join(folder, "curated"), folder, quarantine=bad)
    return spark.read.parquet(bad).select("object_key", "record_no", "fields", "problem")
