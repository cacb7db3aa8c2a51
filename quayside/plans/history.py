"""What changed and when: histories from change records, differences between snapshots.

Both jobs keep every field as text, with empty and missing fields null, and work on
the current version of each routed file.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.sizing import broadcast_if_small
from quayside.operators import typing as TY
from quayside.operators.ordering import with_next
from quayside.plans.cdc import DELETE, ENVELOPE_FIELDS
from quayside.plans.csv_scans import routed_files
from quayside.plans.routing_reports import assign_load_snapshots
from quayside.sinks.stores import new_run_folder, write_and_reread
from quayside.sources.csv_records import file_records
from quayside.sources.landing import content_of
from quayside.sources.tables import LandingTables

# Operation codes after which a row has values: inserted and updated.
WRITES = ("I", "U")


def declared_values() -> Column:
    """A record's ``fields`` as its layout's ``column_count`` values, in order."""
    return F.transform(F.sequence(F.lit(1), "column_count"), lambda i: TY.non_empty(F.try_element_at("fields", i)))


def _text_records(t: LandingTables, files: DataFrame) -> DataFrame:
    """Records of ``files`` (with ``dataset`` and ``content``) with their ``row_values``."""
    summary = broadcast_if_small(TY.layout_summary(t.layouts()).select("dataset", "column_count"))
    return file_records(files).join(summary, "dataset").withColumn("row_values", declared_values()).drop("raw", "fields", "column_count")


def change_history(records: DataFrame) -> DataFrame:
    """Versions of rows with the period in which each was valid.

    ``records``: change records ``table_id, object_key, object_modified, record_no,
    row_values``, the envelope (sequence, operation, time) first. A version ends when
    the next record of its id begins or deletes the row. Records are ordered over the
    whole input, so an id with very many changes is spread over several tasks.
    """
    seq, oper, at = (F.col("row_values")[i] for i in range(ENVELOPE_FIELDS))
    changes = records.select(
        "table_id", F.get("row_values", F.lit(ENVELOPE_FIELDS)).alias("id"), at.alias("valid_from"), seq.alias("seq"),
        "object_modified", "object_key", "record_no", oper.alias("oper"),
        F.slice("row_values", F.lit(ENVELOPE_FIELDS + 1), F.size("row_values")).alias("row_values"),
    ).where(F.col("oper").isin(*WRITES, DELETE))
    order = ["table_id", "id", "valid_from", "seq", "object_modified", "object_key", "record_no"]
    followed = with_next(changes, order, ["table_id", "id", "valid_from"], "later")
    same_row = (F.col("later.table_id") == F.col("table_id")) & (F.col("later.id") == F.col("id"))
    return followed.where(F.col("oper") != DELETE).select(
        "table_id", "object_key", "record_no", "id", "valid_from",
        F.when(same_row, F.col("later.valid_from")).alias("valid_to"), "row_values",
    )


def build_change_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version that the current change files give a row, with its period of validity."""
    t = LandingTables(spark, source_dir)
    files = content_of(t.landing(), routed_files(t, with_content=False).where("is_cdc"))
    return change_history(_text_records(t, files.select("table_id", "object_key", "object_modified", "dataset", "content")))


def snapshot_changes(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Ids whose records differ between a snapshot and the one before it.

    ``records``: ``table_id, snapshot, row_values``, the id first; ``snapshots``:
    ``table_id, snapshot`` of all snapshots, those without records too. Equal records
    are counted before anything else, and the counts of both snapshots meet in one
    aggregate, so an id with many records never comes together in one task.
    """
    in_time = Window.partitionBy("table_id").orderBy("snapshot")
    steps = snapshots.select("table_id", "snapshot").distinct().select(
        "table_id", "snapshot", F.lag("snapshot").over(in_time).alias("before"), F.lead("snapshot").over(in_time).alias("after")
    )
    counted = records.groupBy("table_id", "snapshot", "row_values").agg(F.count("*").alias("n"))
    nothing = F.lit(0).cast("bigint")
    as_new = F.struct(F.col("snapshot"), F.col("before").alias("previous_snapshot"), F.col("n").alias("records"), nothing.alias("previous_records"))
    as_old = F.struct(F.col("after").alias("snapshot"), F.col("snapshot").alias("previous_snapshot"), nothing.alias("records"), F.col("n").alias("previous_records"))
    sides = counted.join(broadcast_if_small(steps), ["table_id", "snapshot"]).select("table_id", "row_values", F.explode(F.array(as_new, as_old)).alias("side"))
    sides = sides.select("table_id", "row_values", "side.*").where("snapshot is not null and previous_snapshot is not null")
    sums = [F.sum(c).alias(c) for c in ("records", "previous_records")]
    step = ["table_id", "snapshot", "previous_snapshot"]
    by_record = sides.groupBy(*step, "row_values").agg(*sums)
    by_id = by_record.groupBy(*step, F.get("row_values", F.lit(0)).alias("id")).agg(
        *sums, F.bool_or(F.col("records") != F.col("previous_records")).alias("differs")
    )
    change = F.when(F.col("previous_records") == 0, "added").when(F.col("records") == 0, "removed").otherwise("changed")
    return by_id.where("differs").select(*step, "id", change.alias("change"), "records", "previous_records")


def compare_table_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that each snapshot of a table added, removed or changed, by its full-load files."""
    t = LandingTables(spark, source_dir)
    landed = assign_load_snapshots(spark, source_dir).select("object_key", "object_modified", "snapshot")
    files = routed_files(t, with_content=False).where(~F.col("is_cdc")).join(landed, ["object_key", "object_modified"])
    files = write_and_reread(
        files.select("object_key", "object_modified", "table_id", "dataset", "snapshot"),
        os.path.join(new_run_folder(spark, "snapshots"), "files"),
    )
    records = _text_records(t, content_of(t.landing(), files).select("table_id", "snapshot", "dataset", "content"))
    return snapshot_changes(records, files)
