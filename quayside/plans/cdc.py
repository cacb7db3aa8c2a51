"""Apply change records to full loads to give each table's current rows.

Every file belongs to the table snapshot in force when it landed. Full-load files
give each entity (the first declared column) a base row, and changes of the same or a
later snapshot replace it. A full load of a later snapshot replaces the whole table: an
entity that it lacks is gone. Within a snapshot the change with the highest ``seq`` (zero-padded, so text
order is numeric order) decides: ``D`` removes the entity, any other code replaces
its row. Among base rows the newest file wins.

Rows from different tables have different layouts, so the result is kept in
one shape: ``table_id, entity_id, source, seq, values`` where ``values`` holds
the declared columns' text in layout order and ``entity_id`` is text as delivered.
A record without an entity id matches no other and stays a row of its own. The
winner per entity is a grouped ``max`` over a struct, combined map-side, so a hot
entity or table is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.sizing import broadcast_if_small
from quayside.operators import typing as TY
from quayside.plans.csv_scans import routed_files
from quayside.plans.routing_reports import assign_load_snapshots
from quayside.sources.csv_records import file_records
from quayside.sources.tables import LandingTables

# Operation code that removes an entity.
DELETE = "D"
# Number of envelope fields ahead of the payload in a change record.
ENVELOPE_FIELDS = 3


def current_rows(files: DataFrame) -> DataFrame:
    """Current rows from routed files with content (``object_key, object_modified,
    table_id, is_cdc, snapshot, content``)."""
    newest = files.groupBy("table_id").agg(F.max(F.when(~F.col("is_cdc"), F.col("snapshot"))).alias("_newest"))
    # One row for each registered table. Without a full load, all of a table's changes count.
    files = files.join(broadcast_if_small(newest, selection_only=False), "table_id").where("_newest is null or snapshot >= _newest")
    records = file_records(files.select("object_key", "object_modified", "table_id", "is_cdc", "snapshot", "content"))
    cdc = F.col("is_cdc")

    def field(i: int):
        return TY.non_empty(F.try_element_at("fields", F.lit(i)))

    entity = F.when(cdc, field(ENVELOPE_FIELDS + 1)).otherwise(field(1))
    events = records.select(
        "table_id",
        entity.alias("entity_id"),
        F.when(entity.isNull(), F.struct("object_key", "record_no")).alias("alone"),
        F.struct(
            F.col("snapshot"),
            F.when(cdc, F.lit(1)).otherwise(F.lit(0)).alias("kind"),
            F.when(cdc, F.coalesce(field(1), F.lit(""))).otherwise(F.lit("")).alias("seq"),
            F.col("object_modified").alias("at"),
            F.col("record_no").alias("no"),
            F.when(cdc, field(2)).alias("oper"),
            F.when(cdc, F.slice("fields", F.lit(ENVELOPE_FIELDS + 1), F.size("fields"))).otherwise(F.col("fields")).alias("values"),
        ).alias("event"),
    )
    latest = events.groupBy("table_id", "entity_id", "alone").agg(F.max("event").alias("e"))
    return latest.where(~F.coalesce(F.col("e.oper") == DELETE, F.lit(False))).select(
        "table_id",
        "entity_id",
        F.when(F.col("e.kind") == 0, F.lit("base")).otherwise(F.lit("change")).alias("source"),
        F.when(F.col("e.kind") == 1, F.col("e.seq")).alias("seq"),
        F.col("e.values").alias("values"),
    )


def apply_cdc_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each table's current rows after applying its change files to its full loads."""
    snapshots = assign_load_snapshots(spark, source_dir).select("object_key", "object_modified", "snapshot")
    files = routed_files(LandingTables(spark, source_dir))
    return current_rows(files.join(snapshots, ["object_key", "object_modified"]))
