"""Routing and snapshot jobs over landed keys.

Safe routing gives each key at most one active table: the longest registered
prefix followed by ``/`` or ``__cdc/``, then the lowest id. Raw routing is the
original bare-prefix rule, kept to find keys the two disagree on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.sizing import broadcast_if_small
from quayside.operators.routing import route_keys, route_keys_raw as _route_raw
from quayside.operators.snapshots import assign_snapshots, marker_flag
from quayside.plans.landing_reports import ARRIVALS_SQL
from quayside.sources import events as E
from quayside.sources.tables import LandingTables

# Safe routing in SQL over a relation ``k(object_key)``: candidates, then the
# longest prefix and lowest id.
SAFE_ROUTE_SQL = """
    SELECT object_key, table_id, is_cdc FROM (
      SELECT k.object_key, r.table_id,
             starts_with(k.object_key, 'incoming/' || r.prefix || '__cdc/') AS is_cdc,
             row_number() OVER (PARTITION BY k.object_key ORDER BY length(r.prefix) DESC, r.table_id) AS rn
      FROM k JOIN table_registry r
        ON r.deleted_at IS NULL
       AND (starts_with(k.object_key, 'incoming/' || r.prefix || '/')
            OR starts_with(k.object_key, 'incoming/' || r.prefix || '__cdc/')))
    WHERE rn = 1
"""

RAW_ROUTE_SQL = """
    SELECT object_key, table_id, starts_with(object_key, 'incoming/' || prefix || '__cdc/') AS is_cdc FROM (
      SELECT k.object_key, r.table_id, r.prefix,
             row_number() OVER (PARTITION BY k.object_key ORDER BY r.table_id) AS rn
      FROM k JOIN table_registry r ON starts_with(k.object_key, 'incoming/' || r.prefix))
    WHERE rn = 1
"""


def route_keys_to_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct landed key with its owning table and change flag (null when unrouted)."""
    t = LandingTables(spark, source_dir)
    return route_keys(t.landing().select("object_key"), t.registry())


ROUTE_KEYS_TO_TABLES_SQL = f"""
WITH k AS (SELECT DISTINCT object_key FROM landing_files)
SELECT k.object_key, s.table_id, s.is_cdc FROM k LEFT JOIN ({SAFE_ROUTE_SQL}) s USING (object_key)
"""


def route_keys_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct landed key routed by the original bare-prefix rule."""
    t = LandingTables(spark, source_dir)
    return _route_raw(t.landing().select("object_key"), t.registry())


ROUTE_KEYS_RAW_SQL = f"""
WITH k AS (SELECT DISTINCT object_key FROM landing_files)
SELECT k.object_key, s.table_id, s.is_cdc FROM k LEFT JOIN ({RAW_ROUTE_SQL}) s USING (object_key)
"""


def unrouted_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed keys no active table owns, with their number of versions."""
    t = LandingTables(spark, source_dir)
    landing = t.landing().select("object_key")
    versions = landing.groupBy("object_key").agg(F.count(F.lit(1)).alias("versions"))
    routed = route_keys(versions.select("object_key"), t.registry())
    return versions.join(routed.where(F.col("table_id").isNull()).select("object_key"), "object_key", "inner")


UNROUTED_KEYS_SQL = f"""
WITH k AS (SELECT DISTINCT object_key FROM landing_files)
SELECT object_key, count(*) AS versions FROM landing_files
WHERE object_key NOT IN (SELECT object_key FROM ({SAFE_ROUTE_SQL}))
GROUP BY object_key
"""


def _both_routings(keys: DataFrame, registry: DataFrame) -> DataFrame:
    safe = route_keys(keys, registry)
    raw = _route_raw(keys, registry).select(
        "object_key", F.col("table_id").alias("raw_table_id"), F.col("is_cdc").alias("raw_is_cdc")
    )
    return safe.join(raw, "object_key", "inner")


def routing_mode_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed keys that safe and raw routing send to different places."""
    t = LandingTables(spark, source_dir)
    both = _both_routings(t.landing().select("object_key"), t.registry())
    same = F.col("table_id").eqNullSafe(F.col("raw_table_id")) & F.col("is_cdc").eqNullSafe(F.col("raw_is_cdc"))
    return both.where(~same).select("object_key", "table_id", "is_cdc", "raw_table_id", "raw_is_cdc")


ROUTING_MODE_DIFFERENCES_SQL = f"""
WITH k AS (SELECT DISTINCT object_key FROM landing_files)
SELECT k.object_key, s.table_id, s.is_cdc, w.table_id AS raw_table_id, w.is_cdc AS raw_is_cdc
FROM k LEFT JOIN ({SAFE_ROUTE_SQL}) s USING (object_key) LEFT JOIN ({RAW_ROUTE_SQL}) w USING (object_key)
WHERE s.table_id IS DISTINCT FROM w.table_id OR s.is_cdc IS DISTINCT FROM w.is_cdc
"""


def deleted_table_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals that safe routing rejects but the original rule would give to a deleted table."""
    t = LandingTables(spark, source_dir)
    arr = E.arrivals(t.events())
    both = _both_routings(arr.select("object_key"), t.registry())
    deleted = broadcast_if_small(
        t.registry().where(F.col("deleted_at").isNotNull()).select(F.col("table_id").alias("raw_table_id"))
    )
    hits = both.where(F.col("table_id").isNull()).join(deleted, "raw_table_id", "left_semi")
    return arr.join(hits, "object_key", "inner").select(
        "event_id", "object_key", F.col("raw_table_id").alias("deleted_table_id")
    )


def routed_landing_versions(t: LandingTables) -> DataFrame:
    """Every landed version whose key routes to an active table, with the
    table's marker and registry snapshot, and ``is_marker``."""
    landing = t.landing().select("object_key", "object_modified")
    routed = route_keys(landing.select("object_key"), t.registry()).where(F.col("table_id").isNotNull())
    reg = broadcast_if_small(t.registry().select("table_id", "marker_key", F.col("snapshot").alias("table_snapshot")))
    return (
        landing.join(routed, "object_key", "inner")
        .join(reg, "table_id", "inner")
        .withColumn("is_marker", marker_flag())
    )


def assign_load_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every routed landed version with the table snapshot in force when it landed."""
    t = LandingTables(spark, source_dir)
    # markers and loads both come from the routed versions: route once
    versions = routed_landing_versions(t).checkpoint(eager=True)
    markers = versions.where("is_marker").select("table_id", "object_modified")
    seeds = t.registry().select("table_id", "snapshot")
    out = assign_snapshots(versions, markers, seeds)
    return out.select("object_key", "object_modified", "table_id", "is_cdc", "is_marker", "snapshot")


ASSIGN_LOAD_SNAPSHOTS_SQL = f"""
WITH k AS (SELECT DISTINCT object_key FROM landing_files),
v AS (SELECT f.object_key, f.object_modified, s.table_id, s.is_cdc,
             f.object_key = 'incoming/' || r.marker_key AS is_marker, r.snapshot AS seed
      FROM landing_files f JOIN ({SAFE_ROUTE_SQL}) s USING (object_key) JOIN table_registry r USING (table_id))
SELECT v.object_key, v.object_modified, v.table_id, v.is_cdc, v.is_marker,
       coalesce((SELECT max(m.object_modified) FROM v m
                 WHERE m.table_id = v.table_id AND m.is_marker AND m.object_modified <= v.object_modified),
                v.seed) AS snapshot
FROM v
"""


def advance_table_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each table's snapshot once every landed marker upload is registered."""
    t = LandingTables(spark, source_dir)
    reg = t.registry()
    markers_wanted = reg.where(F.col("deleted_at").isNull()).select(
        "table_id", F.concat(F.lit("incoming/"), F.col("marker_key")).alias("object_key")
    )
    latest = (
        t.landing()
        .select("object_key", "object_modified")
        .join(broadcast_if_small(markers_wanted), "object_key", "inner")
        .groupBy("table_id")
        .agg(F.max("object_modified").alias("_latest"))
    )
    out = reg.join(latest, "table_id", "left").select(
        "table_id", F.coalesce("_latest", "snapshot").alias("new_snapshot"), "snapshot"
    )
    return out.select(
        "table_id",
        F.col("new_snapshot").alias("snapshot"),
        (F.col("new_snapshot") != F.col("snapshot")).alias("advanced"),
    )


ADVANCE_TABLE_SNAPSHOTS_SQL = """
SELECT r.table_id, coalesce(m.latest, r.snapshot) AS snapshot, coalesce(m.latest, r.snapshot) <> r.snapshot AS advanced
FROM table_registry r LEFT JOIN (
  SELECT r2.table_id, max(f.object_modified) AS latest
  FROM table_registry r2 JOIN landing_files f ON f.object_key = 'incoming/' || r2.marker_key
  WHERE r2.deleted_at IS NULL GROUP BY r2.table_id) m USING (table_id)
"""


DELETED_TABLE_ARRIVALS_SQL = f"""
WITH a AS ({ARRIVALS_SQL}),
k AS (SELECT DISTINCT object_key FROM a),
s AS ({SAFE_ROUTE_SQL}),
w AS ({RAW_ROUTE_SQL})
SELECT a.event_id, a.object_key, w.table_id AS deleted_table_id
FROM a LEFT JOIN s USING (object_key) JOIN w USING (object_key)
JOIN table_registry r ON r.table_id = w.table_id
WHERE s.table_id IS NULL AND r.deleted_at IS NOT NULL
"""
