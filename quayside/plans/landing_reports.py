"""Reports over the landing store and the upload notices.

Each job takes a session and the directory holding the landing area's tables
and returns a DataFrame; nothing is written. File bytes are never read here:
the ``content`` column is pruned from every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.keys import seconds_between
from quayside.sources import events as E
from quayside.sources import landing as LS
from quayside.sources.tables import LandingTables

# Arrivals in SQL: accepted notices, one per event id at its earliest delivery.
ARRIVALS_SQL = """
    SELECT event_id, min(received_at) AS received_at,
           arg_min(k, (received_at, k)) AS object_key
    FROM (SELECT event_id, received_at,
                 json_extract_string(body, '$.detail.requestParameters.key') AS k,
                 json_extract_string(body, '$.source') AS src,
                 json_extract_string(body, '$.detail.eventName') AS ev
          FROM arrival_events WHERE json_valid(body) AND trim(body) <> '')
    WHERE src = 'aws.s3' AND ev = 'PutObject' AND starts_with(k, 'incoming/')
    GROUP BY event_id
"""

# Current object of each key in SQL: its newest version.
CURRENT_SQL = """
    SELECT object_key, max(object_modified) AS object_modified,
           arg_max(object_size, object_modified) AS object_size
    FROM landing_files GROUP BY object_key
"""


def object_base_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct landed key with its base name (the curated file identifier)."""
    return LS.object_base_names(LandingTables(spark, source_dir).landing())


OBJECT_BASE_NAMES_SQL = """
SELECT DISTINCT object_key, regexp_extract(object_key, '[^/]*$') AS base_name FROM landing_files
"""


def list_object_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each key's current modified time and size, without reading content."""
    return LS.current_objects(LandingTables(spark, source_dir).landing())


LIST_OBJECT_METADATA_SQL = CURRENT_SQL


def unlistable_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current files a directory scan would skip: zero bytes or a hidden name."""
    return LS.unlistable_objects(LandingTables(spark, source_dir).landing())


UNLISTABLE_FILES_SQL = f"""
SELECT object_key, object_size, CASE WHEN object_size = 0 THEN 'zero_bytes' ELSE 'hidden_name' END AS reason
FROM ({CURRENT_SQL})
WHERE object_size = 0 OR regexp_extract(object_key, '[^/]*$') LIKE '\\_%' ESCAPE '\\'
   OR regexp_extract(object_key, '[^/]*$') LIKE '.%'
"""


def key_version_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys uploaded more than once: versions, first and last time, total bytes."""
    landing = LandingTables(spark, source_dir).landing()
    return (
        landing.groupBy("object_key")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("object_modified").alias("first_modified"),
            F.max("object_modified").alias("last_modified"),
            F.sum("object_size").alias("bytes"),
        )
        .where(F.col("versions") >= 2)
    )


KEY_VERSION_COUNTS_SQL = """
SELECT object_key, count(*) AS versions, min(object_modified) AS first_modified,
       max(object_modified) AS last_modified, sum(object_size) AS bytes
FROM landing_files GROUP BY object_key HAVING count(*) >= 2
"""


def dedupe_load_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current objects whose exact version is not yet in the ledger."""
    t = LandingTables(spark, source_dir)
    known = t.ledger().select("object_key", "object_modified")
    return LS.current_objects(t.landing()).join(known, ["object_key", "object_modified"], "left_anti")


DEDUPE_LOAD_VERSIONS_SQL = f"""
SELECT c.* FROM ({CURRENT_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM load_ledger l
                  WHERE l.object_key = c.object_key AND l.object_modified = c.object_modified)
"""


def decode_arrival_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every notice, repeats kept, with its decoded source, event name and key."""
    decoded = E.decode_notices(LandingTables(spark, source_dir).events())
    return decoded.select("event_id", "received_at", "source", "event_name", "object_key")


def filter_arrival_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Notices of plain uploads under the landing root, one per event id."""
    return E.arrivals(LandingTables(spark, source_dir).events())


FILTER_ARRIVAL_EVENTS_SQL = ARRIVALS_SQL


def event_decode_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Notices counted by why they are, or are not, usable arrivals."""
    decoded = E.decode_notices(LandingTables(spark, source_dir).events())
    return decoded.groupBy(E.notice_category().alias("category")).agg(F.count(F.lit(1)).alias("events"))


def event_delivery_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Notices delivered more than once, and whether their bodies differ."""
    events = LandingTables(spark, source_dir).events()
    return (
        events.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            (F.min("body") != F.max("body")).alias("bodies_differ"),
        )
        .where(F.col("deliveries") >= 2)
    )


EVENT_DELIVERY_DUPLICATES_SQL = """
SELECT event_id, count(*) AS deliveries, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, count(DISTINCT body) > 1 AS bodies_differ
FROM arrival_events GROUP BY event_id HAVING count(*) >= 2
"""


def enriched_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals with their key's current modified time and size (null when missing)."""
    t = LandingTables(spark, source_dir)
    wanted = E.arrivals(t.events())
    current = LS.current_objects(t.landing().join(wanted.select("object_key").distinct(), "object_key", "left_semi"))
    return wanted.join(current, "object_key", "left")


def enrich_arrivals_with_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrivals with current object metadata, flagging those whose object is missing."""
    return enriched_arrivals(spark, source_dir).select(
        "event_id", "object_key", "object_modified", "object_size", F.col("object_modified").isNull().alias("missing")
    )


ENRICH_ARRIVALS_WITH_METADATA_SQL = f"""
SELECT a.event_id, a.object_key, c.object_modified, c.object_size, c.object_modified IS NULL AS missing
FROM ({ARRIVALS_SQL}) a LEFT JOIN ({CURRENT_SQL}) c USING (object_key)
"""


def late_arrivals(spark: SparkSession, source_dir: str, max_lag_seconds: int = 3600) -> DataFrame:
    """Arrivals whose notice came more than ``max_lag_seconds`` after their object was written."""
    lag = seconds_between("object_modified", "received_at")
    return (
        enriched_arrivals(spark, source_dir)
        .where(F.col("object_modified").isNotNull() & (lag > max_lag_seconds))
        .select(
            "event_id",
            "object_key",
            "object_modified",
            "received_at",
            F.floor(lag).cast("bigint").alias("lag_seconds"),
        )
    )


LATE_ARRIVALS_SQL = f"""
SELECT a.event_id, a.object_key, c.object_modified, a.received_at,
       floor((epoch_us(a.received_at) - epoch_us(c.object_modified)) / 1e6)::BIGINT AS lag_seconds
FROM ({ARRIVALS_SQL}) a JOIN ({CURRENT_SQL}) c USING (object_key)
WHERE epoch_us(a.received_at) - epoch_us(c.object_modified) > 3600000000
"""


DECODE_ARRIVAL_KEYS_SQL = """
SELECT event_id, received_at,
       CASE WHEN json_valid(body) AND trim(body) <> '' THEN json_extract_string(body, '$.source') END AS source,
       CASE WHEN json_valid(body) AND trim(body) <> '' THEN json_extract_string(body, '$.detail.eventName') END AS event_name,
       CASE WHEN json_valid(body) AND trim(body) <> ''
            THEN json_extract_string(body, '$.detail.requestParameters.key') END AS object_key
FROM arrival_events
"""

EVENT_DECODE_ERRORS_SQL = """
SELECT category, count(*) AS events FROM (
  SELECT CASE WHEN regexp_matches(body, '^\\s*$') THEN 'empty_body'
              WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'malformed_body'
              WHEN json_extract_string(body, '$.detail.requestParameters.key') IS NULL THEN 'no_key'
              WHEN coalesce(json_extract_string(body, '$.source'), '') <> 'aws.s3' THEN 'other_source'
              WHEN coalesce(json_extract_string(body, '$.detail.eventName'), '') <> 'PutObject' THEN 'other_event'
              WHEN NOT starts_with(json_extract_string(body, '$.detail.requestParameters.key'), 'incoming/')
                   THEN 'outside_root'
              ELSE 'accepted' END AS category
  FROM arrival_events)
GROUP BY category
"""
