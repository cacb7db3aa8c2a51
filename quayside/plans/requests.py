"""Jobs over submitted ingest requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.ledger import INGESTING
from quayside.sinks.stores import LedgerStore, new_run_folder
from quayside.sources.requests import request_entries
from quayside.sources.tables import LandingTables

# Manifest entries of every request in SQL, one row per element of input.tables.
REQUEST_ENTRIES_SQL = """
    SELECT r.request_id, r.submitted_at, CAST(t.i + 1 AS INTEGER) AS position,
           json_extract_string(r.input, '$.tables[' || t.i || '].name') AS name,
           json_extract_string(r.input, '$.tables[' || t.i || '].s3_prefix') AS s3_prefix,
           json_extract_string(r.input, '$.tables[' || t.i || '].snapshot') AS snapshot,
           json_extract_string(r.input, '$.tables[' || t.i || '].load_id') AS load_id,
           json_extract_string(r.input, '$.tables[' || t.i || '].load_s3_key') AS load_s3_key,
           CAST(json_extract(r.input, '$.tables[' || t.i || '].load_size') AS BIGINT) AS load_size,
           coalesce(CAST(json_extract(r.input, '$.tables[' || t.i || '].load_is_cdc') AS BOOLEAN), false) AS load_is_cdc
    FROM ingest_requests r, LATERAL range(CAST(coalesce(json_array_length(r.input, '$.tables'), 0) AS BIGINT)) AS t(i)
"""


def decode_job_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """One manifest entry per requested load, in request and array order."""
    entries = request_entries(LandingTables(spark, source_dir).requests())
    return entries.drop("submitted_at")


DECODE_JOB_REQUESTS_SQL = f"""
SELECT request_id, position, name, s3_prefix, snapshot, load_id, load_s3_key, load_size, load_is_cdc
FROM ({REQUEST_ENTRIES_SQL})
"""


def requested_loads(requests: DataFrame) -> DataFrame:
    """``load_id, requested_at``: each requested load and the latest submission naming it."""
    return (
        request_entries(requests)
        .select(F.col("load_id").try_cast("bigint").alias("load_id"), "submitted_at")
        .groupBy("load_id")
        .agg(F.max("submitted_at").alias("requested_at"))
    )


def transition(ledger: DataFrame, requested: DataFrame, status: str) -> DataFrame:
    """Rows of ``ledger`` named in ``requested`` with their new ``status`` and
    ``updated_at = requested_at``; only changed rows are returned."""
    return (
        ledger.join(requested, "load_id", "inner")
        .withColumn("status", F.lit(status))
        .withColumn("updated_at", F.col("requested_at"))
        .drop("requested_at")
    )


def transition_load_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mark every load named in a submitted request ``ingesting``, persist the
    change in the ledger store, and return each load's status afterwards."""
    t = LandingTables(spark, source_dir)
    store = LedgerStore(spark, t.ledger(), new_run_folder(spark, "transition"))
    changed = transition(store.current(), requested_loads(t.requests()), INGESTING)
    store.append(changed)
    return store.current().select("load_id", "status", "updated_at")


TRANSITION_LOAD_STATUS_SQL = f"""
SELECT l.load_id, CASE WHEN q.load_id IS NULL THEN l.status ELSE 'ingesting' END AS status,
       CASE WHEN q.load_id IS NULL THEN l.updated_at ELSE q.requested_at END AS updated_at
FROM load_ledger l LEFT JOIN (SELECT CAST(load_id AS BIGINT) AS load_id, max(submitted_at) AS requested_at
                              FROM ({REQUEST_ENTRIES_SQL}) GROUP BY 1) q USING (load_id)
"""


def request_ledger_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each requested load: how many requests name it, its ledger status, and
    whether every entry's key matches the ledger's."""
    t = LandingTables(spark, source_dir)
    entries = request_entries(t.requests()).select(
        F.col("load_id").try_cast("bigint").alias("load_id"), "request_id", "load_s3_key"
    )
    ledger = t.ledger().select("load_id", F.col("status").alias("ledger_status"), "object_key")
    joined = entries.join(ledger, "load_id", "left")
    return joined.groupBy("load_id").agg(
        F.count_distinct("request_id").alias("requests"),
        F.first("ledger_status", ignorenulls=True).alias("ledger_status"),
        F.when(
            F.count("object_key") > 0, F.bool_and(F.col("load_s3_key").eqNullSafe(F.col("object_key")))
        ).alias("key_matches"),
    )


REQUEST_LEDGER_RECONCILIATION_SQL = f"""
SELECT e.load_id, count(DISTINCT e.request_id) AS requests, any_value(l.status) AS ledger_status,
       CASE WHEN count(l.object_key) > 0 THEN bool_and(e.load_s3_key IS NOT DISTINCT FROM l.object_key) END AS key_matches
FROM (SELECT CAST(load_id AS BIGINT) AS load_id, request_id, load_s3_key FROM ({REQUEST_ENTRIES_SQL})) e
LEFT JOIN load_ledger l USING (load_id)
GROUP BY e.load_id
"""


def resubmitted_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Job requests submitted more than once under different ids: requests whose
    entries name the same loads in the same order form one group."""
    entries = request_entries(LandingTables(spark, source_dir).requests())
    per_request = entries.groupBy("request_id", "submitted_at").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("position", "load_id"))), lambda e: e["load_id"]), ","
        ).alias("_loads"),
        F.count(F.lit(1)).alias("loads"),
    )
    return (
        per_request.groupBy("_loads", "loads")
        .agg(
            F.min("request_id").alias("first_request_id"),
            F.sort_array(F.collect_list("request_id")).alias("request_ids"),
            F.count(F.lit(1)).alias("submissions"),
            F.min("submitted_at").alias("first_submitted_at"),
            F.max("submitted_at").alias("last_submitted_at"),
        )
        .where(F.col("submissions") >= 2)
        .select("first_request_id", "request_ids", "submissions", "loads", "first_submitted_at", "last_submitted_at")
    )


RESUBMITTED_REQUESTS_SQL = f"""
SELECT min(request_id) AS first_request_id, list_sort(list(request_id)) AS request_ids, count(*) AS submissions,
       loads, min(submitted_at) AS first_submitted_at, max(submitted_at) AS last_submitted_at
FROM (SELECT request_id, submitted_at, string_agg(load_id, ',' ORDER BY position) AS load_list, count(*) AS loads
      FROM ({REQUEST_ENTRIES_SQL}) GROUP BY request_id, submitted_at)
GROUP BY load_list, loads HAVING count(*) >= 2
"""
