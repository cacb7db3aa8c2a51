"""Reports over the table registry, declared layouts and the load ledger.

Each job takes a session and the directory holding the landing area's tables
and returns a DataFrame; nothing is written. The ``*_SQL`` constants state the
same result in plain SQL over tables named as in that directory; the tests
run them on DuckDB and compare.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.keys import (
    base_name,
    dataset_name,
    is_cdc_key,
    marker_object_key,
    output_root,
    seconds_between,
    snapshot_label,
)
from quayside.functions.sizing import broadcast_if_small
from quayside.operators import ledger as L
from quayside.operators.ordering import ordered_index
from quayside.operators.routing import active_tables as _active
from quayside.operators.snapshots import snapshot_periods
from quayside.operators.statistics import extend_statistics, stored_statistics
from quayside.sinks.stores import new_run_folder
from quayside.plans.run_dates import WINDOW_CLOSE
from quayside.sources.landing import current_objects
from quayside.sources.tables import LandingTables

# Pending loads as the ingest job sees them: ready, settled 30 seconds before the
# window close, of a known table.
PENDING_SQL = """
    SELECT l.*, r.name, r.prefix, r.snapshot AS table_snapshot, r.marker_key
    FROM load_ledger l JOIN table_registry r USING (table_id)
    WHERE l.status = 'ready' AND l.object_modified < TIMESTAMP '2024-03-31 23:59:30'
"""


def active_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry tables that are not soft-deleted, without ``deleted_at``."""
    reg = LandingTables(spark, source_dir).registry()
    return _active(reg).drop("deleted_at")


ACTIVE_TABLES_SQL = """
SELECT table_id, name, prefix, snapshot, marker_key, created_at, updated_at
FROM table_registry WHERE deleted_at IS NULL
"""


def snapshot_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each table's snapshot as its partition label, ``yyyyMMddHHmmss``."""
    reg = LandingTables(spark, source_dir).registry()
    return reg.select("table_id", snapshot_label("snapshot").alias("label"))


SNAPSHOT_LABELS_SQL = """
SELECT table_id, strftime(snapshot, '%Y%m%d%H%M%S') AS label FROM table_registry
"""


def join_ledger_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger loads with their table's name, prefix and snapshot; unknown tables drop out."""
    t = LandingTables(spark, source_dir)
    reg = broadcast_if_small(
        t.registry().select("table_id", "name", "prefix", F.col("snapshot").alias("table_snapshot"))
    )
    return t.ledger().join(reg, "table_id", "inner").select(
        "load_id", "table_id", "name", "prefix", "table_snapshot", "status", "object_key"
    )


JOIN_LEDGER_REGISTRY_SQL = """
SELECT l.load_id, l.table_id, r.name, r.prefix, r.snapshot AS table_snapshot, l.status, l.object_key
FROM load_ledger l JOIN table_registry r USING (table_id)
"""


def orphan_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger loads whose table id is unknown to the registry (deleted tables count as known)."""
    t = LandingTables(spark, source_dir)
    return t.ledger().join(t.registry().select("table_id"), "table_id", "left_anti").select(
        "load_id", "table_id", "status", "object_key", "object_size"
    )


ORPHAN_LOADS_SQL = """
SELECT load_id, table_id, status, object_key, object_size FROM load_ledger
WHERE table_id NOT IN (SELECT table_id FROM table_registry)
"""


def error_loads_by_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads whose ingest failed to start, with their table's name when known."""
    t = LandingTables(spark, source_dir)
    errors = t.ledger().where(F.col("status") == L.INGESTING_ERROR)
    return errors.join(t.registry().select("table_id", "name"), "table_id", "left").select(
        "load_id", "table_id", "name", "object_key", "updated_at"
    )


ERROR_LOADS_BY_TABLE_SQL = """
SELECT l.load_id, l.table_id, r.name, l.object_key, l.updated_at
FROM load_ledger l LEFT JOIN table_registry r USING (table_id)
WHERE l.status = 'ingesting_error'
"""


def ready_settled_loads(spark: SparkSession, source_dir: str, as_of: datetime = WINDOW_CLOSE) -> DataFrame:
    """Ready loads strictly older than ``as_of`` minus the settle delay, as stored."""
    led = LandingTables(spark, source_dir).ledger()
    return L.ready_settled(led, as_of).select(
        "load_id", "table_id", "object_key", "object_modified", "object_size", "is_cdc"
    )


READY_SETTLED_LOADS_SQL = """
SELECT load_id, table_id, object_key, object_modified, object_size, is_cdc FROM load_ledger
WHERE status = 'ready' AND object_modified < TIMESTAMP '2024-03-31 23:59:30'
"""


def classify_cdc_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute each load's change flag from its key and compare it with the stored one."""
    t = LandingTables(spark, source_dir)
    reg = broadcast_if_small(t.registry().select("table_id", "prefix"))
    joined = t.ledger().join(reg, "table_id", "inner")
    key_is_cdc = is_cdc_key("object_key", "prefix")
    return joined.select(
        "load_id", key_is_cdc.alias("key_is_cdc"), (key_is_cdc == F.col("is_cdc")).alias("matches")
    )


CLASSIFY_CDC_KEYS_SQL = """
SELECT l.load_id,
       starts_with(l.object_key, 'incoming/' || r.prefix || '__cdc/') AS key_is_cdc,
       starts_with(l.object_key, 'incoming/' || r.prefix || '__cdc/') = l.is_cdc AS matches
FROM load_ledger l JOIN table_registry r USING (table_id)
"""


def ledger_backlog_by_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads, bytes and oldest and newest file per table and status."""
    led = LandingTables(spark, source_dir).ledger()
    return led.groupBy("table_id", "status").agg(
        F.count(F.lit(1)).alias("loads"),
        F.sum("object_size").alias("bytes"),
        F.min("object_modified").alias("oldest_modified"),
        F.max("object_modified").alias("newest_modified"),
    )


LEDGER_BACKLOG_BY_TABLE_SQL = """
SELECT table_id, status, count(*) AS loads, sum(object_size) AS bytes,
       min(object_modified) AS oldest_modified, max(object_modified) AS newest_modified
FROM load_ledger GROUP BY table_id, status
"""


def ingestion_lag_by_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long dispatched loads waited between landing and dispatch, per table."""
    led = LandingTables(spark, source_dir).ledger().where(F.col("status") == L.INGESTING)
    lag = seconds_between("object_modified", "updated_at")
    return led.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("loads"),
        F.avg(lag).alias("avg_lag_seconds"),
        F.floor(F.max(lag)).cast("bigint").alias("max_lag_seconds"),
    )


INGESTION_LAG_BY_TABLE_SQL = """
SELECT table_id, count(*) AS loads,
       avg(epoch_us(updated_at) - epoch_us(object_modified)) / 1e6 AS avg_lag_seconds,
       floor(max(epoch_us(updated_at) - epoch_us(object_modified)) / 1e6)::BIGINT AS max_lag_seconds
FROM load_ledger WHERE status = 'ingesting' GROUP BY table_id
"""


def loads_per_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full and change loads, bytes and time span recorded under each table snapshot."""
    led = LandingTables(spark, source_dir).ledger()
    return led.groupBy("table_id", "snapshot").agg(
        F.count_if(~F.col("is_cdc")).alias("full_loads"),
        F.count_if(F.col("is_cdc")).alias("cdc_loads"),
        F.sum("object_size").alias("bytes"),
        F.min("object_modified").alias("first_modified"),
        F.max("object_modified").alias("last_modified"),
    )


LOADS_PER_SNAPSHOT_SQL = """
SELECT table_id, snapshot, count(*) FILTER (WHERE NOT is_cdc) AS full_loads,
       count(*) FILTER (WHERE is_cdc) AS cdc_loads, sum(object_size) AS bytes,
       min(object_modified) AS first_modified, max(object_modified) AS last_modified
FROM load_ledger GROUP BY table_id, snapshot
"""


def duplicate_ledger_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """File versions (key and modified time) registered more than once."""
    led = LandingTables(spark, source_dir).ledger()
    return (
        led.groupBy("object_key", "object_modified")
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.sort_array(F.collect_list("load_id")).alias("load_ids"),
            F.sort_array(F.collect_set("status")).alias("statuses"),
        )
        .where(F.col("loads") >= 2)
    )


DUPLICATE_LEDGER_VERSIONS_SQL = """
SELECT object_key, object_modified, count(*) AS loads,
       list_sort(list(load_id)) AS load_ids, list_sort(list(DISTINCT status)) AS statuses
FROM load_ledger GROUP BY object_key, object_modified HAVING count(*) >= 2
"""


def mark_superseded_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ready loads whose key has a later registered version."""
    led = LandingTables(spark, source_dir).ledger()
    ready = led.where(F.col("status") == L.READY).select("load_id", "object_key", "object_modified")
    return L.with_superseded_flag(ready, led).where("superseded").select(
        "load_id", "object_key", "object_modified", "newest_modified"
    )


MARK_SUPERSEDED_LOADS_SQL = """
SELECT l.load_id, l.object_key, l.object_modified, n.newest_modified
FROM load_ledger l JOIN (SELECT object_key, max(object_modified) AS newest_modified
                         FROM load_ledger GROUP BY object_key) n USING (object_key)
WHERE l.status = 'ready' AND l.object_modified < n.newest_modified
"""


def identifier_skew(spark: SparkSession, source_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` base file names shared by the most loads, with their rank.

    Grouping combines map-side; the top rows come from a per-partition
    top-k (no global sort), and the rank is numbered over those rows only.
    """
    led = LandingTables(spark, source_dir).ledger()
    counts = led.groupBy(base_name("object_key").alias("base_name")).agg(
        F.count(F.lit(1)).alias("loads"), F.count_distinct("table_id").alias("tables")
    )
    best = counts.orderBy(F.col("loads").desc(), F.col("base_name").asc()).limit(top)
    w = Window.orderBy(F.col("loads").desc(), F.col("base_name").asc())
    return best.withColumn("rank", F.row_number().over(w).cast("int"))


IDENTIFIER_SKEW_SQL = """
SELECT base_name, loads, tables, CAST(row_number() OVER (ORDER BY loads DESC, base_name) AS INTEGER) AS rank
FROM (SELECT regexp_extract(object_key, '[^/]*$') AS base_name, count(*) AS loads,
             count(DISTINCT table_id) AS tables
      FROM load_ledger GROUP BY 1)
ORDER BY loads DESC, base_name LIMIT 20
"""


def approx_distinct_keys_per_table(
    spark: SparkSession, source_dir: str, rsd: float = 0.01, exact_below: int = 2000
) -> DataFrame:
    """Estimated distinct keys per table: a HyperLogLog++ sketch with relative
    standard deviation ``rsd``; tables whose estimate is under ``exact_below``
    are counted exactly, so small tables are never off.
    """
    led = LandingTables(spark, source_dir).ledger().select("table_id", "object_key")
    est = led.groupBy("table_id").agg(F.approx_count_distinct("object_key", rsd).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select("table_id")
    exact = (
        led.join(broadcast_if_small(small), "table_id", "left_semi")
        .groupBy("table_id")
        .agg(F.count_distinct("object_key").alias("_exact"))
    )
    return est.join(exact, "table_id", "left").select(
        "table_id", F.coalesce("_exact", "_est").cast("double").alias("approx_keys")
    )


def ledger_statistics_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loads and distinct keys of each table up to each day, kept by two updates: half of the days, then the others."""
    led = LandingTables(spark, source_dir).ledger().select("table_id", "created_at", "object_key")
    folder = new_run_folder(spark, "ledger-statistics")
    first, last = led.agg(F.min(F.to_date("created_at")), F.max(F.to_date("created_at"))).first()
    if first is None:
        return stored_statistics(spark, folder)
    extend_statistics(led, folder, first + (last - first) // 2)
    return extend_statistics(led, folder, last)


def file_size_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile file size per table.

    ``percentile_approx`` keeps a bounded summary per group, merged map-side;
    each answer is a stored size within ``1/accuracy`` of the exact rank.
    """
    led = LandingTables(spark, source_dir).ledger()
    q = F.percentile_approx("object_size", [0.5, 0.9, 0.99], accuracy)
    return led.groupBy("table_id").agg(F.count(F.lit(1)).alias("loads"), q.alias("_q")).select(
        "table_id",
        "loads",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def _ledger_markers(t: LandingTables) -> DataFrame:
    """Ledger rows that are their table's marker upload, any status."""
    reg = broadcast_if_small(t.registry().select("table_id", "marker_key"))
    return t.ledger().join(reg, "table_id", "inner").where(
        F.col("object_key") == marker_object_key("marker_key")
    )


def rebuild_registry_from_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each table's snapshot derived from its registered markers, beside the stored one."""
    t = LandingTables(spark, source_dir)
    derived = _ledger_markers(t).groupBy("table_id").agg(
        F.max("object_modified").alias("derived_snapshot")
    )
    reg = t.registry().select("table_id", F.col("snapshot").alias("stored_snapshot"))
    return reg.join(derived, "table_id", "left").select(
        "table_id",
        "derived_snapshot",
        "stored_snapshot",
        (F.col("derived_snapshot").isNull() | (F.col("derived_snapshot") == F.col("stored_snapshot"))).alias(
            "consistent"
        ),
    )


REBUILD_REGISTRY_FROM_LEDGER_SQL = """
SELECT r.table_id, d.derived_snapshot, r.snapshot AS stored_snapshot,
       (d.derived_snapshot IS NULL OR d.derived_snapshot = r.snapshot) AS consistent
FROM table_registry r LEFT JOIN (
    SELECT l.table_id, max(l.object_modified) AS derived_snapshot
    FROM load_ledger l JOIN table_registry r2 USING (table_id)
    WHERE l.object_key = 'incoming/' || r2.marker_key GROUP BY l.table_id) d USING (table_id)
"""


def snapshot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each table's snapshot periods from its registered marker uploads."""
    return snapshot_periods(_ledger_markers(LandingTables(spark, source_dir)))


SNAPSHOT_HISTORY_SQL = """
SELECT table_id, valid_from, lead(valid_from) OVER (PARTITION BY table_id ORDER BY valid_from) AS valid_to,
       CAST(row_number() OVER (PARTITION BY table_id ORDER BY valid_from) AS INTEGER) AS seq
FROM (SELECT DISTINCT l.table_id, l.object_modified AS valid_from
      FROM load_ledger l JOIN table_registry r USING (table_id)
      WHERE l.object_key = 'incoming/' || r.marker_key)
"""


def tables_without_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered tables lacking a declared full or change layout."""
    t = LandingTables(spark, source_dir)
    datasets = broadcast_if_small(t.layouts().select("dataset").distinct())
    reg = t.registry().select(
        "table_id",
        "name",
        dataset_name("name", F.lit(False)).alias("_full"),
        dataset_name("name", F.lit(True)).alias("_cdc"),
    )
    full = datasets.select(F.col("dataset").alias("_full"), F.lit(True).alias("has_full"))
    cdc = datasets.select(F.col("dataset").alias("_cdc"), F.lit(True).alias("has_cdc"))
    out = reg.join(full, "_full", "left").join(cdc, "_cdc", "left").select(
        "table_id",
        "name",
        F.coalesce("has_full", F.lit(False)).alias("has_full"),
        F.coalesce("has_cdc", F.lit(False)).alias("has_cdc"),
    )
    return out.where(~F.col("has_full") | ~F.col("has_cdc"))


TABLES_WITHOUT_SCHEMA_SQL = """
SELECT table_id, name, has_full, has_cdc FROM (
  SELECT table_id, name,
         EXISTS (SELECT 1 FROM dataset_columns d WHERE d.dataset = 'incoming__' || r.name) AS has_full,
         EXISTS (SELECT 1 FROM dataset_columns d WHERE d.dataset = 'incoming__' || r.name || '__cdc') AS has_cdc
  FROM table_registry r)
WHERE NOT has_full OR NOT has_cdc
"""


def registry_prefix_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of registry rows whose prefixes overlap as strings.

    Each prefix is expanded into all its leading substrings and equi-joined
    to the other prefixes, so the cost grows with the registry, not with its
    square.
    """
    reg = LandingTables(spark, source_dir).registry().select("table_id", "prefix")
    other = reg.select(
        F.col("table_id").alias("other_table_id"),
        F.col("prefix").alias("other_prefix"),
        F.explode(
            F.transform(F.sequence(F.lit(1), F.greatest(F.length("prefix"), F.lit(1))), lambda n: F.substring("prefix", 1, n))
        ).alias("prefix"),
    ).distinct()
    pairs = reg.join(other, "prefix", "inner").where(F.col("table_id") != F.col("other_table_id"))
    same = F.col("other_prefix") == F.col("prefix")
    kind = (
        F.when(same, F.lit("same"))
        .when(F.col("other_prefix").startswith(F.concat(F.col("prefix"), F.lit("/"))), F.lit("nested"))
        .otherwise(F.lit("bare_overlap"))
    )
    return pairs.where(~same | (F.col("table_id") < F.col("other_table_id"))).select(
        "table_id", "other_table_id", kind.alias("kind")
    )


REGISTRY_PREFIX_CONFLICTS_SQL = """
SELECT a.table_id, b.table_id AS other_table_id,
       CASE WHEN a.prefix = b.prefix THEN 'same'
            WHEN starts_with(b.prefix, a.prefix || '/') THEN 'nested' ELSE 'bare_overlap' END AS kind
FROM table_registry a JOIN table_registry b
  ON a.table_id <> b.table_id AND starts_with(b.prefix, a.prefix)
WHERE a.prefix <> b.prefix OR a.table_id < b.table_id
"""


def keys_per_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each registered prefix's ready keys in byte order, repeats kept (per-prefix job requests)."""
    t = LandingTables(spark, source_dir)
    reg = broadcast_if_small(t.registry().select("table_id", "prefix"))
    ready = t.ledger().where(F.col("status") == L.READY).join(reg, "table_id", "inner")
    return ready.groupBy("prefix").agg(
        F.sort_array(F.collect_list("object_key")).alias("keys"), F.count(F.lit(1)).alias("n")
    )


KEYS_PER_PREFIX_SQL = """
SELECT r.prefix, list_sort(list(l.object_key)) AS keys, count(*) AS n
FROM load_ledger l JOIN table_registry r USING (table_id)
WHERE l.status = 'ready' GROUP BY r.prefix
"""


def _pending(spark: SparkSession, source_dir: str, as_of: datetime) -> DataFrame:
    t = LandingTables(spark, source_dir)
    return L.pending_loads(t.ledger(), t.registry(), as_of)


def manifest_rows(spark: SparkSession, source_dir: str, as_of: datetime = WINDOW_CLOSE) -> DataFrame:
    """The seven-field manifest entry an ingest run receives for each pending load.

    The snapshot is the table's current one at dispatch, not the load's own.
    """
    p = _pending(spark, source_dir, as_of)
    return p.select(
        "name",
        F.col("prefix").alias("s3_prefix"),
        snapshot_label("table_snapshot").alias("snapshot"),
        "load_id",
        F.col("object_key").alias("load_s3_key"),
        F.col("object_size").alias("load_size"),
        F.col("is_cdc").alias("load_is_cdc"),
    )


MANIFEST_ROWS_SQL = f"""
SELECT name, prefix AS s3_prefix, strftime(table_snapshot, '%Y%m%d%H%M%S') AS snapshot, load_id,
       object_key AS load_s3_key, object_size AS load_size, is_cdc AS load_is_cdc
FROM ({PENDING_SQL})
"""


# Oldest first: modified time, then key by bytes, then load id.
PENDING_ORDER = ("object_modified", "object_key", "load_id")


def order_ready_loads(spark: SparkSession, source_dir: str, as_of: datetime = WINDOW_CLOSE) -> DataFrame:
    """Each pending load's 1-based rank, oldest first."""
    p = _pending(spark, source_dir, as_of).select(*PENDING_ORDER)
    return ordered_index(p, PENDING_ORDER, "rank").select("load_id", F.col("rank").cast("bigint"))


ORDER_READY_LOADS_SQL = f"""
SELECT load_id, row_number() OVER (ORDER BY object_modified, object_key, load_id) AS rank
FROM ({PENDING_SQL})
"""


def resolve_datasets(spark: SparkSession, source_dir: str, as_of: datetime = WINDOW_CLOSE) -> DataFrame:
    """Each pending load's input layout, input key and curated output root."""
    t = LandingTables(spark, source_dir)
    p = L.pending_loads(t.ledger(), t.registry(), as_of)
    datasets = broadcast_if_small(
        t.layouts().select("dataset").distinct().withColumn("has_layout", F.lit(True))
    )
    return (
        p.select(
            "load_id",
            dataset_name("name", "is_cdc").alias("dataset"),
            F.col("object_key").alias("input_key"),
            output_root("prefix", "is_cdc").alias("output_root"),
        )
        .join(datasets, "dataset", "left")
        .select("load_id", "dataset", "input_key", "output_root", F.coalesce("has_layout", F.lit(False)).alias("has_layout"))
    )


RESOLVE_DATASETS_SQL = f"""
SELECT load_id, dataset, input_key, output_root,
       dataset IN (SELECT dataset FROM dataset_columns) AS has_layout
FROM (SELECT load_id, 'incoming__' || name || CASE WHEN is_cdc THEN '__cdc' ELSE '' END AS dataset,
             object_key AS input_key,
             'output/' || prefix || CASE WHEN is_cdc THEN '__cdc' ELSE '' END || '.parquet' AS output_root
      FROM ({PENDING_SQL}))
"""


def partition_collisions(spark: SparkSession, source_dir: str, as_of: datetime = WINDOW_CLOSE) -> DataFrame:
    """Curated partitions that several pending loads would write into."""
    p = _pending(spark, source_dir, as_of)
    placed = p.select(
        output_root("prefix", "is_cdc").alias("output_root"),
        snapshot_label("table_snapshot").alias("snapshot"),
        base_name("object_key").alias("identifier"),
        "object_key",
        "load_id",
    )
    return (
        placed.groupBy("output_root", "snapshot", "identifier")
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.count_distinct("object_key").alias("keys"),
            F.sort_array(F.collect_list("load_id")).alias("load_ids"),
        )
        .where(F.col("loads") >= 2)
    )


PARTITION_COLLISIONS_SQL = f"""
SELECT output_root, snapshot, identifier, count(*) AS loads, count(DISTINCT object_key) AS keys,
       list_sort(list(load_id)) AS load_ids
FROM (SELECT 'output/' || prefix || CASE WHEN is_cdc THEN '__cdc' ELSE '' END || '.parquet' AS output_root,
             strftime(table_snapshot, '%Y%m%d%H%M%S') AS snapshot,
             regexp_extract(object_key, '[^/]*$') AS identifier, object_key, load_id
      FROM ({PENDING_SQL}))
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""


def missing_files_for_ready_loads(
    spark: SparkSession, source_dir: str, as_of: datetime = WINDOW_CLOSE
) -> DataFrame:
    """Pending loads whose file is gone from the landing store, or was replaced."""
    t = LandingTables(spark, source_dir)
    p = L.pending_loads(t.ledger(), t.registry(), as_of).select("load_id", "object_key", "object_modified")
    current = current_objects(t.landing()).select(
        "object_key", F.col("object_modified").alias("_current_modified")
    )
    checked = p.join(current, "object_key", "left")
    problem = (
        F.when(F.col("_current_modified").isNull(), F.lit("missing"))
        .when(F.col("_current_modified") != F.col("object_modified"), F.lit("changed"))
    )
    return checked.select("load_id", "object_key", problem.alias("problem")).where(F.col("problem").isNotNull())


MISSING_FILES_FOR_READY_LOADS_SQL = f"""
SELECT p.load_id, p.object_key,
       CASE WHEN c.m IS NULL THEN 'missing' ELSE 'changed' END AS problem
FROM ({PENDING_SQL}) p
LEFT JOIN (SELECT object_key, max(object_modified) AS m FROM landing_files GROUP BY object_key) c USING (object_key)
WHERE c.m IS NULL OR c.m <> p.object_modified
"""


def backfill_with_load_snapshots(
    spark: SparkSession, source_dir: str, as_of: datetime = WINDOW_CLOSE
) -> DataFrame:
    """Each pending load's own snapshot label beside its table's current one."""
    p = _pending(spark, source_dir, as_of)
    own = snapshot_label("snapshot")
    table = snapshot_label("table_snapshot")
    return p.select(
        "load_id", own.alias("snapshot_label"), table.alias("table_label"), (own != table).alias("moved")
    )


BACKFILL_WITH_LOAD_SNAPSHOTS_SQL = f"""
SELECT load_id, strftime(snapshot, '%Y%m%d%H%M%S') AS snapshot_label,
       strftime(table_snapshot, '%Y%m%d%H%M%S') AS table_label,
       strftime(snapshot, '%Y%m%d%H%M%S') <> strftime(table_snapshot, '%Y%m%d%H%M%S') AS moved
FROM ({PENDING_SQL})
"""



def stuck_ingesting_loads(
    spark: SparkSession, source_dir: str, as_of: datetime = WINDOW_CLOSE, older_than_seconds: int = 3600
) -> DataFrame:
    """Loads dispatched (``ingesting``) more than ``older_than_seconds`` before
    ``as_of`` and never settled: the runs that carried them stopped or failed
    to report, so they need a retry."""
    t = LandingTables(spark, source_dir)
    cutoff = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(secs=F.lit(older_than_seconds))
    stuck = t.ledger().where((F.col("status") == L.INGESTING) & (F.col("updated_at") < cutoff))
    return stuck.join(t.registry().select("table_id", "name"), "table_id", "left").select(
        "load_id",
        "table_id",
        "name",
        "object_key",
        "updated_at",
        F.floor(seconds_between("updated_at", F.lit(as_of).cast("timestamp_ntz"))).cast("bigint").alias("waiting_seconds"),
    )


STUCK_INGESTING_LOADS_SQL = """
SELECT l.load_id, l.table_id, r.name, l.object_key, l.updated_at,
       floor((epoch_us(TIMESTAMP '2024-04-01 00:00:00') - epoch_us(l.updated_at)) / 1e6)::BIGINT AS waiting_seconds
FROM load_ledger l LEFT JOIN table_registry r USING (table_id)
WHERE l.status = 'ingesting' AND l.updated_at < TIMESTAMP '2024-03-31 23:00:00'
"""
