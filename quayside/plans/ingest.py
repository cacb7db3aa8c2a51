"""The ingest job: read each pending file with its declared layout, stamp its
snapshot label and file name, and append gzip Parquet partitioned by both.

``ingest_entries`` is the engine shared by every entry point. It takes a
manifest (one row per load to ingest, with its dataset, output root, snapshot
label and identifier), parses all files in one pass and stages the records as
Parquet partitioned by dataset, then writes each (dataset, output root) with
its own schema. Writes run concurrently from a small thread pool, and a
failing dataset marks only its own loads as errors. What a run writes counts
from one commit on (``sinks/commits.py``), never in part.

``ingest_pending`` wraps it with the ledger protocol: superseded and
unreadable loads are settled first, every other load is recorded as
``ingesting`` with its output snapshot before anything is written, and final
statuses are appended afterwards. After a stop, ``retry_stopped`` settles the loads whose
rows were committed and writes the others again, so every row is added once.
"""

from __future__ import annotations

import logging
import math
import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.keys import INCOMING_ROOT, base_name, dataset_name, is_hidden_name, output_root, snapshot_label
from quayside.functions.sizing import broadcast_if_small
from quayside.operators import ledger as L
from quayside.operators.typing import layout_summary, layouts_for, record_problem
from quayside.plans.run_dates import WINDOW_CLOSE
from quayside.sinks import curated as C
from quayside.sinks.commits import Attempt, committed_entries, publish
from quayside.sinks.stores import LedgerStore, new_run_folder, write_and_reread
from quayside.sources.csv_blocks import csv_file_records
from quayside.sources.csv_records import file_records
from quayside.sources.landing import content_of, current_objects, landing_key
from quayside.sources.requests import request_entries
from quayside.sources.tables import LandingTables

LOG = logging.getLogger(__name__)

INGESTED = "ingested"
ERROR = "error"
MAX_PARALLEL_WRITES = 16
# Files above this size are read in blocks; a Parquet cell holds 2 GB at most.
LARGE_FILE_BYTES = 256 * 1024 * 1024
# Bytes of CSV text that one task writes to curated files.
TEXT_BYTES_PER_TASK = 256 * 1024 * 1024
# Curated partitions that one task writes. Each is a file of its own and takes about 3 ms; starting a task takes as long as 50 of them.
PARTITIONS_PER_TASK = 500

ENTRY_COLUMNS = ("entry_id", "object_key", "dataset", "output_root", "snapshot", "identifier", "eligible")


def ingest_entries(
    entries: DataFrame,
    landing: DataFrame,
    layouts: DataFrame,
    curated_base: str,
    run_folder: str,
    max_parallel: int = MAX_PARALLEL_WRITES,
    quarantine: str | None = None,
    revision: int = 0,
    landing_folder: str | None = None,
    large_bytes: int = LARGE_FILE_BYTES,
) -> DataFrame:
    """Ingest a manifest and return one row per entry with ``status``
    (``ingested`` or ``error``) and ``rows_written``.

    ``entries`` has ``ENTRY_COLUMNS``; ``eligible`` false marks entries the
    caller has already rejected. An entry also fails when its dataset has no
    layout or its key has no object. ``revision`` is the ledger's newest one, for the commit record.
    Where ``landing_folder`` names the directory that ``landing`` lists, files above
    ``large_bytes`` are read from there in blocks, by many tasks each.
    With ``quarantine``, records that don't fit their layout are written to that
    folder with their raw text instead, and don't count in ``rows_written``.
    """
    spark = entries.sparkSession
    datasets = broadcast_if_small(layouts.select("dataset").distinct().withColumn("_has_layout", F.lit(True)))
    # Entries are a written manifest, so their keys are a selection of small files.
    entry_keys = broadcast_if_small(entries.select("object_key").distinct())
    present = current_objects(landing.select("object_key", "object_modified", "object_size").join(
        entry_keys, "object_key", "left_semi"
    )).select("object_key", F.col("object_modified").alias("_version"), F.col("object_size").alias("_size"), F.lit(True).alias("_exists"))
    checked = (
        entries.join(datasets, "dataset", "left")
        .join(present, "object_key", "left")
        .withColumn(
            "_ok",
            F.col("eligible") & F.coalesce("_has_layout", F.lit(False)) & F.coalesce("_exists", F.lit(False)),
        )
        .drop("_has_layout", "_exists")
    )
    checked = write_and_reread(checked, os.path.join(run_folder, "entries"))
    ok = checked.where("_ok")
    files = ok.select(
        "entry_id", "object_key", F.col("_version").alias("object_modified"), "_size", "dataset", "output_root", "snapshot", "identifier"
    )
    if landing_folder is None:
        records = file_records(content_of(landing, files.drop("_size")).drop("object_modified"))
    else:
        small = landing.where(F.col("object_size") <= large_bytes)
        records = file_records(content_of(small, files.where(F.col("_size") <= large_bytes).drop("_size")).drop("object_modified"))
        large = files.where(F.col("_size") > large_bytes).drop("_size", "object_modified")
        records = records.unionByName(_records_in_blocks(large, landing_folder))
    staged_path = os.path.join(run_folder, "staged_records")
    records = records.withColumn("bytes", F.octet_length("raw"))
    if quarantine is None:
        records = records.drop("raw").withColumn("problem", F.lit(None).cast("string"))
    else:
        summary = F.broadcast(layout_summary(layouts).drop("column_names"))  # one row per declared layout
        records = records.join(summary, "dataset").withColumn("problem", record_problem())
        records = records.withColumn("raw", F.when(F.col("problem").isNotNull(), F.col("raw"))).drop("column_count", "int_ordinals")
    records.write.mode("overwrite").partitionBy("dataset").parquet(staged_path)
    staged_schema = T.StructType([f for f in records.schema.fields if f.name != "dataset"] + [records.schema["dataset"]])
    staged = spark.read.schema(staged_schema).parquet(staged_path)
    if quarantine is not None:
        staged.where(F.col("problem").isNotNull()).select(
            "entry_id", "object_key", "record_no", F.size("fields").alias("fields"), "problem", "raw"
        ).write.mode("overwrite").parquet(quarantine)
    staged = staged.where(F.col("problem").isNull())

    counts = write_and_reread(
        staged.groupBy("dataset", "output_root", "entry_id").agg(F.count("*").alias("_rows"), F.sum("bytes").alias("_bytes")),
        os.path.join(run_folder, "staged_counts"),
    )
    sizes = {
        (r["dataset"], r["output_root"]): (r["bytes"], r["entries"])
        for r in counts.groupBy("dataset", "output_root").agg(F.sum("_bytes").alias("bytes"), F.count("*").alias("entries")).collect()
    }
    targets = sorted(sizes)
    layout_of = layouts_for(layouts, {d for d, _ in targets})
    attempt = Attempt(spark, curated_base)

    def write_target(target: tuple[str, str]) -> bool:
        dataset, root = target
        try:
            own = staged.where((F.col("dataset") == dataset) & (F.col("output_root") == root))
            rows = C.curated_rows(_laid_out(own, *sizes[target]), layout_of[dataset])
            C.append_partitions(rows, attempt.folder(dataset, root), dataset)
            return True
        except Exception as exc:
            # Isolate the failure: this dataset's loads become errors, the others go on.
            LOG.warning("writing %s into %s failed: %s", dataset, root, exc)
            return False

    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        failed = [target for target, written in zip(targets, pool.map(write_target, targets)) if not written]

    out = checked.join(counts.select("entry_id", "_rows"), "entry_id", "left")
    failed_flag = F.lit(False)
    for dataset, root in failed:
        failed_flag = failed_flag | ((F.col("dataset") == dataset) & (F.col("output_root") == root))
    good = F.col("_ok") & ~failed_flag
    results = out.select(
        *[c for c in checked.columns if c not in ("_ok", "_version", "_size")],
        F.when(good, F.lit(INGESTED)).otherwise(F.lit(ERROR)).alias("status"),
        F.when(good, F.coalesce("_rows", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows_written"),
    )
    attempt.commit(results.where(F.col("status") == INGESTED), revision)
    return results


def _records_in_blocks(files: DataFrame, landing_folder: str) -> DataFrame:
    """Records of the files that ``files`` names by ``object_key``, with its other columns. The files are few, as each is large."""
    keys = [r["object_key"] for r in files.select("object_key").distinct().collect()]
    if not keys:
        none = {"record_no": "bigint", "raw": "string", "fields": "array<string>"}
        return files.withColumns({name: F.lit(None).cast(kind) for name, kind in none.items()})
    paths = [os.path.join(landing_folder, key.removeprefix(INCOMING_ROOT)) for key in keys]
    records = csv_file_records(files.sparkSession, paths).withColumn("object_key", landing_key(F.col("path"), landing_folder))
    return records.drop("path").join(F.broadcast(files), "object_key")


def _laid_out(records: DataFrame, text_bytes: int, entries: int) -> DataFrame:
    """Arrange one root's records so that tasks share the work and write as few files as possible.

    A small root is written by one task. One with much text is range-partitioned on
    ``(snapshot, identifier, entry_id, record_no)`` into tasks of about
    ``TEXT_BYTES_PER_TASK``: a curated partition's rows stay together, and a
    partition holding a third of all rows is still split over many tasks. One with
    little text from many entries is dealt out by whole partitions.
    """
    large, many = math.ceil(text_bytes / TEXT_BYTES_PER_TASK), math.ceil(entries / PARTITIONS_PER_TASK)
    if large > 1:
        return records.repartitionByRange(max(large, many), "snapshot", "identifier", "entry_id", "record_no")
    return records.repartition(many, "snapshot", "identifier") if many > 1 else records.coalesce(1)


def manifest_for(pending: DataFrame, ledger: DataFrame, snapshot_col: str = "table_snapshot") -> DataFrame:
    """Manifest entries of pending loads: dataset, output root, snapshot label,
    identifier, and the checks that settle a load before it is read.

    Only the pending keys' history is aggregated: the ledger is filtered
    map-side by those keys (broadcast after a size check)."""
    pending_keys = broadcast_if_small(pending.select("object_key").distinct(), selection_only=False)
    newest = L.newest_version_per_key(ledger.join(pending_keys, "object_key", "left_semi"))
    return (
        pending.join(newest, "object_key", "left")
        .select(
            "load_id",
            "table_id",
            "object_key",
            "object_modified",
            "object_size",
            F.col("load_id").cast("string").alias("entry_id"),
            dataset_name("name", "is_cdc").alias("dataset"),
            output_root("prefix", "is_cdc").alias("output_root"),
            snapshot_label(snapshot_col).alias("snapshot"),
            base_name("object_key").alias("identifier"),
            F.coalesce(F.col("object_modified") < F.col("newest_modified"), F.lit(False)).alias("superseded"),
            is_hidden_name("object_key").alias("hidden"),
        )
        .withColumn("eligible", ~F.col("superseded") & ~F.col("hidden"))
    )


def _ledger_update(loads: DataFrame, ledger_now: DataFrame, status, as_of: datetime) -> DataFrame:
    stored = [c for c in ledger_now.columns if c not in ("status", "updated_at", "output_snapshot", "revision")]
    return ledger_now.select(*stored).join(loads, "load_id", "inner").select(
        *stored,
        status.alias("status"),
        F.lit(as_of).cast("timestamp_ntz").alias("updated_at"),
        F.col("output_snapshot"),
    )


def dispatch_pending(
    t: LandingTables, ledger: LedgerStore, run_folder: str, as_of: datetime, registry: DataFrame | None = None
) -> DataFrame:
    """Select ready, settled loads of known tables, write their manifest, and
    record every readable one as ``ingesting`` with its output snapshot."""
    registry = registry if registry is not None else t.registry()
    led = ledger.current()
    manifest = manifest_for(L.pending_loads(led, registry, as_of), led)
    manifest = write_and_reread(manifest, os.path.join(run_folder, "manifest"))
    dispatched = manifest.where("eligible").select("load_id", F.col("snapshot").alias("output_snapshot"))
    ledger.append(_ledger_update(dispatched, led, F.lit(L.INGESTING), as_of))
    return manifest


def complete(
    t: LandingTables,
    ledger: LedgerStore,
    manifest: DataFrame,
    curated_base: str,
    run_folder: str,
    as_of: datetime,
    quarantine: str | None = None,
) -> DataFrame:
    """Ingest a dispatched manifest and append each load's final status.

    Returns ``load_id, status, dataset, output_root, snapshot, identifier,
    rows_written`` with status ``ingested``, ``superseded`` or ``ingesting_error``.
    """
    results = ingest_entries(
        manifest.select(*ENTRY_COLUMNS), t.landing(), t.layouts(), curated_base, os.path.join(run_folder, "ingest"),
        quarantine=quarantine, revision=ledger.newest_revision(),
    )
    final = manifest.select("load_id", "entry_id", "superseded").join(
        results.select("entry_id", "status", "rows_written", "dataset", "output_root", "snapshot", "identifier"),
        "entry_id",
        "inner",
    )
    final_status = (
        F.when(F.col("superseded"), F.lit(L.SUPERSEDED))
        .when(F.col("status") == INGESTED, F.lit(L.INGESTED))
        .otherwise(F.lit(L.INGESTING_ERROR))
    )
    final = write_and_reread(
        final.select(
            "load_id",
            final_status.alias("status"),
            "dataset",
            "output_root",
            "snapshot",
            "identifier",
            F.when(final_status == L.INGESTED, F.col("rows_written")).otherwise(F.lit(0)).cast("bigint").alias(
                "rows_written"
            ),
        ),
        os.path.join(run_folder, "results"),
    )
    settled = final.select("load_id", F.col("status").alias("_s"), F.col("snapshot").alias("output_snapshot"))
    ledger.append(_ledger_update(settled, ledger.current(settled), F.col("_s"), as_of))
    return final


def retry_stopped(
    t: LandingTables,
    ledger: LedgerStore,
    curated_base: str,
    run_folder: str,
    as_of: datetime,
    registry: DataFrame | None = None,
) -> DataFrame | None:
    """Settle every load a stopped run left ``ingesting``: those whose rows were committed as
    ``ingested``, the others by ingesting them into the snapshot recorded for them.

    Returns the settled loads' results, or None when nothing was left behind."""
    publish(t.spark, curated_base)
    registry = registry if registry is not None else t.registry()
    led = ledger.current()
    stuck = led.where((F.col("status") == L.INGESTING) & F.col("output_snapshot").isNotNull())
    if stuck.limit(1).count() == 0:
        return None
    tables = registry.select("table_id", "name", "prefix", F.col("snapshot").alias("table_snapshot"), "marker_key")
    manifest = manifest_for(
        stuck.withColumn("table_snapshot", F.to_timestamp("output_snapshot", "yyyyMMddHHmmss")).drop(
            "name", "prefix", "marker_key"
        ).join(tables.drop("table_snapshot"), "table_id", "inner"),
        led,
    ).withColumn("superseded", F.lit(False)).withColumn("eligible", ~F.col("hidden"))
    manifest = write_and_reread(manifest, os.path.join(run_folder, "retry_manifest"))
    # A commit of an earlier run of the same load is older than its last 'ingesting' record.
    commits = committed_entries(t.spark, curated_base).withColumnRenamed("revision", "_committed")
    since = manifest.join(stuck.select("load_id", "revision"), "load_id").select("load_id", "entry_id", "revision")
    done = since.join(commits, "entry_id").where(F.col("_committed") >= F.col("revision")).select(
        "load_id", F.lit(L.INGESTED).alias("status"), "dataset", "output_root", "snapshot", "identifier", "rows_written"
    )
    done = write_and_reread(done, os.path.join(run_folder, "retry_committed"))
    settled = done.select("load_id", "status", F.col("snapshot").alias("output_snapshot"))
    ledger.append(_ledger_update(settled.withColumnRenamed("status", "_s"), led, F.col("_s"), as_of))
    left = manifest.join(done.select("load_id"), "load_id", "left_anti")
    return done.unionByName(complete(t, ledger, left, curated_base, os.path.join(run_folder, "retry"), as_of))


def ingest_pending(
    t: LandingTables,
    ledger: LedgerStore,
    curated_base: str,
    run_folder: str,
    as_of: datetime,
    registry: DataFrame | None = None,
) -> DataFrame:
    """Retry loads a stopped run left behind, then ingest every ready, settled
    load of a known table and record its status; returns this pass's results."""
    retried = retry_stopped(t, ledger, curated_base, os.path.join(run_folder, "stopped"), as_of, registry)
    manifest = dispatch_pending(t, ledger, run_folder, as_of, registry)
    final = complete(t, ledger, manifest, curated_base, run_folder, as_of)
    return final if retried is None else retried.unionByName(final)


def ingest_run(spark: SparkSession, source_dir: str, as_of: datetime = WINDOW_CLOSE) -> tuple[DataFrame, str, LandingTables]:
    """Ingest all pending loads into a fresh run folder; returns results, the
    curated base folder and the tables."""
    t = LandingTables(spark, source_dir)
    run = new_run_folder(spark, "ingest")
    curated_base = os.path.join(run, "curated")
    results = ingest_pending(t, LedgerStore(spark, t.ledger(), run), curated_base, run, as_of)
    return results, curated_base, t


def ingest_manifest(spark: SparkSession, source_dir: str, as_of: datetime = WINDOW_CLOSE) -> DataFrame:
    """Ingest every pending load; one row per load with its status and rows written."""
    results, _, _ = ingest_run(spark, source_dir, as_of)
    return results


def ingest_with_quarantine(spark: SparkSession, source_dir: str, as_of: datetime = WINDOW_CLOSE) -> DataFrame:
    """Ingest every pending load's well-formed records and quarantine the others with
    their raw text; one row per ingested load with the number of each."""
    t, run = LandingTables(spark, source_dir), new_run_folder(spark, "ingest")
    ledger, quarantine = LedgerStore(spark, t.ledger(), run), os.path.join(run, "quarantine")
    manifest = dispatch_pending(t, ledger, run, as_of)
    results = complete(t, ledger, manifest, os.path.join(run, "curated"), run, as_of, quarantine=quarantine)
    bad = spark.read.parquet(quarantine).groupBy(F.col("entry_id").cast("bigint").alias("load_id")).agg(F.count("*").alias("bad_rows"))
    return results.where(F.col("status") == L.INGESTED).join(bad, "load_id", "left").select(
        "load_id", "output_root", "snapshot", "identifier", F.col("rows_written").alias("good_rows"),
        F.coalesce("bad_rows", F.lit(0)).alias("bad_rows"),
    )


def requested_manifest(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Manifest entries of the loads that job requests name, with their ``request_id``.

    A load that the ledger knows a newer version of is superseded, whoever requested that."""
    entries = request_entries(requests).withColumn("load_id", F.col("load_id").try_cast("bigint"))
    entries = entries.join(ledger.select("load_id", "object_modified"), "load_id")
    keys = broadcast_if_small(entries.select(F.col("load_s3_key").alias("object_key")).distinct(), selection_only=False)
    newest = L.newest_version_per_key(ledger.join(keys, "object_key", "left_semi"))
    named = entries.withColumnRenamed("load_s3_key", "object_key").join(newest, "object_key", "left")
    return named.select(
        "request_id",
        "load_id",
        "object_key",
        F.col("load_id").cast("string").alias("entry_id"),
        dataset_name("name", "load_is_cdc").alias("dataset"),
        output_root("s3_prefix", "load_is_cdc").alias("output_root"),
        "snapshot",
        base_name("object_key").alias("identifier"),
        F.coalesce(F.col("object_modified") < F.col("newest_modified"), F.lit(False)).alias("superseded"),
    ).withColumn("eligible", ~F.col("superseded") & ~is_hidden_name("object_key"))


def ingest_requested(
    requests: DataFrame, t: LandingTables, ledger: LedgerStore, curated_base: str, run_folder: str, as_of: datetime
) -> DataFrame:
    """Run job requests (``request_id, submitted_at, env, input``) and store each load's
    final status; returns the results with their ``request_id``. If the run can't start
    or breaks off, its loads are stored as ``ingesting_error``."""
    manifest = write_and_reread(requested_manifest(requests, ledger.current()), os.path.join(run_folder, "manifest"))
    try:
        results = complete(t, ledger, manifest, curated_base, run_folder, as_of)
    except Exception:
        failed = manifest.select("load_id", F.col("snapshot").alias("output_snapshot"))
        ledger.append(_ledger_update(failed, ledger.current(), F.lit(L.INGESTING_ERROR), as_of))
        raise
    return results.join(manifest.select("load_id", "request_id"), "load_id")


def ingest_requests(requests: DataFrame, t: LandingTables, curated_base: str, run_folder: str) -> DataFrame:
    """Run the ingest entry point on job requests as delivered (JSON arguments).

    One row per requested entry: ``request_id, position, status, output_root,
    snapshot, identifier, rows``; an entry whose layout or file is missing is
    an ``error`` and does not stop the rest of its request.
    """
    entries = request_entries(requests).select(
        "request_id",
        "position",
        F.concat_ws(":", F.col("request_id").cast("string"), F.col("position").cast("string")).alias("entry_id"),
        F.col("load_s3_key").alias("object_key"),
        dataset_name("name", "load_is_cdc").alias("dataset"),
        output_root("s3_prefix", "load_is_cdc").alias("output_root"),
        F.col("snapshot"),
        base_name("load_s3_key").alias("identifier"),
        F.lit(True).alias("eligible"),
    )
    entries = write_and_reread(entries, os.path.join(run_folder, "request_entries"))
    results = ingest_entries(entries.select(*ENTRY_COLUMNS), t.landing(), t.layouts(), curated_base, run_folder)
    return entries.select("entry_id", "request_id", "position").join(results, "entry_id", "inner").select(
        "request_id", "position", "status", "output_root", "snapshot", "identifier", F.col("rows_written").alias("rows")
    )


def ingest_from_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest every submitted job request into a fresh curated folder."""
    t = LandingTables(spark, source_dir)
    run = new_run_folder(spark, "requests")
    return ingest_requests(t.requests(), t, os.path.join(run, "curated"), run)
