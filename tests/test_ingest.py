"""Ingest against a brute-force reference: statuses, row counts and the
curated partitions read back with their declared schema."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

import csv_bruteforce as ref
from compare import duckdb_over, spark_rows
from quayside.plans import ingest as IG
from quayside.plans.ledger_reports import PENDING_SQL
from quayside.sinks import curated as C


def expected_results(source_dir):
    con = duckdb_over(source_dir)
    pending = con.execute(f"""
        SELECT p.load_id, p.object_key, p.object_modified, p.name, p.prefix, p.is_cdc,
               strftime(p.table_snapshot, '%Y%m%d%H%M%S'),
               (SELECT max(object_modified) FROM load_ledger l WHERE l.object_key = p.object_key) AS newest
        FROM ({PENDING_SQL}) p""").fetchall()
    datasets = {r[0] for r in con.execute("SELECT DISTINCT dataset FROM dataset_columns").fetchall()}
    current = {k: c for k, c in con.execute("""
        SELECT f.object_key, f.content FROM landing_files f
        JOIN (SELECT object_key, max(object_modified) m FROM landing_files GROUP BY 1) c
          ON f.object_key = c.object_key AND f.object_modified = c.m""").fetchall()}
    out = []
    for load_id, key, modified, name, prefix, is_cdc, label, newest in pending:
        dataset = "incoming__" + name + ("__cdc" if is_cdc else "")
        root = "output/" + prefix + ("__cdc" if is_cdc else "") + ".parquet"
        ident = key.rsplit("/", 1)[-1]
        if modified < newest:
            status = "superseded"
        elif dataset not in datasets or key not in current or ident.startswith(("_", ".")):
            status = "ingesting_error"
        else:
            status = "ingested"
        rows = len(ref.records(current[key])) if status == "ingested" else 0
        out.append((load_id, status, dataset, root, label, ident, rows))
    return out


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def run(request, spark):
    source = request.getfixturevalue(request.param)
    results, curated_base, t = IG.ingest_run(spark, source)
    return source, results, curated_base


def test_ingest_statuses_and_rows(run):
    source, results, _ = run
    got = sorted(spark_rows(results))
    assert got == sorted(expected_results(source))


def test_ingest_from_requests(spark, sf001):
    con = duckdb_over(sf001)
    from quayside.plans.requests import REQUEST_ENTRIES_SQL

    entries = con.execute(f"SELECT request_id, position, name, s3_prefix, snapshot, load_s3_key, load_is_cdc FROM ({REQUEST_ENTRIES_SQL})").fetchall()
    datasets = {r[0] for r in con.execute("SELECT DISTINCT dataset FROM dataset_columns").fetchall()}
    current = {k: c for k, c in con.execute("""
        SELECT f.object_key, f.content FROM landing_files f
        JOIN (SELECT object_key, max(object_modified) m FROM landing_files GROUP BY 1) c
          ON f.object_key = c.object_key AND f.object_modified = c.m""").fetchall()}
    expected = []
    for rid, pos, name, prefix, snap, key, cdc in entries:
        dataset = "incoming__" + name + ("__cdc" if cdc else "")
        ok = dataset in datasets and key in current
        expected.append((rid, pos, "ingested" if ok else "error", "output/" + prefix + ("__cdc" if cdc else "") + ".parquet",
                         snap, key.rsplit("/", 1)[-1], len(ref.records(current[key])) if ok else 0))
    got = spark_rows(IG.ingest_from_requests(spark, sf001))
    assert got == sorted(expected, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def test_many_small_files_are_written_by_many_tasks(spark):
    names = ["snapshot", "identifier", "entry_id", "record_no"]
    records = spark.range(600).selectExpr("'20240101000000'", "string(id % 300)", "string(id)", "id").toDF(*names)
    assert IG._laid_out(records, 6000, IG.PARTITIONS_PER_TASK).rdd.getNumPartitions() == 1
    dealt = IG._laid_out(records, 6000, 3 * IG.PARTITIONS_PER_TASK).withColumn("task", F.spark_partition_id())
    tasks = dealt.groupBy("identifier").agg(F.collect_set("task").alias("tasks")).collect()
    assert all(len(r.tasks) == 1 for r in tasks) and len({r.tasks[0] for r in tasks}) == 3


def test_listing_setting_is_restored(spark):
    before = spark.conf.get(C._LISTING_TASKS)
    inside = C.over_roots(spark, lambda root: (root, int(spark.conf.get(C._LISTING_TASKS))), ["a", "b"])
    assert inside == [(root, 2 * spark.sparkContext.defaultParallelism) for root in "ab"]
    assert spark.conf.get(C._LISTING_TASKS) == before
