"""Ingest runs that stop at any point and are retried add every row once. All data are made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quayside.plans import ingest as IG
from quayside.sinks import commits
from quayside.sinks import curated as C


class Stopped(BaseException):
    """Ends a run as the loss of its process would."""


def stop_after(calls: int, function):
    """``function``, which works so many times and then stops the run."""
    made = []

    def call(*args, **kwargs):
        made.append(args)
        if len(made) > calls:
            raise Stopped
        return function(*args, **kwargs)

    return call


STOPS = {
    "second write": (C, "append_partitions", 1),
    "commit record": (commits.Attempt, "commit", 0),
    "second move": (commits, "_move", 1),
    "final statuses": (IG, "_ledger_update", 1),
}


def test_new_folders_move_as_a_whole(spark, tmp_path, monkeypatch):
    moved, move = [], commits._move
    monkeypatch.setattr(commits, "_move", lambda *args: (moved.append(args), move(*args)))
    base, root = str(tmp_path / "curated"), "output/vendor/SAMPLE.parquet"
    rows = spark.range(20).select(
        F.col("id").cast("int").alias("sample_id"), F.lit("20220109120000").alias("snapshot"), F.col("id").cast("string").alias("identifier")
    )
    entries = [(str(i), dataset, root, None, None, 20) for i, dataset in enumerate(("first", "second"))]
    entries = spark.createDataFrame(entries, "entry_id string, dataset string, output_root string, snapshot string, identifier string, rows_written bigint")
    for run, moves in enumerate((1 + 20, 20 + 20)):  # the second dataset shares the first one's folders
        attempt = commits.Attempt(spark, base)
        for dataset in ("first", "second"):
            C.append_partitions(rows.coalesce(1), attempt.folder(dataset, root), dataset)
        moved.clear()
        attempt.commit(entries)
        assert len(moved) == moves
        read = C.read_curated(spark, os.path.join(base, root), [(1, "sample_id", "int")])
        assert read.groupBy("identifier").count().where(F.col("count") == 2 * (run + 1)).count() == 20


def curated_rows(spark, curated) -> dict:
    """Rows of each partition as any reader of the folders sees them."""
    found = {}
    for root in ("SAMPLE.parquet", "SAMPLE__cdc.parquet", "SAMPLE_EXT.parquet"):
        rows = C.read_curated(spark, os.path.join(curated, "output/vendor", root), [(1, "sample_id", "int")])
        for r in rows.groupBy("snapshot", "identifier").agg(F.count("*").alias("n")).collect():
            found[f"output/vendor/{root}", r.snapshot, r.identifier] = r.n
    return found
