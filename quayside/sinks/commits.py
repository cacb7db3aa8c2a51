"""Appends to curated folders that count exactly once, however often a run stops.

A run writes all its files into an attempt folder of its own, which readers of the
curated folders don't see. One commit record, written after the last of them, names the
loads and folders that count. Only then are the files moved to the partitions they belong
to, each under a name that no other attempt uses. Folders that are new to a curated folder
move as a whole, with all their files. A run that stops before its record is complete has
added nothing; one that stops later is finished by the next, which moves what is left.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sinks.stores import is_written, path_exists

COMMIT_SCHEMA = (
    "entry_id string, revision bigint, dataset string, output_root string, snapshot string, identifier string, rows_written bigint"
)
MOVES_AT_ONCE = 16


class Attempt:
    """One run's files for the curated folders below ``curated_base``."""

    def __init__(self, spark: SparkSession, curated_base: str):
        self.spark, self.base, self.name = spark, curated_base, uuid.uuid4().hex

    def folder(self, dataset: str, output_root: str) -> str:
        """Where to write the rows of one dataset for one curated folder."""
        return os.path.join(self.base, "_attempts", self.name, dataset, output_root)

    def commit(self, entries: DataFrame, revision: int = 0) -> None:
        """Make the written folders of ``entries`` count, and move their files into place.

        ``revision`` is the newest one of the ledger that the run works from, so that a
        later run of the same load can be told from this one.
        """
        record = entries.withColumn("revision", F.lit(revision).cast("bigint"))
        columns = [field.split()[0] for field in COMMIT_SCHEMA.split(", ")]
        record.select(*columns).coalesce(1).write.parquet(os.path.join(self.base, "_commits", self.name))
        publish(self.spark, self.base)


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path, jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _complete_commits(spark: SparkSession, curated_base: str) -> list[str]:
    folder = os.path.join(curated_base, "_commits")
    if not path_exists(spark, folder):
        return []
    path, files = _file_system(spark, folder)
    names = [status.getPath().getName() for status in files.listStatus(path(folder))]
    return sorted(name for name in names if is_written(spark, os.path.join(folder, name)))


def committed_entries(spark: SparkSession, curated_base: str) -> DataFrame:
    """Every load that a complete commit record names (``COMMIT_SCHEMA``)."""
    paths = [os.path.join(curated_base, "_commits", name) for name in _complete_commits(spark, curated_base)]
    return spark.read.schema(COMMIT_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], COMMIT_SCHEMA)


def publish(spark: SparkSession, curated_base: str) -> None:
    """Move the files of committed attempts into place, also those that a stopped run left behind.

    A snapshot's or identifier's folder takes one rename if the curated folder has none of
    that name, and otherwise one for each thing in it that is missing there. What is in place
    already is left alone, so this can be stopped and repeated.
    """
    for attempt in _complete_commits(spark, curated_base):
        done = os.path.join(curated_base, "_published", attempt)
        if path_exists(spark, done):
            continue
        record = spark.read.schema(COMMIT_SCHEMA).parquet(os.path.join(curated_base, "_commits", attempt))
        written = record.where("rows_written > 0").select("dataset", "output_root").distinct().collect()  # one row for each folder
        turns: list[dict[str, str]] = []  # datasets that share a curated folder take turns, as both may bring the same snapshot
        for dataset, root in written:
            source, target = os.path.join(curated_base, "_attempts", attempt, dataset, root), os.path.join(curated_base, root)
            turn = next((t for t in turns if target not in t), None)
            if turn is None:
                turns.append(turn := {})
            turn[target] = source
        with ThreadPoolExecutor(MOVES_AT_ONCE) as pool:
            for turn in turns:
                for moves in list(pool.map(lambda target, source: _moves(spark, source, target), turn, turn.values())):
                    list(pool.map(lambda move: _move(spark, *move), moves))
        path, files = _file_system(spark, done)
        files.create(path(done)).close()


def _moves(spark: SparkSession, source: str, target: str) -> list[tuple[str, str]]:
    """The folders and files below ``source`` that ``target`` lacks, each with its place there. Makes ``target`` if there is none."""
    path, files = _file_system(spark, source)
    if not files.exists(path(source)):
        return []
    files.mkdirs(path(target))
    found = []
    for status in files.listStatus(path(source)):
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        move = f"{source}/{name}", f"{target}/{name}"
        if not files.exists(path(move[1])):
            found.append(move)
        elif status.isDirectory():
            found += _moves(spark, *move)
    return found


def _move(spark: SparkSession, source: str, target: str) -> None:
    path, files = _file_system(spark, target)
    if not files.rename(path(source), path(target)):
        raise OSError(f"could not move {source} to {target}")
