"""Rewrite curated output for readers: few large files for each snapshot.

An ingest writes a partition for each delivered file, which leaves very many small
files. The copy is partitioned by snapshot alone and keeps ``identifier`` as an
ordinary column; the original stays as it is.
"""

from __future__ import annotations

import os
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.sizing import broadcast_if_small
from quayside.operators.typing import curated_schema, layouts_for
from quayside.plans.curated_reports import written_roots
from quayside.plans.ingest import ingest_run
from quayside.plans.run_dates import WINDOW_CLOSE
from quayside.sinks import curated as C

# Size a file should have at least, where its snapshot has more than one, and the size aimed for.
LEAST_FILE_BYTES = 50_000_000
FILE_BYTES = 4 * LEAST_FILE_BYTES


def shared_schema(schemas: list[T.StructType]) -> T.StructType:
    """All columns of several layouts, each name (in any case) once; types must agree."""
    fields: dict[str, T.StructField] = {}
    for field in (f for schema in schemas for f in schema.fields):
        known = fields.setdefault(field.name.lower(), field)
        if known.dataType != field.dataType:
            raise ValueError(f"column {field.name} has types {known.dataType} and {field.dataType} in one curated root")
    return T.StructType(list(fields.values()))


def snapshot_files(rows: DataFrame) -> DataFrame:
    """``snapshot, files, bytes`` of the data files that a scan of a curated folder reads."""
    files = rows.select("snapshot", "_metadata.file_path", "_metadata.file_size").distinct()
    return files.groupBy("snapshot").agg(F.count("*").alias("files"), F.sum("file_size").alias("bytes"))


def compact(rows: DataFrame, path: str) -> DataFrame:
    """Write a scan of a curated folder to ``path`` in files of about ``FILE_BYTES``; returns a scan of the copy.

    Rows are dealt out by their place in the scan, so a file's size doesn't depend on
    their values and a retried task deals them out alike.
    """
    parts = snapshot_files(rows).select("snapshot", F.floor(F.col("bytes") / FILE_BYTES).alias("_more"))
    placed = rows.withColumn("_place", F.monotonically_increasing_id()).join(broadcast_if_small(parts), "snapshot")
    dealt = placed.withColumn("_file", F.pmod("_place", F.col("_more") + 1)).repartition("snapshot", "_file")
    dealt.select(*rows.columns).write.option("compression", C.COMPRESSION).partitionBy("snapshot").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def compact_root(rows: DataFrame, path: str) -> DataFrame:
    """``compact``, and once more where the copy shrank so much that its files came out too small."""
    copy = compact(rows, os.path.join(path, "first"))
    small = F.col("files") > 1 + F.col("bytes") / LEAST_FILE_BYTES
    return copy if snapshot_files(copy).where(small).isEmpty() else compact(copy, os.path.join(path, "second"))


def compact_curated_files(spark: SparkSession, source_dir: str, as_of: datetime = WINDOW_CLOSE) -> DataFrame:
    """Ingest all pending loads and compact every output root; one row per root and snapshot of the copy."""
    results, curated_base, t = ingest_run(spark, source_dir, as_of)
    pairs = written_roots(results)
    layout_of = layouts_for(t.layouts(), {dataset for dataset, _ in pairs})
    schemas: dict[str, list[T.StructType]] = {}
    for dataset, root in pairs:
        schemas.setdefault(root, []).append(curated_schema(layout_of[dataset]))

    def copied(root: str) -> DataFrame:
        original = spark.read.schema(shared_schema(schemas[root])).parquet(C.root_path(curated_base, root))
        copy = compact_root(original, C.root_path(os.path.join(os.path.dirname(curated_base), "compacted"), root))
        counted = copy.groupBy("snapshot").agg(F.count("*").alias("row_count"), F.count_distinct("identifier").alias("identifiers"))
        before = original.groupBy("snapshot").agg(F.count("*").alias("before"))
        if not before.join(counted, "snapshot", "full").where(~F.col("before").eqNullSafe(F.col("row_count"))).isEmpty():
            raise RuntimeError(f"the compacted copy of {root} has other record counts than the original")
        return counted.join(snapshot_files(copy), "snapshot").select(
            F.lit(root).alias("output_root"), "snapshot", "row_count", "identifiers", "files", "bytes"
        )

    reports = C.over_roots(spark, copied, schemas)
    empty = spark.createDataFrame([], "output_root string, snapshot string, row_count bigint, identifiers bigint, files bigint, bytes bigint")
    return reduce(DataFrame.union, reports, empty)
