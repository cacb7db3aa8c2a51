"""Compacted copies hold what the ingest wrote."""

from __future__ import annotations

from pyspark.sql import functions as F

from quayside.plans import compaction as CO


def test_equal_rows_stay_apart_over_several_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(CO, "FILE_BYTES", 2_000)
    rows = spark.range(9_000).select((F.col("id") % 3).alias("v"), F.xxhash64("id").alias("w"), F.lit("20240301000000").alias("snapshot"), F.lit("a.csv").alias("identifier"))
    original = str(tmp_path / "original")
    rows.union(rows).write.partitionBy("snapshot", "identifier").parquet(original)
    scan = spark.read.schema("v bigint, w bigint, snapshot string, identifier string").parquet(original)
    # Spark would otherwise join such small parts again
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        copy = CO.compact(scan, str(tmp_path / "copy"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert CO.snapshot_files(copy).first().files > 1
    copied = copy.select(*scan.columns)
    assert copied.exceptAll(scan).isEmpty() and scan.exceptAll(copied).isEmpty()
