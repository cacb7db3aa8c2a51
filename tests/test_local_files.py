"""Curated partitions on a local disk, against those of Spark's own writer."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from quayside.sinks import curated as C
from quayside.sinks import local_files


def _partitions(path) -> set[str]:
    return {os.path.relpath(folder, path) for folder, _, files in os.walk(path) if any(f.endswith(".parquet") for f in files)}


def test_partitions_equal_those_of_sparks_writer(spark, tmp_path):
    # Made-up identifiers: every ASCII character, an accent, none at all, and one whose rows fill several batches.
    identifiers = [f"a{chr(code)}b.csv" for code in range(1, 128)] + ["é%41.csv", "", None] + ["hot.csv"] * 25_000
    rows = [(i, None if i % 3 else f"text {i}\n", "20240401000000", name) for i, name in enumerate(identifiers)]
    df = spark.createDataFrame(rows, "`an id` int, note string, snapshot string, identifier string").repartition(3)
    own, sparks = str(tmp_path / "own"), str(tmp_path / "sparks")
    C.append_partitions(df, own, "stock")
    df.write.option("compression", "gzip").partitionBy("snapshot", "identifier").parquet(sparks)
    assert _partitions(own) == _partitions(sparks)
    read, expected = (spark.read.schema(df.schema).parquet(path) for path in (own, sparks))
    assert read.exceptAll(expected).isEmpty() and expected.exceptAll(read).isEmpty()
    assert spark.read.parquet(own).dtypes[:2] == spark.read.parquet(sparks).dtypes[:2]


def test_many_small_partitions_start_no_process_for_each(spark, tmp_path, monkeypatch):
    """Files whose mode Hadoop sets come with a checksum file of their own; these have none."""
    monkeypatch.setattr(local_files, "ROW_GROUP_BYTES", 1)
    df = spark.range(300).selectExpr("id", "'20240401000000' AS snapshot", "concat(id % 100, '.csv') AS identifier").coalesce(1)
    C.append_partitions(df, str(tmp_path / "root"))
    files = [name for _, _, names in os.walk(tmp_path / "root") for name in names]
    assert len(files) == 100 and all(name.endswith(".gz.parquet") for name in files)
    assert spark.read.parquet(str(tmp_path / "root")).count() == 300


def test_columns_must_differ(spark, tmp_path):
    rows = spark.sql("SELECT 1 AS id, 2 AS ID, 'a' AS snapshot, 'b' AS identifier")
    for columns in (rows, rows.select("snapshot", "identifier")):
        with pytest.raises(ValueError, match="different names"):
            C.append_partitions(columns, str(tmp_path / "root"))


def test_only_large_files_have_dictionaries(spark, tmp_path):
    """A dictionary for each column takes longer to write than the few rows of a small file."""
    identifier = "if(id < 5000, 'large.csv', concat(id, '.csv')) AS identifier"
    rows = spark.range(5020).selectExpr("id", "'20240401000000' AS snapshot", identifier)
    C.append_partitions(rows.coalesce(1), str(tmp_path / "root"))
    for folder, _, files in os.walk(tmp_path / "root"):
        for name in files:
            column = pq.ParquetFile(os.path.join(folder, name)).metadata.row_group(0).column(0)
            assert column.has_dictionary_page == folder.endswith("large.csv") and column.compression == "GZIP"
