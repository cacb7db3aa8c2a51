"""CSV files read in blocks give the records of a whole-file parse, wherever the blocks are cut. All files are made up for the test."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from quayside.functions.keys import base_name
from quayside.plans.ingest import ingest_entries
from quayside.sinks.curated import read_curated
from quayside.sources.csv_blocks import csv_file_records, ends_open
from quayside.sources.csv_records import file_records
from quayside.sources.landing import scan_landing_directory
from quayside.sources.tables import LAYOUT_SCHEMA

PIECES = ['"', '""', ",", "\n", "\r\n", "\r", "a", "b c", "é", '"x\ny"', '"p,""q""\r\n"', "1", "\n\n"]


def test_open_fields_follow_from_both_beginnings():
    assert not ends_open("a,b", False) and ends_open("a,b", True)
    assert ends_open('a,"b', False) and not ends_open('a,"b', True)
    assert ends_open('a","b', False) and ends_open('a","b', True)  # open after this line in any case
    assert not ends_open('a"b', False) and not ends_open('a"b', True)


def test_blocks_give_the_records_of_the_whole_file(spark, tmp_path):
    own = random.Random(7)
    texts = ["", "\n", "h\n", '﻿"id",n\n1,2\n', 'h\n"never closed\n1,2\r\n', 'h\r\n1\r', "h\n\n\r", "h\n" + '"' + "long line\n" * 60 + '",2\n3,4']
    texts += ["h,k\n" + "".join(own.choices(PIECES, k=own.randint(1, 120))) for _ in range(20)]
    for i, text in enumerate(texts):
        (tmp_path / f"{i:03d}.csv").write_bytes(text.encode() + (b"\xff,\xc3\n" if i % 7 == 6 else b""))
    files = spark.read.format("binaryFile").load(str(tmp_path)).select("path", "content")
    expected = sorted((os.path.basename(r.path), r.record_no, r.raw, tuple(r.fields)) for r in file_records(files).collect())
    assert len(expected) > 100
    paths = [str(tmp_path / name) for name in sorted(os.listdir(tmp_path))]
    before = spark.conf.get("spark.sql.files.maxPartitionBytes"), spark.conf.get("spark.sql.files.openCostInBytes")
    try:
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        for size in ("50", "100000"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            got = sorted((os.path.basename(r.path), r.record_no, r.raw, tuple(r.fields)) for r in csv_file_records(spark, paths).collect())
            assert got == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])


def test_ingest_reads_large_files_in_blocks(spark, tmp_path):
    root = tmp_path / "incoming"
    (root / "v" / "T").mkdir(parents=True)
    for i, name in enumerate(["a b.csv", "c+d %é.csv", "small.csv"]):
        (root / "v" / "T" / name).write_text("id,name\n" + "".join(f'{n},"x\n{n}"\n' for n in range(3 if i == 2 else 100 * (i + 1))))
    landing = scan_landing_directory(spark, str(root), with_content=True)
    layouts = spark.createDataFrame([("incoming__v__t", 1, "id", "int"), ("incoming__v__t", 2, "name", "string")], LAYOUT_SCHEMA)
    entries = landing.select(
        base_name("object_key").alias("entry_id"), "object_key", F.lit("incoming__v__t").alias("dataset"), F.lit("output/T").alias("output_root"),
        F.lit("20240101000000").alias("snapshot"), base_name("object_key").alias("identifier"), F.lit(True).alias("eligible"),
    )
    curated = str(tmp_path / "curated")
    results = ingest_entries(entries, landing, layouts, curated, str(tmp_path / "run"), landing_folder=str(root), large_bytes=100)
    assert {(r.entry_id, r.status, r.rows_written) for r in results.collect()} == {
        ("a b.csv", "ingested", 100), ("c+d %é.csv", "ingested", 200), ("small.csv", "ingested", 3)
    }
    back = read_curated(spark, os.path.join(curated, "output/T"), [(1, "id", "int"), (2, "name", "string")]).collect()
    assert len(back) == 303 and all(r.name == f"x\n{r.id}" for r in back)
