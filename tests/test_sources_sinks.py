"""Directory listing of a landing folder, and curated writes read back by partition."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from quayside.sinks import curated as C
from quayside.sources.landing import scan_landing_directory


def test_directory_listing_keeps_names_and_skips_what_spark_hides(spark, tmp_path):
    root = tmp_path / "incoming"
    d = root / "vendor" / "T"
    d.mkdir(parents=True)
    files = {"a.csv": b"x\n1\n", "a b.csv": b"x\n2\n", "g[1].csv": b"x\n3\n", "100%.csv": b"x\n", "z.csv": b"", "_h.csv": b"x\n", ".d.csv": b"x\n"}
    for name, data in files.items():
        (d / name).write_bytes(data)
    listed = {r.object_key: r.object_size for r in scan_landing_directory(spark, str(root)).collect()}
    # names are kept exactly; zero-byte and hidden names are absent from a directory scan
    assert listed == {
        "incoming/vendor/T/a.csv": 4,
        "incoming/vendor/T/a b.csv": 4,
        "incoming/vendor/T/g[1].csv": 4,
        "incoming/vendor/T/100%.csv": 2,
    }
    with_bytes = scan_landing_directory(spark, str(root), with_content=True)
    assert with_bytes.where(F.col("object_key").endswith("a.csv")).first().content == b"x\n1\n"


def test_curated_partitions_round_trip(spark, tmp_path):
    layout = [(1, "id", "int"), (2, "name", "string"), (3, "snapshot", "string")]
    rows = spark.createDataFrame(
        [(["1", "a", "s"], "20240101000000", "001"), (["2", "", "s"], "20240101000000", "a b.csv"),
         (["x", "c"], "20240102000000", "g[1].csv"), (["4", "d"], "20240102000000", "_u.csv")],
        "fields array<string>, snapshot string, identifier string",
    )
    path = str(tmp_path / "output" / "vendor" / "T.parquet")
    C.append_partitions(C.curated_rows(rows, layout), path)
    back = C.read_curated(spark, path, layout)
    # the payload column named like a partition column is replaced by the lineage value
    assert back.columns == ["id", "name", "snapshot", "identifier"]
    def key(r):
        return tuple(str(x) for x in r)

    got = sorted((tuple(r) for r in back.collect()), key=key)
    assert got == sorted([(1, "a", "20240101000000", "001"), (2, None, "20240101000000", "a b.csv"),
                          (None, "c", "20240102000000", "g[1].csv"), (4, "d", "20240102000000", "_u.csv")], key=key)
    one = C.read_curated_partition(spark, path, layout, snapshot="20240102000000", identifier="g[1].csv")
    assert [tuple(r) for r in one.collect()] == [(None, "c", "20240102000000", "g[1].csv")]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partitionFilters" in plan.lower()
    files = [f for _, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")]
    assert files and all(".gz." in f for f in files)


def test_a_failing_dataset_does_not_stop_the_others(spark, tmp_path):
    from datetime import datetime

    from quayside.plans.ingest import ingest_entries
    from quayside.sources.tables import LANDING_SCHEMA, LAYOUT_SCHEMA

    # made-up layouts: "bad" declares one column twice (any case), which no Parquet writer accepts
    layouts = spark.createDataFrame(
        [("good", 1, "id", "int"), ("good", 2, "name", "string"), ("bad", 1, "id", "int"), ("bad", 2, "ID", "string")],
        LAYOUT_SCHEMA,
    )
    when = datetime(2024, 1, 1)
    landing = spark.createDataFrame(
        [("incoming/g/a.csv", when, 10, bytearray(b"id,name\n1,x\n2,y\n")), ("incoming/b/b.csv", when, 10, bytearray(b"id,ID\n1,x\n"))],
        LANDING_SCHEMA,
    )
    entries = spark.createDataFrame(
        [("1", "incoming/g/a.csv", "good", "output/g.parquet", "20240101000000", "a.csv", True),
         ("2", "incoming/b/b.csv", "bad", "output/b.parquet", "20240101000000", "b.csv", True)],
        "entry_id string, object_key string, dataset string, output_root string, snapshot string, identifier string, eligible boolean",
    )
    out = {r.entry_id: (r.status, r.rows_written) for r in ingest_entries(entries, landing, layouts, str(tmp_path / "curated"), str(tmp_path / "run")).collect()}
    assert out == {"1": ("ingested", 2), "2": ("error", 0)}
    back = C.read_curated(spark, str(tmp_path / "curated" / "output" / "g.parquet"), [(1, "id", "int"), (2, "name", "string")])
    assert back.count() == 2


def test_ingest_from_a_landing_folder(spark, tmp_path):
    from quayside.plans.ingest import ingest_entries
    from quayside.sources.tables import LAYOUT_SCHEMA

    root = tmp_path / "incoming"
    (root / "v" / "T").mkdir(parents=True)
    # made-up delivery: one file with a quoted comma and a quoted line break
    (root / "v" / "T" / "a b.csv").write_bytes(b'id,name\r\n1,"x, y"\r\n2,"two\nlines"\r\n')
    landing = scan_landing_directory(spark, str(root), with_content=True)
    layouts = spark.createDataFrame([("incoming__v__t", 1, "id", "int"), ("incoming__v__t", 2, "name", "string")], LAYOUT_SCHEMA)
    entries = landing.select(
        F.lit("1").alias("entry_id"), "object_key", F.lit("incoming__v__t").alias("dataset"),
        F.lit("output/v/T.parquet").alias("output_root"), F.lit("20240101000000").alias("snapshot"),
        F.lit("a b.csv").alias("identifier"), F.lit(True).alias("eligible"),
    )
    out = ingest_entries(entries, landing, layouts, str(tmp_path / "curated"), str(tmp_path / "run")).collect()
    assert [(r.status, r.rows_written) for r in out] == [("ingested", 2)]
    back = C.read_curated(spark, str(tmp_path / "curated" / "output" / "v" / "T.parquet"), [(1, "id", "int"), (2, "name", "string")])
    assert sorted((r.id, r.name, r.identifier) for r in back.collect()) == [(1, "x, y", "a b.csv"), (2, "two\nlines", "a b.csv")]


def test_declaring_never_drops_a_managed_table(spark, tmp_path):
    import pytest

    name = "springboard__made_up_managed"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} (id int) USING parquet")
    try:
        with pytest.raises(ValueError):
            C.declare_table(spark, name, str(tmp_path / "root"), [(1, "id", "int")])
        assert spark.catalog.tableExists(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
