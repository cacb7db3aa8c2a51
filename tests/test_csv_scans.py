"""CSV scans against a brute-force parse with Python's csv module."""

from __future__ import annotations

import collections

import pytest

import csv_bruteforce as ref
from compare import spark_rows
from quayside.plans import csv_scans as CS


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def source(request):
    return request.getfixturevalue(request.param)


def test_typed_csv_scan(spark, source):
    lay = ref.layouts(source)
    expected = []
    for key, _, _, is_cdc, dataset, content in ref.routed_files(source):
        if is_cdc:
            continue
        for no, rec in enumerate(ref.records(content), start=1):
            for ordinal, name, ctype in lay[dataset]:
                v = rec[ordinal - 1] if ordinal <= len(rec) else None
                v = v if v != "" else None
                expected.append((key, no, ordinal, name, ref.as_int(v) if ctype == "int" else None,
                                 v if ctype != "int" else None))
    got = spark_rows(CS.typed_csv_scan(spark, source))
    assert len(got) == len(expected)
    assert _sorted(got) == _sorted(expected)


def test_cdc_csv_scan(spark, source):
    expected = []
    for key, _, _, is_cdc, _, content in ref.routed_files(source):
        if not is_cdc:
            continue
        for no, rec in enumerate(ref.records(content), start=1):
            f = [x if x != "" else None for x in rec] + [None] * 4
            expected.append((key, no, f[0], f[1], f[2], ref.as_int(f[3])))
    assert _sorted(spark_rows(CS.cdc_csv_scan(spark, source))) == _sorted(expected)


def test_cdc_change_counts(spark, source):
    counts = collections.defaultdict(lambda: [0, set()])
    for key, _, table_id, is_cdc, _, content in ref.routed_files(source):
        if not is_cdc:
            continue
        for rec in ref.records(content):
            oper = rec[1] if len(rec) > 1 and rec[1] != "" else None
            counts[(table_id, oper)][0] += 1
            counts[(table_id, oper)][1].add(key)
    expected = [(t, o, n, len(keys)) for (t, o), (n, keys) in counts.items()]
    assert _sorted(spark_rows(CS.cdc_change_counts(spark, source))) == _sorted(expected)


def test_validate_file_headers(spark, source):
    lay = ref.layouts(source)
    expected = []
    for key, size, _, _, dataset, content in ref.routed_files(source):
        names = [n for _, n, _ in lay[dataset]]
        head = ref.header(content)
        if size == 0:
            status = "empty"
        elif head == names:
            status = "ok"
        elif [h.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for h in head] == [
            n.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for n in names
        ]:
            status = "case_differs"
        else:
            status = "mismatch"
        expected.append((key, len(names), len(head), status))
    assert _sorted(spark_rows(CS.validate_file_headers(spark, source))) == _sorted(expected)


def test_quarantine_bad_rows(spark, source):
    lay = ref.layouts(source)
    expected = []
    for key, _, _, _, dataset, content in ref.routed_files(source):
        cols = lay[dataset]
        for no, rec in enumerate(ref.records(content), start=1):
            if len(rec) != len(cols):
                expected.append((key, no, len(rec), "field_count"))
            elif any(t == "int" and rec[o - 1] != "" and ref.as_int(rec[o - 1]) is None for o, _, t in cols):
                expected.append((key, no, len(rec), "bad_int"))
    assert _sorted(spark_rows(CS.quarantine_bad_rows(spark, source))) == _sorted(expected)


def test_quarantine_keeps_raw_text_and_good_records_are_ingested(spark, sf0001):
    from quayside.plans import ingest as IG

    split = {r.load_id: r for r in IG.ingest_with_quarantine(spark, sf0001).collect()}
    whole = {r.load_id: r for r in IG.ingest_manifest(spark, sf0001).collect() if r.status == "ingested"}
    assert {k: r.good_rows + r.bad_rows for k, r in split.items()} == {k: r.rows_written for k, r in whole.items()}
    assert sum(r.bad_rows for r in split.values()) > 0


def test_quarantined_records_and_curated_rows_make_up_a_file(spark, tmp_path):
    import os

    from quayside.plans.ingest import ENTRY_COLUMNS, ingest_entries

    # a small delivery made up for the test
    content = b'id,name\n1,ann\nx,"bob, jr"\n2,cid,extra\n3,dee\n'
    landing = spark.createDataFrame(
        [("incoming/t/f.csv", bytearray(content), len(content))], "object_key string, content binary, object_size long"
    ).selectExpr("object_key", "timestamp_ntz'2024-03-30 00:00:00' AS object_modified", "object_size", "content")
    layouts = spark.createDataFrame(
        [("d", 1, "id", "int"), ("d", 2, "name", "string")], "dataset string, ordinal int, column_name string, column_type string"
    )
    entries = spark.createDataFrame(
        [("1", "incoming/t/f.csv", "d", "t", "20240330000000", "f", True)],
        "entry_id string, object_key string, dataset string, output_root string, snapshot string, identifier string, eligible boolean",
    )
    assert tuple(entries.columns) == ENTRY_COLUMNS
    curated, bad = str(tmp_path / "curated"), str(tmp_path / "bad")
    result = ingest_entries(entries, landing, layouts, curated, str(tmp_path / "run"), quarantine=bad).collect()
    assert [(r.status, r.rows_written) for r in result] == [("ingested", 2)]
    assert sorted((r.record_no, r.problem, r.raw) for r in spark.read.parquet(bad).collect()) == [
        (2, "bad_int", 'x,"bob, jr"'), (3, "field_count", "2,cid,extra")
    ]
    rows = spark.read.option("basePath", os.path.join(curated, "t")).parquet(os.path.join(curated, "t"))
    assert sorted((r.id, r.name) for r in rows.collect()) == [(1, "ann"), (3, "dee")]
