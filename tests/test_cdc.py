"""Applying change records, against a brute-force replay and a small case."""

from __future__ import annotations

from datetime import datetime

import csv_bruteforce as ref
from compare import duckdb_over
from quayside.plans import cdc
from quayside.plans.routing_reports import ASSIGN_LOAD_SNAPSHOTS_SQL


def test_current_rows_match_replay(spark, sf001):
    landed = duckdb_over(sf001).execute(f"SELECT object_key, object_modified, snapshot FROM ({ASSIGN_LOAD_SNAPSHOTS_SQL})").fetchall()
    newest = {}
    for key, at, snapshot in landed:
        newest[key] = max(newest.get(key, (at, snapshot)), (at, snapshot))
    files = list(ref.routed_files(sf001))
    full = {}  # each table's newest full load
    for key, _, table_id, is_cdc, _, _ in files:
        if not is_cdc:
            full[table_id] = max(full.get(table_id, newest[key][1]), newest[key][1])
    best = {}
    for key, _, table_id, is_cdc, _, content in files:
        at, snapshot = newest[key]
        if table_id in full and snapshot < full[table_id]:
            continue
        for no, rec in enumerate(ref.records(content), start=1):
            own = rec[3:] if is_cdc else rec
            entity = own[0] if own and own[0] != "" else None
            seq = rec[0] if is_cdc and rec else ""
            oper = rec[1] if is_cdc and len(rec) > 1 and rec[1] != "" else None
            group = (table_id, entity, None if entity is not None else (key, no))
            rank = (snapshot, int(is_cdc), seq, at, no)
            if group not in best or rank > best[group][0]:
                best[group] = (rank, oper, tuple(own))
    expected = sorted(
        (table, entity or "", "change" if rank[1] else "base", rank[2] if rank[1] else "", values)
        for (table, entity, _), (rank, oper, values) in best.items()
        if oper != "D"
    )
    rows = cdc.apply_cdc_changes(spark, sf001).collect()
    got = sorted((r.table_id, r.entity_id or "", r.source, r.seq or "", tuple(r["values"])) for r in rows)
    assert got == expected


def test_changes_apply_within_and_after_their_snapshot(spark):
    # deliveries made up for the test
    early, late = datetime(2024, 3, 1), datetime(2024, 3, 5)
    full, change = b"id,v\n%b\n", b"seq,oper,timestamp,id,v\n%b\n"
    files = [
        ("change-1", early, True, early, change % b"9,U,t,1,old\n8,D,t,2,x\n7,U,t,3,changed"),
        ("full-1", early, False, early, full % b"1,a\n2,b\n3,c\nX-4,text id\n,no id"),
        ("full-2", late, False, late, full % b"1,new\n2,back"),
    ]
    df = spark.createDataFrame(
        [(k, at, 1, is_cdc, s, bytearray(c)) for k, at, is_cdc, s, c in files],
        "object_key string, object_modified timestamp_ntz, table_id int, is_cdc boolean, snapshot timestamp_ntz, content binary",
    )
    def current(frame):
        return {(r.entity_id, r.source, r["values"][1]) for r in cdc.current_rows(frame).collect()}

    # The first snapshot's other rows are gone, as the second full load lacks them.
    assert current(df) == {("1", "base", "new"), ("2", "base", "back")}
    assert current(df.where("object_key <> 'full-2'")) == {
        ("1", "change", "old"), ("3", "change", "changed"), ("X-4", "base", "text id"), (None, "base", "no id")
    }
    assert current(df.where("is_cdc")) == {("1", "change", "old"), ("3", "change", "changed")}
