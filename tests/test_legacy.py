"""The queue-driven registration against a brute-force match."""

from __future__ import annotations

import json
import os

import duckdb

from compare import duckdb_over
from quayside.plans import legacy
from quayside.plans.landing_reports import ARRIVALS_SQL


def test_keys_are_registered_and_requested_by_prefix(spark, sf001):
    notices = duckdb_over(sf001).execute(f"SELECT object_key FROM ({ARRIVALS_SQL})").fetchall()
    prefixes = duckdb.sql(f"SELECT prefix_id, s3_prefix FROM '{os.path.join(sf001, 'legacy_prefixes.parquet')}' ORDER BY 1").fetchall()
    expected, requests = [], {}
    for (key,) in notices:
        owner = next(((i, p) for i, p in prefixes if key.startswith(p + "/")), None)
        if owner is not None:
            expected.append((*owner, key, "ready"))
            requests.setdefault(owner[1], []).append(key)
    loads = legacy.register_legacy_queue(spark, sf001)
    rows = loads.collect()
    assert sorted((r.prefix_id, r.prefix, r.object_key, r.status) for r in rows) == sorted(expected)
    assert len({r.load_id for r in rows}) == len(rows)
    got = {r.prefix: r for r in legacy.legacy_requests(loads).collect()}
    assert set(got) == set(requests)
    for prefix, keys in requests.items():
        ordered = sorted(keys, key=lambda s: s.encode())
        assert list(got[prefix]["keys"]) == ordered
        assert json.loads(got[prefix].request) == {"prefix": prefix, "loadObjectKeys": ordered}
