"""Tables that grow by what is new: daily ledger statistics and records of rolling extracts."""

from __future__ import annotations

import random
import tempfile
from collections import Counter, defaultdict
from datetime import date, datetime
from quayside.operators.statistics import extend_statistics
from quayside.plans.ledger_reports import ledger_statistics_to_date
from quayside.sources.tables import LandingTables


def _check(rows, loads):
    days, keys, expected = Counter((t, at.date()) for t, at, _ in loads), defaultdict(set), {}
    for table in {t for t, _ in days}:
        total = 0
        for day in sorted(d for t, d in days if t == table):
            total += days[table, day]
            keys[table] |= {k for t, at, k in loads if t == table and at.date() == day}
            expected[table, day] = days[table, day], total, len(keys[table])
    assert len(rows) == len(expected)
    for r in rows:
        new, total, distinct = expected[r.table_id, r.day]
        assert (r.loads, r.loads_to_date) == (new, total)
        assert abs(r.approx_keys_to_date - distinct) <= (0 if distinct < 1000 else 0.05 * distinct)


def test_daily_statistics(spark, sf0001):
    ledger = LandingTables(spark, sf0001).ledger()
    _check(ledger_statistics_to_date(spark, sf0001).collect(), [tuple(r) for r in ledger.select("table_id", "created_at", "object_key").collect()])


def test_statistics_extended_day_by_day(spark):
    # made-up loads: one table with many keys, some of which return on later days, and one with an empty key
    loads = [(1, datetime(2024, 1, 1 + n % 4, 23, 59, 59), f"k{n % 30_000}") for n in range(50_000)]
    loads += [(2, datetime(2024, 1, 2), ""), (2, datetime(2024, 1, 4), ""), (2, datetime(2024, 1, 4), "x")]
    ledger, folder = spark.createDataFrame(loads, "table_id int, created_at timestamp_ntz, object_key string"), tempfile.mkdtemp(prefix="statistics-")
    for day in (1, 2, 4):
        rows = extend_statistics(ledger, folder, date(2024, 1, day)).collect()
    _check(rows, loads)
    assert sorted(extend_statistics(ledger, folder, date(2024, 1, 4)).collect()) == sorted(rows)
    assert sorted(extend_statistics(ledger, folder, date(2024, 1, 9)).collect()) == sorted(rows)
