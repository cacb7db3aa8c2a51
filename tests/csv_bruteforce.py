"""Brute-force CSV record parsing with Python's csv module, for checking the Spark parser."""

from __future__ import annotations

import csv
import io
import re

from compare import duckdb_over
from quayside.plans.landing_reports import CURRENT_SQL
from quayside.plans.routing_reports import SAFE_ROUTE_SQL

INT_RE = re.compile(r"[+-]?[0-9]+\Z")


def records(content: bytes) -> list[list[str]]:
    """Data records (header dropped, blank lines skipped)."""
    text = bytes(content).decode("utf-8", "replace")
    if text.startswith("﻿"):
        text = text[1:]
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    return rows[1:]


def header(content: bytes) -> list[str]:
    text = bytes(content).decode("utf-8", "replace")
    if text.startswith("﻿"):
        text = text[1:]
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    return rows[0] if rows else []


def as_int(v):
    if v is None or v == "" or not INT_RE.match(v):
        return None
    n = int(v)
    return n if -(2**31) <= n < 2**31 else None


def routed_files(source_dir: str):
    """(object_key, object_size, table_id, is_cdc, dataset, content) of routed current files with a layout."""
    con = duckdb_over(source_dir)
    sql = f"""
    WITH c AS ({CURRENT_SQL}), k AS (SELECT DISTINCT object_key FROM c), s AS ({SAFE_ROUTE_SQL})
    SELECT c.object_key, c.object_size, s.table_id, s.is_cdc,
           'incoming__' || r.name || CASE WHEN s.is_cdc THEN '__cdc' ELSE '' END AS dataset, f.content
    FROM c JOIN s USING (object_key) JOIN table_registry r USING (table_id)
    JOIN landing_files f ON f.object_key = c.object_key AND f.object_modified = c.object_modified
    WHERE 'incoming__' || r.name || CASE WHEN s.is_cdc THEN '__cdc' ELSE '' END IN (SELECT dataset FROM dataset_columns)
    """
    return con.execute(sql).fetchall()


def layouts(source_dir: str) -> dict[str, list[tuple[int, str, str]]]:
    con = duckdb_over(source_dir)
    out: dict[str, list] = {}
    for d, o, n, t in con.execute(
        "SELECT DISTINCT dataset, ordinal, column_name, column_type FROM dataset_columns ORDER BY 1, 2"
    ).fetchall():
        out.setdefault(d, []).append((o, n, t))
    return out
