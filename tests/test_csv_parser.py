"""The Spark CSV record parser against Python's csv module on generated files."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quayside.sources.csv_records import file_headers, file_records

# Field text mixing the characters that make CSV hard: commas, quotes, line
# breaks, spaces and non-ASCII letters.
FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\n\r\t;é字-0123')), max_size=8)
ROW = st.lists(FIELD, min_size=1, max_size=5)


def _render(rows, crlf, bom, blank_lines, final_newline):
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\r\n" if crlf else "\n")
    for i, r in enumerate(rows):
        w.writerow(r)
        if i in blank_lines:
            buf.write("\r\n" if crlf else "\n")
    text = buf.getvalue()
    if not final_newline:
        text = text.rstrip("\r\n")
    data = text.encode("utf-8")
    return (b"\xef\xbb\xbf" if bom else b"") + data


def _python_records(data: bytes):
    text = data.decode("utf-8", "replace")
    if text.startswith("﻿"):
        text = text[1:]
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    files=st.lists(
        st.tuples(
            st.lists(ROW, min_size=1, max_size=6),
            st.booleans(),
            st.booleans(),
            st.sets(st.integers(min_value=0, max_value=5), max_size=2),
            st.booleans(),
            st.booleans(),
        ),
        min_size=1,
        max_size=4,
    )
)
def test_records_match_python_csv(spark, files):
    # generated files, made up for the test; some carry a stray invalid UTF-8 byte
    blobs = []
    for i, (rows, crlf, bom, blanks, final_nl, bad_byte) in enumerate(files):
        data = _render(rows, crlf, bom, blanks, final_nl)
        if bad_byte:
            data = data + b"\n\xff,x\n"
        blobs.append((f"k{i}", bytearray(data)))
    df = spark.createDataFrame(blobs, "object_key string, content binary")
    got = {}
    for r in file_records(df).collect():
        got.setdefault(r.object_key, []).append((r.record_no, list(r.fields)))
    heads = {r.object_key: list(r.header) for r in file_headers(df).collect()}
    for key, data in blobs:
        expected = _python_records(bytes(data))
        # Python's reader turns an empty quoted record "" into [''] and so does ours
        assert heads[key] == (expected[0] if expected else [])
        assert sorted(got.get(key, [])) == [(n, rec) for n, rec in enumerate(expected[1:], start=1)]


def test_quotes_open_a_field_only_at_its_start(spark):
    # hand-written bytes, deliberately odd for the test
    content = b'a,b\n1,5" pipe\n2,"ab"cd\n3,"line\nbreak ""q"""\n\n"4\n",x\ry\n5,"'
    df = spark.createDataFrame([("k", bytearray(content))], "object_key string, content binary")
    rows = {r.record_no: list(r.fields) for r in file_records(df).collect()}
    assert rows == {1: ["1", '5" pipe'], 2: ["2", "abcd"], 3: ["3", 'line\nbreak "q"'], 4: ["4\n", "x\ry"], 5: ["5", ""]}


def test_an_int_has_no_line_break(spark):
    from pyspark.sql import functions as F

    from quayside.operators.typing import as_int

    df = spark.createDataFrame([("12\n",), ("12",), ("-7",), (" 1",), ("2147483648",)], "v string")
    assert [r[0] for r in df.select(as_int(F.col("v"))).collect()] == [None, 12, -7, None, None]


def test_records_without_quotes_keep_empty_fields_and_carriage_returns(spark):
    content = b"h\n,a,,\r\nb\rc,,\n,\n\n \nd,\r"
    files = spark.createDataFrame([(bytearray(content),)], "content binary")
    found = [r["fields"] for r in file_records(files).orderBy("record_no").collect()]
    assert found == [["", "a", "", ""], ["b\rc", "", ""], ["", ""], [" "], ["d", "\r"]]
