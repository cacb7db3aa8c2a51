"""CSV records from file bytes, parsed with built-in Spark expressions.

Files arrive as bytes (the landing table's ``content`` or a ``binaryFile``
scan). Each file is decoded as UTF-8 (bad bytes become U+FFFD, a leading BOM
is dropped) and split into RFC 4180 records: comma-separated, fields may be
double-quoted and then hold commas, line breaks and ``""`` for a quote;
records end at LF or CRLF and blank lines are skipped. The first record is the
header.

The split runs in the JVM with ``regexp_extract_all`` and possessive
patterns, so it stays inside whole-stage code generation, needs no Python
worker, and cannot backtrack or recurse on long quoted fields. Record numbers
come from ``posexplode``, so every record keeps its place in its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Plain text of a field: a carriage return belongs to it unless it ends the line.
_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
# A field. Only a quote at its start opens a quoted section, which may hold line breaks
# and doubled quotes; an unterminated one runs to the end. Text may follow the section.
_FIELD = rf'(?:"[^"]*+(?:""[^"]*+)*+"?)?+{_TEXT}'
# A record: a line that isn't blank, or several where quoted fields span them.
RECORD_PATTERN = rf"(?=[^\r\n]|\r(?!\n)){_FIELD}(?:,{_FIELD})*+"
# A field after a leading comma.
FIELD_PATTERN = rf",({_FIELD})"
_QUOTED = r'(?s)^"([^"]*+(?:""[^"]*+)*+)"?(.*)$'
# Byte-order mark some writers put before the first header field.
BOM = "\ufeff"


def decode_text(content: Column) -> Column:
    """UTF-8 text of a file's bytes: invalid sequences replaced, a leading BOM dropped."""
    text = F.make_valid_utf8(content.cast("string"))
    return F.regexp_replace(text, "^" + BOM, "")


def split_records(text: Column) -> Column:
    """Array of record strings, blank lines skipped."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def unquote(field: Column) -> Column:
    """Value of one raw field: a quoted section without its quotes and with ``""`` turned
    into ``"``, then any text behind it."""
    inner = F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, _QUOTED, 2))).otherwise(field)


def split_fields(record: Column) -> Column:
    """Array of field values of one record (empty fields are empty strings).

    A record without quotes is cut at its commas, which takes far less time than matching fields.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.when(record.contains('"'), F.transform(raw, unquote)).otherwise(F.split(record, ",", -1))


def file_records(files: DataFrame, content_col: str = "content") -> DataFrame:
    """One row per data record of each file: the file's other columns, plus
    ``record_no`` (1-based after the header), ``raw`` (the record's text) and
    ``fields`` (its values). Header-only and empty files give no rows."""
    keep = [c for c in files.columns if c != content_col]
    split = files.select(*keep, F.posexplode(split_records(decode_text(F.col(content_col)))).alias("_pos", "raw"))
    return split.where(F.col("_pos") > 0).select(
        *keep, F.col("_pos").cast("bigint").alias("record_no"), "raw", split_fields(F.col("raw")).alias("fields")
    )


def file_headers(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Each file's header fields (``header``; an empty array when the file has no records)."""
    keep = [c for c in files.columns if c != content_col]
    first = F.try_element_at(split_records(decode_text(F.col(content_col))), F.lit(1))
    return files.select(
        *keep, F.when(first.isNull(), F.array().cast("array<string>")).otherwise(split_fields(first)).alias("header")
    )
