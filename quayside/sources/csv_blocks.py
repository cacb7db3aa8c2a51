"""CSV files of any size, each read by many tasks.

Spark's text source cuts a file into blocks at line ends, but a quoted field may hold
line ends, so a block alone doesn't tell whether it begins inside one. A first pass follows
every block both ways and notes, for either, how it ends and how many records begin in it.
Chaining these notes over each file's blocks settles how each begins and which number its
first record has. A second pass then puts the records together. Only the parts of records
that cross a block's edge are shuffled.

The records are those that ``csv_records`` finds in the file's whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.sinks.stores import new_run_folder, write_and_reread
from quayside.sources.csv_records import BOM, split_fields

_CLOSED = r'"[^"]*+(?:""[^"]*+)*+"[^,]*+,'
# A line that leaves a quoted field open.
_LEFT_OPEN = re.compile(rf'(?:{_CLOSED}|[^",][^,]*+,|,)*+"[^"]*+(?:""[^"]*+)*+\Z')

ROWS_AT_ONCE = 10_000

_BLOCK_NOTES = "path string, block bigint, open_if_closed boolean, open_if_open boolean, begun_if_closed bigint, begun_if_open bigint, bytes bigint, file_size bigint"
_PARTS = "path string, block bigint, record bigint, whole boolean, raw string"


def ends_open(line: str, begins_open: bool) -> bool:
    """Whether a quoted field is open after a line, given whether one is before it."""
    if '"' not in line:
        return begins_open
    return _LEFT_OPEN.match('"' + line if begins_open else line) is not None


def _lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path, block, line, bytes, file_size``; rows of one block follow each other in the file's order."""
    text = spark.read.option("lineSep", "\n").text(paths)
    return text.select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.make_valid_utf8("value").alias("line"), (F.octet_length("value") + 1).alias("bytes"), F.col("_metadata.file_size").alias("file_size"),
    )


def _by_block(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple, Iterator[tuple]]]:
    """Each block's rows, however they are spread over batches; the file's byte-order mark is dropped."""
    rows = (row for batch in batches for row in zip(*(batch[column].tolist() for column in batch)))
    for (path, block), own in groupby(rows, key=lambda row: row[:2]):
        first = next(own)
        if block == 0:
            first = (*first[:2], first[2].removeprefix(BOM), *first[3:])
        yield (path, block), chain([first], own)


def _note_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in _BLOCK_NOTES.split(", ")]
    for (path, block), rows in _by_block(batches):
        open_, begun, size = [False, True], [0, 0], 0
        for _, _, line, length, file_size in rows:
            size += length
            for way in (0, 1):
                begun[way] += not open_[way] and line not in ("", "\r")
                open_[way] = ends_open(line, open_[way])
        yield pd.DataFrame([(path, block, *open_, *begun, size, file_size)], columns=columns)


def _settled(notes: DataFrame) -> DataFrame:
    """``path, block, begins_open, first_record, unended``: how each block begins, and whether its last line lacks a line end."""
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    file = Window.partitionBy("path")
    # A block that ends alike however it begins settles the state after it; one that turns the state flips it.
    settles, turns = F.col("open_if_closed") == F.col("open_if_open"), F.col("open_if_closed") & ~F.col("open_if_open")
    counted = notes.withColumn("turned", F.coalesce(F.sum(turns.cast("int")).over(before), F.lit(0)))
    settled = F.last(F.when(settles, F.struct(F.col("open_if_closed").cast("int").alias("open"), "turned")), ignorenulls=True).over(before)
    state = F.coalesce(F.col("settled.open"), F.lit(0)) + F.col("turned") - F.coalesce(F.col("settled.turned"), F.lit(0))
    begun = F.when(F.col("begins_open"), F.col("begun_if_open")).otherwise(F.col("begun_if_closed"))
    known = counted.withColumn("settled", settled).withColumn("begins_open", state % 2 == 1).withColumn("begun", begun)
    return known.select(
        "path", "block", "begins_open", F.coalesce(F.sum("begun").over(before), F.lit(0)).alias("first_record"),
        ((F.col("block") == F.max("block").over(file)) & (F.sum("bytes").over(file) > F.col("file_size"))).alias("unended"),
    )


def _with_ends(lines: Iterator[str], unended: bool) -> Iterator[str]:
    """The lines with their line ends; the last one may lack it."""
    held = next(lines)
    for line in lines:
        yield held + "\n"
        held = line
    yield held if unended else held + "\n"


def _assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The records of each block, and the parts in it of those that cross its edges."""
    columns = [field.split()[0] for field in _PARTS.split(", ")]
    out: list[tuple] = []
    for (path, block), rows in _by_block(batches):
        first = next(rows)
        _, _, _, open_, first_record, unended = first
        record, whole, parts = first_record - 1, not open_, []

        def part(crosses: bool) -> tuple:
            text = "".join(parts)
            if not open_ and text.endswith("\n"):
                text = text[:-1].removesuffix("\r")
            return path, block, record, whole and not crosses, text

        for line in _with_ends((row[2] for row in chain([first], rows)), unended):
            if not open_:
                if parts:
                    out.append(part(False))
                    parts, whole = [], True
                if line in ("\n", "\r\n"):
                    continue
                record += 1
            parts.append(line)
            open_ = ends_open(line, open_)
            if len(out) >= ROWS_AT_ONCE:
                yield pd.DataFrame(out, columns=columns)
                out = []
        if parts:
            out.append(part(open_))
    yield pd.DataFrame(out, columns=columns)


def csv_file_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path, record_no, raw, fields`` of every data record in CSV files, as ``csv_records.file_records`` gives them.

    A file is read by as many tasks as Spark cuts it into (``spark.sql.files.maxPartitionBytes``),
    so its size has no limit; a single record must fit in memory. What is known about the
    blocks is broadcast: about 100 bytes for each, a millionth of the files' size.
    """
    folder = new_run_folder(spark, "csv-blocks")
    lines = _lines(spark, paths)
    blocks = write_and_reread(_settled(lines.mapInPandas(_note_blocks, _BLOCK_NOTES)), f"{folder}/blocks")
    known = lines.select("path", "block", "line").join(F.broadcast(blocks), ["path", "block"])
    parts = write_and_reread(known.mapInPandas(_assemble, _PARTS), f"{folder}/parts")
    crossing = parts.where("not whole").groupBy("path", "record").agg(F.sort_array(F.collect_list(F.struct("block", "raw"))).alias("parts"))
    joined = crossing.select("path", "record", F.array_join("parts.raw", "").alias("raw"))
    records = parts.where("whole").select("path", "record", "raw").union(joined).where("record > 0")  # the first one is the header
    return records.select("path", F.col("record").alias("record_no"), "raw", split_fields(F.col("raw")).alias("fields"))
