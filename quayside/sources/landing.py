"""The landing store: file versions, their metadata and their bytes.

A landing DataFrame has ``object_key, object_modified, object_size`` and,
where bytes are needed, ``content``. It can be the landing table or a
``binaryFile`` scan of a real directory (``scan_landing_directory``). Only the
newest version of a key is readable in a store, so most jobs work on the
*current object* of each key.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.keys import INCOMING_ROOT, base_name, is_hidden_name
from quayside.functions.sizing import broadcast_if_small
from quayside.sinks.stores import new_run_folder, write_and_reread


def current_objects(landing: DataFrame) -> DataFrame:
    """Metadata of each key's newest version: ``object_key, object_modified, object_size``.

    A grouped ``max`` over ``(modified, size)`` structs; the content column is
    never read, and the aggregate combines map-side, so a key re-uploaded
    thousands of times does not concentrate rows in one task.
    """
    newest = landing.groupBy("object_key").agg(
        F.max(F.struct("object_modified", "object_size")).alias("_v")
    )
    return newest.select("object_key", "_v.object_modified", "_v.object_size")


# Largest number of wanted versions broadcast to the scan of file bytes.
MAX_BROADCAST_VERSIONS = 500_000


def content_of(landing: DataFrame, versions: DataFrame) -> DataFrame:
    """The bytes of the given file versions, with the versions' own columns.

    ``versions`` holds ``object_key, object_modified`` and any other columns
    (one output row per ``versions`` row). They are written first, so that the work
    behind them isn't repeated to count them. Up to ``MAX_BROADCAST_VERSIONS`` rows
    are broadcast to the scan of the bytes, which is then filtered in place: file
    content is never shuffled.
    Beyond that bound the join shuffles on ``(object_key, object_modified)``,
    which spreads a hot key's versions over many join keys.
    """
    spark = landing.sparkSession
    listed = write_and_reread(versions, f"{new_run_folder(spark, 'wanted-files')}/versions")
    wanted = broadcast_if_small(listed, max_rows=MAX_BROADCAST_VERSIONS, selection_only=False)
    stored = landing.select("object_key", "object_modified", "content")
    files = stored.join(wanted, ["object_key", "object_modified"], "inner")
    # A small store in few Parquet files scans in fewer tasks than there are cores;
    # its files are spread so that parsing runs in parallel.
    cores = spark.sparkContext.defaultParallelism
    return files.repartition(cores) if stored.rdd.getNumPartitions() < cores else files


def unlistable_objects(landing: DataFrame) -> DataFrame:
    """Current objects a directory scan would miss: zero bytes or a hidden name."""
    current = current_objects(landing)
    return current.where((F.col("object_size") == 0) | is_hidden_name("object_key")).select(
        "object_key",
        "object_size",
        F.when(F.col("object_size") == 0, F.lit("zero_bytes")).otherwise(F.lit("hidden_name")).alias("reason"),
    )


def scan_landing_directory(spark: SparkSession, root: str, with_content: bool = False) -> DataFrame:
    """List a real landing directory with Spark's ``binaryFile`` source.

    Keys are made relative to ``root`` and prefixed with ``incoming/``;
    modified times become naive UTC. Without ``with_content`` the bytes are
    pruned from the scan. Zero-byte files and names starting with ``_`` or
    ``.`` are absent from such listings; register those from upload notices
    or ``unlistable_objects`` instead.
    """
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    cols = [
        _key_of(F.col("path"), root).alias("object_key"),  # binaryFile paths are plain, not percent-encoded
        F.col("modificationTime").cast("timestamp_ntz").alias("object_modified"),
        F.col("length").alias("object_size"),
    ]
    if with_content:
        cols.append(F.col("content"))
    return df.select(*cols)


def landing_key(path: Column, root: str) -> Column:
    """The key of a file below ``root`` from its percent-encoded path, as ``_metadata.file_path`` gives it."""
    return _key_of(F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), root)


def _key_of(path: Column, root: str) -> Column:
    """A plain path without its scheme and root, under the landing area's prefix."""
    start = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:", "", root).strip("/") + "/"
    return F.concat(F.lit(INCOMING_ROOT), F.regexp_replace(path, r"^[a-zA-Z][a-zA-Z0-9+.-]*:/*" + _escape(start), ""))


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)


def object_base_names(landing: DataFrame) -> DataFrame:
    """Each distinct key with its base name (file identifier), exactly as stored."""
    return landing.select("object_key").distinct().select("object_key", base_name("object_key").alias("base_name"))
