"""Curated output: gzip Parquet partitioned by snapshot label, then file identifier.

Each curated root holds one dataset's declared columns plus the string
partition columns ``snapshot`` and ``identifier``. Reads always pass that
schema, so a label keeps its 14 digits and an identifier such as ``001`` is
not turned into a number.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.typing import LINEAGE_COLUMNS, curated_schema, payload_columns, project_fields
from quayside.sinks.local_files import append_local, local_folder

COMPRESSION = "gzip"
ROOTS_AT_ONCE = 16
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def over_roots(spark: SparkSession, work: Callable, roots: Iterable) -> list:
    """The results of ``work`` on each of ``roots``, many at once.

    Reading a curated root lists a folder for each delivered file. Spark gives each folder
    a task of its own unless told otherwise, so meanwhile a listing gets a few for each core.
    """
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, str(2 * spark.sparkContext.defaultParallelism))
    try:
        with ThreadPoolExecutor(ROOTS_AT_ONCE) as pool:
            return list(pool.map(work, roots))
    finally:
        spark.conf.set(_LISTING_TASKS, before)


def curated_rows(records: DataFrame, layout: list[tuple[int, str, str]]) -> DataFrame:
    """Typed curated rows from parsed records (``fields``, ``snapshot``, ``identifier``)."""
    return records.select(*project_fields(payload_columns(layout)), *[F.col(c) for c in LINEAGE_COLUMNS])


def append_partitions(rows: DataFrame, path: str, dataset: str | None = None) -> None:
    """Append rows under ``path``, partitioned by snapshot then identifier.

    Names of files begin with ``dataset`` where given, so that ``read_curated`` can tell
    them from those of another dataset in the same folder.
    """
    folder = local_folder(rows.sparkSession, path)
    if folder is not None:
        append_local(rows, folder, list(LINEAGE_COLUMNS), dataset or "part")
        return
    writer = rows.write.mode("append").option("compression", COMPRESSION).partitionBy(*LINEAGE_COLUMNS)
    (writer.option("mapreduce.output.basename", dataset) if dataset else writer).parquet(path)


def read_curated(spark: SparkSession, path: str, layout: list[tuple[int, str, str]], dataset: str | None = None) -> DataFrame:
    """Read one curated root with its declared schema and string partition columns, or only ``dataset``'s files there."""
    reader = spark.read.schema(curated_schema(layout))
    return (reader.option("pathGlobFilter", f"{dataset}-[0-9]*") if dataset else reader).parquet(path)


def read_curated_partition(
    spark: SparkSession,
    path: str,
    layout: list[tuple[int, str, str]],
    snapshot: str | None = None,
    identifier: str | None = None,
) -> DataFrame:
    """Read one snapshot, or one file of one snapshot, of a curated root.

    The conditions are on partition columns, so Spark prunes directories
    before reading any file.
    """
    df = read_curated(spark, path, layout)
    if snapshot is not None:
        df = df.where(F.col("snapshot") == snapshot)
    if identifier is not None:
        df = df.where(F.col("identifier") == identifier)
    return df


def declare_table(spark: SparkSession, table_name: str, path: str, layout: list[tuple[int, str, str]]) -> None:
    """Expose a curated root as a named partitioned table and make every written
    partition visible. Re-declaring replaces only the catalog entry; the files stay."""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in curated_schema(layout).fields)
    if spark.catalog.tableExists(table_name):
        existing = spark.catalog.getTable(table_name)
        if (existing.tableType or "").upper() != "EXTERNAL":
            # Dropping a managed table would delete its data; only declarations are replaced.
            raise ValueError(f"{table_name} exists and is not an external table; not replacing it")
        spark.sql(f"DROP TABLE `{table_name}`")
    spark.sql(
        f"CREATE TABLE `{table_name}` ({cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(LINEAGE_COLUMNS)}) LOCATION '{location}'"
    )
    spark.catalog.recoverPartitions(table_name)


def root_path(curated_base: str, output_root: str) -> str:
    return os.path.join(curated_base, output_root)
