"""Partitioned gzip Parquet files on local or mounted disks, written with Arrow by Spark's tasks.

For every new file and folder on such a disk, Hadoop starts a process that sets its mode.
Where each delivered file gets a partition of its own, that takes far longer than writing
the rows. Arrow leaves the mode to the system. Names and contents are those that Spark's
own writer gives.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

ROW_GROUP_BYTES = 64 * 1024 * 1024
# Files of fewer rows are written without dictionaries, which cost more time than they save and make small files larger.
DICTIONARY_ROWS = 1000
# Characters that Spark writes as codes in the names of partition folders.
_CODED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def local_folder(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it, or None if it is in another kind of store."""
    named = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = named.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(named).toUri().getPath() if store.getUri().getScheme() == "file" else None


def _partition_writer(folder: str, by: list[str], prefix: str) -> Callable:
    """What each task does with its rows, sorted by the columns ``by``. Holds all it needs, so workers don't have to import this package."""
    write_id = uuid.uuid4()

    def partition_folder(column: str, value: str | None) -> str:
        return f"{column}=" + (_CODED.sub(lambda c: f"%{ord(c[0]):02X}", value) if value else "__HIVE_DEFAULT_PARTITION__")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        """Consecutive rows of one partition, with its values; a run ends with its batch at the latest."""
        for batch in batches:
            keys = [batch.column(name).to_numpy(zero_copy_only=False) for name in by]
            changes = np.zeros(max(0, batch.num_rows - 1), bool)
            for values in keys:
                changes |= values[1:] != values[:-1]
            starts = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
            rows = batch.drop_columns(by)
            for start, end in zip(starts, starts[1:]):
                if end > start:
                    yield tuple(values[start] for values in keys), rows.slice(start, end - start)

    def row_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held, held_bytes = [], 0
        for rows in batches:
            held.append(rows)
            held_bytes += rows.nbytes
            if held_bytes >= ROW_GROUP_BYTES:
                yield pa.Table.from_batches(held)
                held, held_bytes = [], 0
        if held:
            yield pa.Table.from_batches(held)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        name = f"{prefix}-{task.partitionId():05d}-{write_id}.gz.parquet"
        unfinished = f".{name}.{task.taskAttemptId()}"
        for key, partition in groupby(runs(batches), lambda run: run[0]):
            place = os.path.join(folder, *map(partition_folder, by, key))
            os.makedirs(place, exist_ok=True)
            with pa.OSFile(os.path.join(place, unfinished), "wb") as file:
                writer = None
                for group in row_groups(rows for _, rows in partition):
                    writer = writer or pq.ParquetWriter(
                        file, group.schema, compression="gzip", store_schema=False, use_dictionary=group.num_rows >= DICTIONARY_ROWS
                    )
                    writer.write_table(group)
                writer.close()
            os.replace(os.path.join(place, unfinished), os.path.join(place, name))
        return iter(())

    return write


def append_local(rows: DataFrame, folder: str, by: list[str], prefix: str) -> None:
    """Append ``rows`` below ``folder`` as gzip Parquet, partitioned by the string columns ``by``.

    Each task writes one file for each partition it has rows of. A file gets its name when it is
    complete, and a repeated task gives the same names, so rows count once.
    """
    payload = [name.lower() for name in rows.columns if name not in by]
    if not payload or len({*payload, *by}) < len(rows.columns):
        raise ValueError(f"a partitioned table needs columns of different names besides {by}, not {rows.columns}")
    write = _partition_writer(folder, by, prefix)
    rows.sortWithinPartitions(*by).mapInArrow(write, "done boolean").write.format("noop").mode("overwrite").save()
