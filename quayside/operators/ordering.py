"""Dense positions in a total order, computed without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the order, sorted within partitions and
numbered there. Spark samples the range bounds anew whenever it repeats such a
shuffle, so the rows are written once and everything else is read from that
table. Per-partition counts give each partition its offset; they are the only
thing joined back, and their number is bounded by the partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.sinks.stores import new_run_folder, write_and_reread

_LOW_BITS = 33


def written_in_order(df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """``df`` dealt out by ranges of ``keys`` and written, with ``_pid``, the number of a
    row's range, and ``_local``, its position there from 0."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn("_mid", F.monotonically_increasing_id())
    written = write_and_reread(ranged, f"{new_run_folder(df.sparkSession, 'ordered')}/rows")
    low = F.lit((1 << _LOW_BITS) - 1)
    return written.select(
        *df.columns, F.shiftright("_mid", _LOW_BITS).alias("_pid"), F.col("_mid").bitwiseAND(low).alias("_local")
    )


def ordered_index(df: DataFrame, order: Sequence[Column | str], index_col: str = "position") -> DataFrame:
    """Add ``index_col``: the 1-based position of each row in ``order``, a total order
    (end it with a unique column)."""
    ranged = written_in_order(df, order)
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each partition.
    offsets = ranged.groupBy("_pid").count().select("_pid", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    out = ranged.join(F.broadcast(offsets), "_pid").withColumn(index_col, F.col("_offset") + F.col("_local") + 1)
    return out.drop("_pid", "_local", "_offset")


def with_next(df: DataFrame, order: Sequence[str], values: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: a struct of the ``values`` of the next row in ``order``, a total order;
    null for the last row."""
    ranged = written_in_order(df, order)
    row = F.struct(*values)
    # The row after a range's last one begins the next range; one row for each partition.
    heads = ranged.where(F.col("_local") == 0).select("_pid", F.lead(row).over(Window.orderBy("_pid")).alias("_head"))
    within = F.lead(row).over(Window.partitionBy("_pid").orderBy("_local"))
    out = ranged.withColumn(name, within).join(F.broadcast(heads), "_pid")
    return out.withColumn(name, F.coalesce(name, "_head")).drop("_pid", "_local", "_head")


def with_last(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """``df`` with each null in ``name`` replaced by the last value before it in ``order``.

    Every range passes its last value on to the next ones: one row for each partition."""
    ranged = written_in_order(df, order)
    ends = ranged.groupBy("_pid").agg(F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_local"))).alias("_end"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    passed = ends.select("_pid", F.last("_end", ignorenulls=True).over(before).alias("_passed"))
    within = F.last(name, ignorenulls=True).over(Window.partitionBy("_pid").orderBy("_local"))
    out = ranged.withColumn(name, within).join(F.broadcast(passed), "_pid")
    return out.withColumn(name, F.coalesce(name, "_passed")).drop("_pid", "_local", "_passed")
