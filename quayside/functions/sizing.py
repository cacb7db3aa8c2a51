"""Size checks that guard broadcasts and single-task steps.

A broadcast copies a table to every executor, so it is only safe for data with
a proven size bound. ``broadcast_if_small`` proves the bound without running a
job when the DataFrame is a selection of small files (their total size on
storage is the bound), and otherwise by counting at most ``max_rows + 1``
rows. Beyond the bound the DataFrame is returned as is and the planner falls
back to a shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (registry, layouts, marker sets) that is broadcast by hint.
DEFAULT_BROADCAST_ROWS = 200_000
# Largest total size of input files for which a selection of them is broadcast
# without counting rows (Parquet expands a few times when read into memory).
DEFAULT_BROADCAST_INPUT_BYTES = 4 * 1024 * 1024


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than needed."""
    return df.limit(max_rows + 1).count() <= max_rows


def estimated_bytes(df: DataFrame) -> int:
    """The planner's size of ``df``: for a selection of files, at most their total size on storage."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_if_small(
    df: DataFrame,
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    max_input_bytes: int = DEFAULT_BROADCAST_INPUT_BYTES,
    selection_only: bool = True,
) -> DataFrame:
    """Hint a broadcast join only when ``df`` is proven small.

    With ``selection_only`` (the caller's promise that ``df`` only filters,
    projects, aggregates or de-duplicates its inputs, so it cannot outgrow
    them), small input files prove the bound without a job. Otherwise, or
    when the inputs are large, at most ``max_rows + 1`` rows are counted.
    """
    if selection_only and estimated_bytes(df) <= max_input_bytes:
        return F.broadcast(df)
    if row_count_at_most(df, max_rows):
        return F.broadcast(df)
    return df
