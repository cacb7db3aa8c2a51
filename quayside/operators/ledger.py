"""Ledger selections: pending loads, superseded versions, duplicates, revisions.

The ledger holds one row per registered file version. Status changes are
appended as new rows with the next ``revision``; ``latest_revision`` keeps the
newest row of each load, so the ledger never needs an in-place update.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Statuses of a load: registered, dispatched, failed to start, written, and skipped
# because a newer version of its key replaced the file.
READY = "ready"
INGESTING = "ingesting"
INGESTING_ERROR = "ingesting_error"
INGESTED = "ingested"
SUPERSEDED = "superseded"

# A file must be older than this before it is ingested, so uploads in progress settle.
SETTLE_DELAY = timedelta(seconds=30)


def settled_before(as_of: datetime, delay: timedelta = SETTLE_DELAY) -> datetime:
    return as_of - delay


def ready_settled(ledger: DataFrame, as_of: datetime, delay: timedelta = SETTLE_DELAY) -> DataFrame:
    """Loads with status ``ready`` whose file is strictly older than ``as_of - delay``."""
    cutoff = settled_before(as_of, delay)
    return ledger.where(
        (F.col("status") == READY) & (F.col("object_modified") < F.lit(cutoff).cast("timestamp_ntz"))
    )


def pending_loads(
    ledger: DataFrame,
    registry: DataFrame,
    as_of: datetime,
    delay: timedelta = SETTLE_DELAY,
) -> DataFrame:
    """Ready, settled loads of known tables (deleted tables included), with the
    table's ``name``, ``prefix`` and current snapshot as ``table_snapshot``.

    Loads of unknown tables drop out. The registry side is small and is
    broadcast by the planner's size estimate.
    """
    tables = registry.select(
        "table_id", "name", "prefix", F.col("snapshot").alias("table_snapshot"), "marker_key"
    )
    return ready_settled(ledger, as_of, delay).join(tables, "table_id", "inner")


def newest_version_per_key(ledger: DataFrame) -> DataFrame:
    """``object_key, newest_modified``: the latest registered version of each key."""
    return ledger.groupBy("object_key").agg(F.max("object_modified").alias("newest_modified"))


def with_superseded_flag(loads: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``newest_modified`` and ``superseded`` (a later version of the key is registered)."""
    newest = newest_version_per_key(ledger)
    return loads.join(newest, "object_key", "left").withColumn(
        "superseded", F.coalesce(F.col("object_modified") < F.col("newest_modified"), F.lit(False))
    )


def latest_revision(ledger: DataFrame) -> DataFrame:
    """Keep each load's row with the highest ``revision``.

    A grouped ``max`` over a struct of the whole row, combined map-side, so a
    load with many revisions is reduced before the shuffle.
    """
    cols = [c for c in ledger.columns if c not in ("load_id", "revision")]
    newest = ledger.groupBy("load_id").agg(F.max(F.struct("revision", *cols)).alias("_r"))
    return newest.select("load_id", "_r.*").select(*ledger.columns)
