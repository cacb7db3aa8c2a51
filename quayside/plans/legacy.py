"""The older queue-driven registration path.

Keys taken from upload notices are matched to a prefix table of their own: a key
belongs to the prefix with the lowest id whose directory ``{prefix}/`` holds it, soft
deletes and change directories counting for nothing. Keys matching none are dropped.
Each notice gives one ready load, and each prefix's loads are sent on as one request
``{"prefix": p, "loadObjectKeys": [...]}`` in key order, repeats kept.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.sizing import broadcast_if_small
from quayside.operators.ledger import READY
from quayside.operators.ordering import ordered_index
from quayside.operators.routing import directories
from quayside.plans.run_dates import WINDOW_CLOSE
from quayside.sinks.stores import new_run_folder, write_and_reread
from quayside.sources.events import arrivals
from quayside.sources.tables import LandingTables


def legacy_loads(notices: DataFrame, prefixes: DataFrame, as_of: datetime) -> DataFrame:
    """Ready loads ``load_id, prefix_id, prefix, object_key, status, created_at``.

    ``notices``: ``event_id, object_key``; ``prefixes``: ``prefix_id, s3_prefix``. Each
    key's directories join the prefixes on equality, so no key is compared with every prefix.
    """
    table = broadcast_if_small(prefixes.select("prefix_id", F.col("s3_prefix").alias("prefix")))
    keys = notices.select("object_key").distinct().where(F.col("object_key").contains("/"))
    held = keys.select("object_key", F.explode(directories(F.col("object_key"))).alias("prefix")).join(table, "prefix")
    owner = held.groupBy("object_key").agg(F.min(F.struct("prefix_id", "prefix")).alias("owner"))
    routed = notices.select("event_id", "object_key").join(owner, "object_key").select("event_id", "object_key", "owner.*")
    return ordered_index(routed, ["object_key", "event_id"], "load_id").select(
        F.col("load_id").cast("bigint").alias("load_id"), "prefix_id", "prefix", "object_key",
        F.lit(READY).alias("status"), F.lit(as_of).cast("timestamp_ntz").alias("created_at"),
    )


def legacy_requests(loads: DataFrame) -> DataFrame:
    """``prefix, keys, n, request`` for each prefix with ready loads."""
    grouped = loads.where(F.col("status") == READY).groupBy("prefix").agg(
        F.sort_array(F.collect_list("object_key")).alias("keys"), F.count("*").alias("n")
    )
    return grouped.withColumn("request", F.to_json(F.struct("prefix", F.col("keys").alias("loadObjectKeys"))))


def register_legacy_queue(spark: SparkSession, source_dir: str, as_of: datetime = WINDOW_CLOSE) -> DataFrame:
    """Register the keys that upload notices announce and write a request for each prefix.

    Returns the loads, which are stored in the run's folder beside the requests."""
    t, run = LandingTables(spark, source_dir), new_run_folder(spark, "legacy")
    loads = write_and_reread(legacy_loads(arrivals(t.events()), t.legacy_prefixes(), as_of), os.path.join(run, "loads"))
    legacy_requests(loads).write.parquet(os.path.join(run, "requests"))
    return loads
