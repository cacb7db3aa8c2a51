"""Daily statistics of received files, extended by each day's new loads.

Distinct keys of single days can't be added up, so each update keeps, for every table, a
Theta sketch of all keys so far. The next update reads these totals and the loads of the
days after them, never the ledger's earlier days. A sketch counts exactly up to 16,384
keys; beyond that its standard error is 0.8%.

Each update has folders of its own, named by the last day it covers. Its totals are
written last and complete it, so an update that was stopped is simply run again.
"""

from __future__ import annotations

import os
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.sinks.stores import complete_parts, write_and_reread

# Binary logarithm of the keys that a sketch counts exactly.
SKETCH_SIZE = 14
STATISTICS_SCHEMA = "table_id int, day date, loads bigint, loads_to_date bigint, approx_keys_to_date double"


def stored_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """All statistics below ``folder``, one row for each table and day with loads."""
    days = [os.path.join(folder, "days", name) for name in complete_parts(spark, os.path.join(folder, "totals"))]
    return spark.read.schema(STATISTICS_SCHEMA).parquet(*days) if days else spark.createDataFrame([], STATISTICS_SCHEMA)


def extend_statistics(ledger: DataFrame, folder: str, through: date) -> DataFrame:
    """Add the days up to ``through`` that ``folder`` doesn't cover yet; returns all its statistics.

    ``ledger`` has ``table_id``, ``created_at`` and ``object_key``. A covered day is closed:
    loads registered for it later are not counted.
    """
    spark = ledger.sparkSession
    covered = complete_parts(spark, os.path.join(folder, "totals"))
    last = date.fromisoformat(covered[-1]) if covered else None
    if last and through <= last:
        return stored_statistics(spark, folder)
    new = ledger.where(F.col("created_at") < F.lit(through + timedelta(days=1)).cast("timestamp_ntz"))
    if last:
        new = new.where(F.col("created_at") >= F.lit(last + timedelta(days=1)).cast("timestamp_ntz"))
    # Sketches pass over empty values, so every key gets a first character.
    sketch = F.theta_sketch_agg(F.concat(F.lit("/"), "object_key"), SKETCH_SIZE)
    by_day = new.groupBy("table_id", F.to_date("created_at").alias("day")).agg(F.count("*").alias("loads"), sketch.alias("keys"))
    name = through.isoformat()
    by_day = write_and_reread(by_day, os.path.join(folder, "new", name))
    before = by_day.limit(0)
    if last:
        before = spark.read.schema(by_day.schema).parquet(os.path.join(folder, "totals", covered[-1]))
    # One row for each table and new day, after one for the table's totals so far.
    so_far = Window.partitionBy("table_id").orderBy(F.col("day").asc_nulls_first())
    both = before.withColumn("day", F.lit(None).cast("date")).unionByName(by_day)
    keys = F.theta_sketch_estimate(F.theta_union_agg("keys", SKETCH_SIZE).over(so_far)).cast("double")
    days = both.select("table_id", "day", "loads", F.sum("loads").over(so_far).alias("loads_to_date"), keys.alias("approx_keys_to_date"))
    days.where("day is not null").write.mode("overwrite").parquet(os.path.join(folder, "days", name))
    totals = both.groupBy("table_id").agg(
        F.max("day").alias("day"), F.sum("loads").alias("loads"), F.theta_union_agg("keys", SKETCH_SIZE).alias("keys")
    )
    totals.write.mode("overwrite").parquet(os.path.join(folder, "totals", name))
    return stored_statistics(spark, folder)
