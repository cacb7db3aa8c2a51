"""Append-only stores for the ledger and the registry, kept as Parquet.

Parquet has no update, so a status change or a snapshot advance is appended
as a new row with the next ``revision``; readers keep the newest revision of
each load or table. The original tables are revision 0 and are never
rewritten. One writer per store is assumed; rows that are computed from a
store are written to a run folder first and read back before they are
appended, so an append never reads the path it writes.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.sizing import broadcast_if_small
from quayside.operators.ledger import latest_revision
from quayside.sources.tables import LEDGER_SCHEMA, REGISTRY_SCHEMA

# Ledger rows as stored: the registered columns, the revision and the partition
# label a dispatched load is written to.
STORED_LEDGER_SCHEMA = T.StructType(
    list(LEDGER_SCHEMA.fields)
    + [T.StructField("revision", T.IntegerType()), T.StructField("output_snapshot", T.StringType())]
)
# Largest number of load ids broadcast to find their rows in the ledger.
MAX_BROADCAST_LOADS = 500_000
STORED_REGISTRY_SCHEMA = T.StructType(list(REGISTRY_SCHEMA.fields) + [T.StructField("revision", T.IntegerType())])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint root for one run's written tables."""
    return os.path.join(checkpoint_root(spark), "quayside", f"{label}-{uuid.uuid4().hex}")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` completely; a stopped write leaves a folder too."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def complete_parts(spark: SparkSession, folder: str) -> list[str]:
    """Names of the completely written tables in ``folder``, sorted; hidden names are passed over."""
    if not path_exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = sorted(status.getPath().getName() for status in listed)
    return [name for name in names if not name.startswith(("_", ".")) and is_written(spark, os.path.join(folder, name))]


def write_and_reread(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return a scan of it: lineage is cut and the
    result is computed once however many times it is used."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _next_revision(spark: SparkSession, path: str, schema: T.StructType) -> int:
    """One more than the highest revision appended at ``path`` (1 for the first append)."""
    if not path_exists(spark, path):
        return 1
    top = spark.read.schema(schema).parquet(path).agg(F.max("revision")).first()[0]
    return (top or 0) + 1


def _as_stored(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = []
    for f in schema.fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


class LedgerStore:
    """The load ledger: the original rows plus appended revisions.

    ``base``: the original ledger (revision 0), or None to start empty.
    ``root``: folder for appended rows and compacted generations.

    ``compact`` folds every revision into a new base generation under
    ``root``; later appends go to a folder of their own, revision numbers
    continue past the base, and a store opened on the same ``root`` (after a
    restart) picks up the newest complete generation.
    """

    def __init__(self, spark: SparkSession, base: DataFrame | None, root: str):
        self.spark = spark
        self.base = base
        self.root = root
        self.generation = 0
        self.appended_path = os.path.join(root, "ledger_revisions")
        latest = self._latest_generation()
        if latest is not None:
            self._use_generation(latest)

    def _generation_path(self, n: int) -> str:
        return os.path.join(self.root, "ledger_generations", f"generation={n:06d}")

    def _latest_generation(self) -> int | None:
        folder = os.path.join(self.root, "ledger_generations")
        if not path_exists(self.spark, folder):
            return None
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(folder)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        done = []
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("generation=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(int(name.split("=", 1)[1]))
        return max(done) if done else None

    def _use_generation(self, n: int) -> None:
        self.generation = n
        self.base = self.spark.read.schema(STORED_LEDGER_SCHEMA).parquet(self._generation_path(n))
        self.appended_path = os.path.join(self.root, f"ledger_revisions_after_{n:06d}")

    def _appended(self) -> DataFrame | None:
        if not path_exists(self.spark, self.appended_path):
            return None
        return self.spark.read.schema(STORED_LEDGER_SCHEMA).parquet(self.appended_path)

    def _stored_base(self) -> DataFrame | None:
        if self.base is None:
            return None
        if self.generation:
            return self.base
        return _as_stored(self.base.withColumn("revision", F.lit(0)), STORED_LEDGER_SCHEMA)

    def all_rows(self) -> DataFrame:
        """Every stored row, all revisions since the last compaction."""
        parts = [p for p in (self._stored_base(), self._appended()) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], STORED_LEDGER_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def current(self, loads: DataFrame | None = None) -> DataFrame:
        """Each load's newest revision, or only that of the loads whose ``load_id`` is in ``loads``.

        The other loads' rows are then dropped before revisions are compared, so they aren't shuffled."""
        rows = self.all_rows()
        if loads is not None:
            wanted = broadcast_if_small(loads.select("load_id"), max_rows=MAX_BROADCAST_LOADS, selection_only=False)
            rows = rows.join(wanted, "load_id", "left_semi")
        return rows if self._appended() is None else latest_revision(rows)

    def newest_revision(self) -> int:
        """The highest revision stored, 0 for the original rows alone."""
        revision = _next_revision(self.spark, self.appended_path, STORED_LEDGER_SCHEMA) - 1
        if self.generation:
            revision = max(revision, self.base.agg(F.max("revision")).first()[0] or 0)
        return revision

    def append(self, rows: DataFrame) -> None:
        """Append rows (registered loads or status revisions) under the next revision."""
        stamped = rows.withColumn("revision", F.lit(self.newest_revision() + 1))
        _as_stored(stamped, STORED_LEDGER_SCHEMA).write.mode("append").parquet(self.appended_path)

    def compact(self) -> None:
        """Write each load's newest revision as the next base generation and
        continue from it. A generation counts only once its write committed."""
        n = self.generation + 1
        self.current().write.mode("overwrite").parquet(self._generation_path(n))
        self._use_generation(n)


class RegistryStore:
    """The table registry: the original rows plus appended snapshot advances."""

    def __init__(self, spark: SparkSession, base: DataFrame, root: str):
        self.spark = spark
        self.base = base
        self.root = root
        self.appended_path = os.path.join(root, "registry_revisions")

    def current(self) -> DataFrame:
        base = _as_stored(self.base.withColumn("revision", F.lit(0)), STORED_REGISTRY_SCHEMA)
        if not path_exists(self.spark, self.appended_path):
            return base.drop("revision")
        appended = self.spark.read.schema(STORED_REGISTRY_SCHEMA).parquet(self.appended_path)
        cols = [c for c in STORED_REGISTRY_SCHEMA.fieldNames() if c not in ("table_id", "revision")]
        newest = base.unionByName(appended).groupBy("table_id").agg(
            F.max(F.struct("revision", *cols)).alias("_r")
        )
        return newest.select("table_id", *[F.col(f"_r.{c}").alias(c) for c in cols])

    def append(self, rows: DataFrame) -> None:
        """Append changed registry rows under the next revision."""
        stamped = rows.withColumn("revision", F.lit(_next_revision(self.spark, self.appended_path, STORED_REGISTRY_SCHEMA)))
        _as_stored(stamped, STORED_REGISTRY_SCHEMA).write.mode("append").parquet(self.appended_path)
