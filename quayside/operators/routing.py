"""Route object keys to registered tables.

Safe routing (the default): a table owns a key when the key starts with
``incoming/{prefix}/`` (a full load) or ``incoming/{prefix}__cdc/`` (a change
file), byte-exact. Among several owners the longest prefix wins, then the
lowest ``table_id``. Soft-deleted tables own nothing unless asked.

Raw routing reproduces the original system: a table matches when the key
starts with ``incoming/{prefix}``, with no separator required, deleted tables
included, and the lowest ``table_id`` wins.

Both are equi-joins, not nested loops. Each key is expanded into the few
strings that could be a matching prefix (its directory prefixes for safe
routing; its prefixes of the lengths that occur in the registry for raw
routing) and joined to the registry on ``prefix``. The registry is broadcast
only after its size is checked, and the key side is never shuffled by table,
so a table receiving a third of all files does not concentrate work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.keys import CDC_SUFFIX, INCOMING_ROOT
from quayside.functions.sizing import broadcast_if_small

_ROOT_LEN = len(INCOMING_ROOT)


def active_tables(registry: DataFrame) -> DataFrame:
    """Registry rows that are not soft-deleted."""
    return registry.where(F.col("deleted_at").isNull())


def directories(path: F.Column) -> F.Column:
    """For every ``/`` in ``path``, what stands before it; the whole path if it has none."""
    parts = F.split(path, "/", -1)
    places = F.sequence(F.lit(1), F.greatest(F.size(parts) - 1, F.lit(1)))
    return F.transform(places, lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def _directory_candidates(key: F.Column) -> F.Column:
    """Candidate owners of a key: for every ``/`` after the root, the directory
    before it as a full-load candidate and, when that directory ends in
    ``__cdc``, its stem as a change candidate. An array of
    ``struct(_cand, _cdc)``; empty for keys outside the root or without a directory."""
    rest = F.substring(key, _ROOT_LEN + 1, 1 << 30)
    pairs = F.flatten(
        F.transform(
            directories(rest),
            lambda d: F.array(
                F.struct(d.alias("_cand"), F.lit(False).alias("_cdc")),
                F.when(
                    d.endswith(CDC_SUFFIX),
                    F.struct(
                        F.substring(d, F.lit(1), F.length(d) - F.lit(len(CDC_SUFFIX))).alias("_cand"),
                        F.lit(True).alias("_cdc"),
                    ),
                ),
            ),
        )
    )
    usable = key.startswith(INCOMING_ROOT) & rest.contains("/")
    return F.when(usable, F.array_distinct(F.filter(pairs, lambda c: c.isNotNull())))


def route_keys(
    keys: DataFrame,
    registry: DataFrame,
    key_col: str = "object_key",
    include_deleted: bool = False,
) -> DataFrame:
    """Safe routing of the distinct keys in ``keys``.

    Returns one row per distinct key: ``key_col, table_id, is_cdc``, both null
    when no table owns the key. One shuffle: keys are de-duplicated, expanded
    in place, matched against the broadcast registry and reduced on the same
    key, so the partitioning of the de-duplication is reused.
    """
    tables = registry if include_deleted else active_tables(registry)
    tables = broadcast_if_small(tables.select(F.col("prefix").alias("_prefix"), "table_id"))
    expanded = keys.select(key_col).distinct().select(
        key_col, F.explode_outer(_directory_candidates(F.col(key_col))).alias("_c")
    )
    matched = expanded.join(tables, F.col("_c._cand") == F.col("_prefix"), "left")
    best = matched.groupBy(key_col).agg(
        F.max(
            F.when(
                F.col("table_id").isNotNull(),
                F.struct(F.length("_prefix").alias("len"), (-F.col("table_id")).alias("neg_id"), F.col("_c._cdc").alias("cdc")),
            )
        ).alias("_b")
    )
    return best.select(
        key_col,
        (-F.col("_b.neg_id")).cast("int").alias("table_id"),
        F.col("_b.cdc").alias("is_cdc"),
    )


def route_keys_raw(
    keys: DataFrame,
    registry: DataFrame,
    key_col: str = "object_key",
) -> DataFrame:
    """Raw routing of the distinct keys in ``keys``: bare prefix match, deleted
    tables included, lowest ``table_id`` first; ``is_cdc`` when the key is under
    the winner's ``__cdc/`` directory.

    The prefix lengths present in the registry are collected to the driver; a
    registry prefix is at most 1,000 characters, so that list is bounded.
    """
    lengths = sorted(
        r[0]
        for r in registry.select(F.length("prefix").alias("n")).where(F.col("n").isNotNull()).distinct().collect()
    )
    tables = broadcast_if_small(registry.select(F.col("prefix").alias("_prefix"), "table_id"))
    key = F.col(key_col)
    rest = F.substring(key, _ROOT_LEN + 1, 1 << 30)
    cands = F.filter(
        F.array(*[F.when(F.length(rest) >= n, F.substring(rest, 1, n)) for n in lengths] or [F.lit(None).cast("string")]),
        lambda c: c.isNotNull(),
    )
    expanded = keys.select(key_col).distinct().select(
        key_col, F.explode_outer(F.when(key.startswith(INCOMING_ROOT), F.array_distinct(cands))).alias("_cand")
    )
    matched = expanded.join(tables, F.col("_cand") == F.col("_prefix"), "left")
    best = matched.groupBy(key_col).agg(
        F.min(F.when(F.col("table_id").isNotNull(), F.struct("table_id", "_prefix"))).alias("_b")
    )
    return best.select(
        key_col,
        F.col("_b.table_id").alias("table_id"),
        F.when(
            F.col("_b").isNotNull(),
            key.startswith(F.concat(F.lit(INCOMING_ROOT), F.col("_b._prefix"), F.lit(CDC_SUFFIX + "/"))),
        ).alias("is_cdc"),
    )


def unrouted(keys: DataFrame, registry: DataFrame, key_col: str = "object_key") -> DataFrame:
    """Distinct keys that no active table owns."""
    return route_keys(keys, registry, key_col).where(F.col("table_id").isNull()).select(key_col)
