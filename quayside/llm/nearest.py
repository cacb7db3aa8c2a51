"""Approximate nearest neighbours by inner product, over stable random projections.

Vectors get one more component that gives all the same length, so the largest inner
product is the smallest distance. A Gaussian projection to eight dimensions turns a
distance d into one whose square is distributed as d² times a chi-squared variable.
A kd-tree over the projected vectors serves them by projected distance; each is
checked on the original vectors, and a search ends once a vector as near as the k-th
found would, with the chosen certainty, have been served already.

The upper tree cuts the projected space into cells, fitted on a bounded sample; each
cell holds lower trees of bounded size, so a cell full of equal vectors is spread over
several tasks; where many queries meet in a cell, they are dealt out in blocks. A query
first searches the cell it lies in, and then those that the stopping test, with the
distance found there, can't rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.sinks.stores import new_run_folder, write_and_reread

DIMENSIONS = 8
LEAF_ROWS = 512
SAMPLE_ROWS = 20_000
MOST_CELLS = 4096


def chi_square_quantile(certainty: float, freedom: int = DIMENSIONS) -> float:
    """The value that a chi-squared variable of an even number of degrees stays below with ``certainty``."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if 1 - above < certainty else (low, x)
    return high


def _cut(points: np.ndarray, rows: np.ndarray, parts: int) -> list[np.ndarray]:
    """Rows of the leaves of a kd-tree: cut at the median of the widest dimension."""
    if parts < 2 or len(rows) < 2:
        return [rows]
    own = points[rows]
    order = rows[np.argsort(own[:, np.ptp(own, axis=0).argmax()], kind="stable")]
    half = len(order) // 2
    return _cut(points, order[:half], parts // 2) + _cut(points, order[half:], parts - parts // 2)


def _box_distance(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of each point from each box."""
    outside = np.maximum(low[None] - points[:, None], 0) + np.maximum(points[:, None] - high[None], 0)
    return (outside**2).sum(axis=2)


@dataclass
class Space:
    """The shared length of the lengthened vectors, the projection, and the cells' centres."""

    length: float
    projection: np.ndarray
    centres: np.ndarray

    def lengthened(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(axis=1), 0))
        return np.concatenate((vectors, rest[:, None]), axis=1)

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.lengthened(vectors) @ self.projection

    def as_query(self, vectors: np.ndarray) -> np.ndarray:
        """Queries lengthened to the shared length, which doesn't change their order of candidates."""
        scaled = vectors * (self.length / np.linalg.norm(vectors, axis=1, keepdims=True))
        return np.concatenate((scaled, np.zeros((len(vectors), 1))), axis=1)

    def cell(self, projected: np.ndarray) -> np.ndarray:
        out = np.empty(len(projected), np.int32)
        for at in range(0, len(projected), 4096):
            part = projected[at : at + 4096]
            out[at : at + 4096] = ((self.centres**2).sum(axis=1) - 2 * part @ self.centres.T).argmin(axis=1)
        return out


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _search(vectors: pd.DataFrame, queries: pd.DataFrame, space: Space, k: int, stop: float) -> pd.DataFrame:
    """The ``k`` nearest rows found for each query among ``vectors``, those within its ``bound`` if it has one."""
    ids, original = vectors["vec_id"].to_numpy(), _matrix(vectors["embedding"])
    points = space.project(original)
    leaves = _cut(points, np.arange(len(ids)), -(-len(ids) // LEAF_ROWS))
    low, high = (np.array([f(points[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max))
    # In the order of the leaves, each leaf is a slice.
    ends = np.cumsum([len(leaf) for leaf in leaves])
    order = np.concatenate(leaves)
    ids, original = ids[order], original[order]
    wanted, vectors_of = queries["vec_id"].to_numpy(), _matrix(queries["embedding"])
    lengthened = space.as_query(vectors_of)
    projected = lengthened @ space.projection
    norms, out = np.linalg.norm(vectors_of, axis=1), []
    for at in range(0, len(wanted), 256):
        away = _box_distance(projected[at : at + 256], low, high)
        for row, order in enumerate(np.argsort(away, axis=1, kind="stable"), at):
            bound = queries["bound"].iloc[row]
            best_ids, best = np.empty(0, ids.dtype), np.empty(0)
            for leaf in order:
                if away[row - at, leaf] > stop * bound:
                    break
                rows = np.arange(ends[leaf] - len(leaves[leaf]), ends[leaf])
                if len(best) == k:
                    # A fast product, off by rounding alone, tells which rows can be among the k nearest.
                    rough = original[rows[0] : rows[-1] + 1] @ vectors_of[row]
                    rows = rows[rough >= best[-1] - 1e-9 * space.length * norms[row]]
                rows = rows[ids[rows] != wanted[row]]
                if not len(rows):
                    continue
                best_ids = np.concatenate((best_ids, ids[rows]))
                best = np.concatenate((best, (original[rows] * vectors_of[row]).sum(axis=1)))
                keep = np.lexsort((best_ids, -best))[:k]
                best_ids, best = best_ids[keep], best[keep]
                if len(best) == k:
                    # Squared distance of the k-th from the lengthened query.
                    bound = min(bound, max(0.0, 2 * space.length**2 - 2 * space.length / norms[row] * best[-1]))
            out.append(pd.DataFrame({"query_id": wanted[row], "vec_id": best_ids, "score": best}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def _usable(vectors: DataFrame) -> DataFrame:
    """One row for each id, without vectors that are null, zero or hold a null, infinite or missing number."""
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec_id").isNotNull() & sound & F.exists("embedding", lambda x: x != 0))
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def nearest_neighbours(
    vectors: DataFrame, every: int = 20, k: int = 20, certainty: float = 0.98, tree_rows: int = 20_000,
    block_queries: int = 50_000,
) -> DataFrame:
    """For each vector whose id is divisible by ``every``: the ``k`` others with the largest inner product.

    ``vectors`` has ``vec_id`` and ``embedding``, all of one dimension. Returns
    ``query_id, rank, vec_id, score``; equal scores go by the smaller id. ``certainty``
    is the chance, for each true neighbour, of not being missed by the stopping test.
    Vectors that are null, zero or hold a null or non-finite number take no part; of
    rows that repeat an id the smallest vector counts. Other columns are ignored. A task
    holds about ``tree_rows`` vectors and ``block_queries`` queries at a time.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "nearest")
    rows = write_and_reread(_usable(vectors), f"{folder}/vectors")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    total, longest, width = rows.agg(F.count("*"), F.max(length), F.max(F.size("embedding"))).first()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if not total:
        return spark.createDataFrame([], schema)
    projection = np.random.default_rng(0).standard_normal((width + 1, DIMENSIONS))
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toPandas()
    space = Space(longest, projection, np.zeros((1, DIMENSIONS)))
    points = space.project(_matrix(sample["embedding"]))
    cells = _cut(points, np.arange(len(points)), min(MOST_CELLS, -(-total // tree_rows)))
    space.centres = np.array([points[cell].mean(axis=0) for cell in cells])
    shared, stop = spark.sparkContext.broadcast(space), chi_square_quantile(certainty)

    @F.pandas_udf("cell int, point array<double>")
    def locate(embeddings: pd.Series) -> pd.DataFrame:
        projected = shared.value.project(_matrix(embeddings))
        return pd.DataFrame({"cell": shared.value.cell(projected), "point": list(projected)})

    located = write_and_reread(rows.select("vec_id", "embedding", locate("embedding").alias("at")), f"{folder}/cells")
    corners = [f(F.col("at.point")[i]).alias(f"{name}{i}") for name, f in (("low", F.min), ("high", F.max)) for i in range(DIMENSIONS)]
    boxes = located.groupBy("at.cell").agg(F.count("*").alias("n"), *corners).orderBy("cell").toPandas()
    low, high = (boxes[[f"{name}{i}" for i in range(DIMENSIONS)]].to_numpy() for name in ("low", "high"))
    numbers = boxes["cell"].to_numpy()
    trees = {int(c): -(-int(n) // tree_rows) for c, n in zip(numbers, boxes["n"])}
    count = F.create_map(*(F.lit(v) for item in trees.items() for v in item))[F.col("at.cell")]
    part = F.pmod(F.xxhash64("vec_id"), count).cast("int")
    trees_of = located.select(F.col("at.cell").alias("cell"), part.alias("part"), "vec_id", "embedding")
    queries = rows.where(F.col("vec_id") % every == 0)

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Queries without a bound go to the nearest cell, the others to all others that may hold a nearer vector."""
        space = shared.value
        for batch in batches:
            if batch.empty:
                continue
            away = _box_distance(space.as_query(_matrix(batch["embedding"])) @ space.projection, low, high)
            home, bound = away.argmin(axis=1), batch["bound"].to_numpy(float)
            first = np.isnan(bound)
            goes = np.where(first[:, None], False, away <= stop * bound[:, None])
            goes[np.arange(len(batch)), home] = first
            row, cell = np.nonzero(goes)
            parts = np.array([trees[int(c)] for c in numbers])[cell]
            row, cell = np.repeat(row, parts), np.repeat(cell, parts)
            part = np.concatenate([np.arange(p) for p in parts]) if len(parts) else parts
            sent = batch.iloc[row].assign(cell=numbers[cell], part=part)
            yield sent.fillna({"bound": np.inf})[["cell", "part", "vec_id", "embedding", "bound"]]

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if own.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _search(own, asked, shared.value, k, stop)

    def searched(asked: DataFrame, name: str) -> DataFrame:
        sent = asked.mapInPandas(route, "cell int, part int, vec_id bigint, embedding array<double>, bound double")
        # Every tree of a cell gets the same queries, so those of the first one tell how many.
        crowds = sent.where("part = 0").groupBy("cell").agg(F.ceil(F.count("*") / block_queries).alias("blocks"))
        crowds = F.broadcast(write_and_reread(crowds, f"{folder}/{name}"))  # at most MOST_CELLS rows
        blocks = F.sequence(F.lit(1).cast("bigint"), F.col("blocks"))
        trees = trees_of.join(crowds, "cell").withColumn("block", F.explode(blocks)).drop("blocks")
        dealt = sent.join(crowds, "cell").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks") + 1).drop("blocks")
        pairs = trees.groupBy("cell", "part", "block").cogroup(dealt.groupBy("cell", "part", "block"))
        return pairs.applyInPandas(search, "query_id bigint, vec_id bigint, score double")

    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = write_and_reread(searched(queries.withColumn("bound", F.lit(None).cast("double")), "first-blocks"), f"{folder}/first")
    kth = first.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), "score")
    nearest = F.greatest(F.lit(0.0), F.lit(2 * longest**2) - F.lit(2 * longest) / length * F.col("score"))
    bounded = queries.join(kth, "vec_id", "left").select("vec_id", "embedding", F.coalesce(nearest, F.lit(float("inf"))).alias("bound"))
    found = first.union(searched(bounded, "blocks")).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")
