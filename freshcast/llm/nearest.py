"""Nearest vectors by inner product, found with a forest of random-projection trees.

Each tree splits the space at the middle between random pairs of vectors. A query walks all trees at
once: one priority queue holds the open branches of every tree, and the branch that the query is
closest to (or furthest inside) is followed next, until enough leaves are found. All vectors in
those leaves are then compared exactly, in double precision.

Vectors get one more component that makes them equally long, so that the largest inner product is
also the smallest angle. The trees are grown on a bounded sample; every vector is indexed.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from freshcast.session import new_run_dir


@dataclass(frozen=True)
class ForestSpec:
    """``sample_rows`` vectors grow ``trees`` trees down to ``leaf_rows`` of them; a query reads ``leaves`` leaves.

    ``block_rows`` bounds the vectors and the queries that are compared in one go.
    """

    trees: int = 4
    sample_rows: int = 8192
    leaf_rows: int = 512
    leaves: int = 20
    block_rows: int = 4096
    seed: int = 7


@dataclass(frozen=True)
class Forest:
    """Nodes of all trees: split direction and middle, and both children; a child below 0 is the leaf ``-child - 1``."""

    directions: np.ndarray
    middles: np.ndarray
    children: np.ndarray
    roots: list[int]

    @staticmethod
    def grow(sample: np.ndarray, spec: ForestSpec) -> Forest:
        rng = np.random.default_rng(spec.seed)
        directions, middles, children, roots, leaves = [], [], [], [], 0
        for _ in range(spec.trees):
            open_, root = [(np.arange(len(sample)), None, 0)], None
            while open_:
                rows, parent, side = open_.pop()
                node = None
                for _ in range(5 if len(rows) > spec.leaf_rows else 0):
                    a, b = sample[rng.choice(rows, 2, replace=False)]
                    along = sample[rows] @ (a - b)
                    middle = np.median(along)
                    if 0 < (along > middle).sum() < len(rows):
                        node = len(directions)
                        length = np.linalg.norm(a - b)
                        directions.append((a - b) / length)
                        middles.append(middle / length)
                        children.append([0, 0])
                        open_ += [(rows[along <= middle], node, 0), (rows[along > middle], node, 1)]
                        break
                if node is None:
                    leaves += 1
                    node = -leaves
                if parent is None:
                    root = node
                else:
                    children[parent][side] = node
            roots.append(root)
        width = sample.shape[1]
        return Forest(np.array(directions).reshape(-1, width), np.array(middles), np.array(children, dtype=np.int64).reshape(-1, 2), roots)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of every vector in every tree."""
        found = np.tile(np.array(self.roots), (len(vectors), 1))
        for tree in range(len(self.roots)):
            while (inner := np.flatnonzero(found[:, tree] >= 0)).size:
                node = found[inner, tree]
                side = np.einsum("nd,nd->n", vectors[inner], self.directions[node]) > self.middles[node]
                found[inner, tree] = self.children[node, side.astype(int)]
        return -found - 1

    def search(self, query: np.ndarray, leaves: int) -> list[int]:
        """The leaves a query comes to first when one queue orders the branches of all trees."""
        margins = (self.directions @ query - self.middles).tolist() if len(self.middles) else []
        children, queue, found = self.children.tolist(), [(-math.inf, root) for root in self.roots], []
        heapq.heapify(queue)
        while queue and len(found) < leaves:
            worst, node = heapq.heappop(queue)
            if node < 0:
                found.append(-node - 1)
            else:
                margin = margins[node]
                heapq.heappush(queue, (max(worst, margin), children[node][0]))
                heapq.heappush(queue, (max(worst, -margin), children[node][1]))
        return found


def usable(vector: Column) -> Column:
    """Whether a vector is neither missing nor zero and all its components are finite numbers."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _tagger(shared, longest: float, leaves: int | None):
    """A task function that pairs each vector with its leaf in every tree, or each query with the leaves to read."""

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = shared.value
        for batch in batches:
            if not len(batch):
                continue
            vectors = _matrix(batch.column(1))
            if leaves is None:
                left = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
                found = forest.leaves_of(np.column_stack([vectors, left])).tolist()
            else:
                found = [forest.search(np.append(v, 0.0), leaves) for v in vectors]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, type=pa.list_(pa.int64()))], names=["id", "vector", "leaves"])

    return tag


def _best_of_block(k: int):
    """Compares the queries and vectors that meet in a block and keeps each query's ``k`` largest products."""

    def compare(key: tuple, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(vectors):
            return pd.DataFrame({"query": [], "found": [], "score": []})
        vectors = vectors.sort_values("id", ignore_index=True)
        products = np.stack(queries["vector"].to_numpy()) @ np.stack(vectors["vector"].to_numpy()).T
        best = np.argsort(-products, axis=1, kind="stable")[:, :k]
        return pd.DataFrame({"query": np.repeat(queries["id"].to_numpy(), best.shape[1]), "found": vectors["id"].to_numpy()[best.ravel()],
                             "score": np.take_along_axis(products, best, axis=1).ravel()})

    return compare


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, spec: ForestSpec = ForestSpec(), id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of every row for which ``is_query`` holds: query_id, rank, ``id_col`` and score.

    Nearness is the inner product; equal products go to the smaller id. Vectors that are missing, zero
    or not finite, and rows without an id, take no part; all others must have one length. Equal vectors
    are indexed once, with their ``k + 1`` smallest ids, which are all that a result can need. Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    path = new_run_dir(spark, "nearest")
    rows = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
            .filter(F.col("id").isNotNull() & usable(F.col("vector"))))
    rows.dropDuplicates(["id"]).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    turn = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    (rows.select("id", "vector").withColumn("turn", turn).filter(F.col("turn") <= k + 1)
     .groupBy("vector").agg(F.min("id").alias("id"), F.array_sort(F.collect_list("id")).alias("ids")).write.parquet(f"{path}/distinct"))
    distinct = spark.read.parquet(f"{path}/distinct")
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    longest = distinct.agg(F.max(length)).first()[0] or 0.0
    sample = [np.array(r.vector) for r in distinct.orderBy(F.xxhash64("id"), "id").limit(spec.sample_rows).select("vector").collect()]
    sample = np.stack(sample) if sample else np.zeros((0, 1))
    sample = np.column_stack([sample, np.sqrt(np.maximum(longest ** 2 - (sample ** 2).sum(axis=1), 0))])
    shared = spark.sparkContext.broadcast(Forest.grow(sample, spec))

    schema = "id long, vector array<double>, leaves array<long>"
    tagged = distinct.select("id", "vector").mapInArrow(_tagger(shared, longest, None), schema).select("id", "vector", F.explode("leaves").alias("leaf"))
    asked = (rows.filter("is_query").select("id", "vector").mapInArrow(_tagger(shared, longest, spec.leaves), schema)
             .select("id", "vector", F.explode("leaves").alias("leaf")))
    blocks = lambda table, name: table.groupBy("leaf").agg(F.ceil(F.count("*") / spec.block_rows).cast("int").alias(name))
    split = blocks(tagged, "vector_blocks").join(blocks(asked, "query_blocks"), "leaf")
    block = lambda own: F.pmod(F.xxhash64("id"), F.col(own)).cast("int")
    every = lambda other: F.explode(F.sequence(F.lit(0), F.col(other) - 1))
    ours = asked.join(split, "leaf").select("id", "vector", "leaf", block("query_blocks").alias("q"), every("vector_blocks").alias("v"))
    theirs = tagged.join(split, "leaf").select("id", "vector", "leaf", block("vector_blocks").alias("v"), every("query_blocks").alias("q"))
    keys = ["leaf", "q", "v"]
    pairs = ours.groupBy(keys).cogroup(theirs.groupBy(keys)).applyInPandas(_best_of_block(k + 1), "query long, found long, score double")
    best = pairs.groupBy("query", "found").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    near = best.withColumn("turn", F.row_number().over(order)).filter(F.col("turn") <= k + 1).join(distinct.select(F.col("id").alias("found"), "ids"), "found")
    others = near.select("query", "score", F.explode("ids").alias("other")).filter("query <> other")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "other"))
    return (others.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", F.col("other").alias(id_col), "score"))
