"""Nearest neighbours of vectors by a forest of hash prefixes.

Each vector has one long string of bits per tree, a bit for the side of a random plane it lies
on. A tree is the sorted array of these strings. A query goes down every tree to the strings
that share its longest prefix, and then up all trees together, one bit at a time, until the
prefixes left cover enough vectors. Those are compared exactly.

Vectors are indexed in blocks of bounded size, each a forest of its own; every query searches
all blocks, and the nearest of all blocks win. A block holds rows by the hash of their id, so
neither a crowded region nor many equal vectors can overload one.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

TREES = 16
DEPTH = 24                # bits of a hash string
REACH = 1.5               # vectors to cover, counted in every tree, as a share of the block
BLOCK = 16_384            # vectors of a block
QUERIES = 16_384          # queries searched at once

FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """True for vectors with finite numbers only and at least one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search(neighbours: int):
    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if index.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        rows, asked = (np.stack(f["vector"].to_numpy()).astype(np.float64) for f in (index, queries))
        ids, n = index["vec_id"].to_numpy(), len(index)
        planes = np.random.default_rng(7).standard_normal((TREES, rows.shape[1], DEPTH))
        powers = 1 << np.arange(DEPTH - 1, -1, -1)
        order, strings, wanted = [], [], []
        for tree in planes:
            side = rows @ tree
            middle = np.median(side, axis=0)
            code = (side > middle) @ powers
            order.append(np.argsort(code, kind="stable"))
            strings.append(code[order[-1]])
            wanted.append((asked @ tree > middle) @ powers)
        # From the longest prefix up: the first length at which all trees together cover enough.
        enough = max(REACH * n, TREES * (neighbours + 1))
        low, high = np.zeros((2, TREES, len(asked)), np.int64)
        searching = np.ones(len(asked), bool)
        for free in range(DEPTH + 1):
            for t in range(TREES):
                prefix = wanted[t][searching] >> free
                low[t, searching] = np.searchsorted(strings[t], prefix << free)
                high[t, searching] = np.searchsorted(strings[t], (prefix + 1) << free)
            searching &= (high - low).sum(axis=0) < enough
            if not searching.any():
                break
        found = []
        for q, query_id in enumerate(queries["vec_id"].tolist()):
            near = np.zeros(n, bool)
            for t in range(TREES):
                near[order[t][low[t, q]:high[t, q]]] = True
            near = np.flatnonzero(near & (ids != query_id))
            score = np.sqrt(((rows[near] - asked[q]) ** 2).sum(axis=1))
            best = np.lexsort((ids[near], score))[:neighbours]
            found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": score[best]}))
        return pd.concat(found)
    return search


def nearest(vectors: DataFrame, queries: DataFrame, neighbours: int = 10) -> DataFrame:
    """The ``neighbours`` nearest vectors found for each query, by Euclidean distance.

    Both tables have ``vec_id`` (long, unique) and ``vector`` (array of numbers); further columns
    are ignored. Returns query_id, rank (from 1), vec_id and score, ties in the order of vec_id.
    A query's own row is no candidate. Vectors that are null, zero or hold a null or non-finite
    number take no part, and only vectors of equal length are compared.
    """
    vectors, queries = (f.select("vec_id", F.col("vector").cast("array<double>").alias("vector"),
                                 F.size("vector").alias("width"))
                        .where(F.col("vec_id").isNotNull() & usable(F.col("vector"))) for f in (vectors, queries))
    blocks = max(1, ceil(vectors.count() / BLOCK))
    parts = max(1, ceil(queries.count() / QUERIES))
    spread = F.xxhash64("vec_id")
    index = (vectors.withColumn("block", F.pmod(spread, F.lit(blocks)))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))
    asked = (queries.withColumn("part", F.pmod(spread, F.lit(parts)).cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))
    keys = ["width", "block", "part"]
    found = index.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(_search(neighbours), FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector among all others."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))
