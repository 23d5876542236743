"""Approximate nearest neighbours from the order in which vectors see a set of pivots.

Each vector is represented by its pivots from nearest to farthest.  A block of the index holds an inverted
file per pivot with the place that the pivot takes in each vector's order.  A query adds up, file by
file, how far its own places are from the stored ones (the footrule distance), and only the vectors with
the smallest sums are compared with it by cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isp_analytics.llm.common import saved
from isp_analytics.llm.vectors import matrix, unit_rows, usable_vectors

#: Pivots, a sample of the indexed vectors of this fixed size.
PIVOTS = 256

#: Vectors in a block of the index, queries that visit it together, and vectors of a block that are reranked for a query.
BLOCK_VECTORS, BLOCK_QUERIES, RERANKED = 2_048, 1_024, 512


def pivot_places(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Inverted files: for each pivot (row), the place it takes in the order of each vector (column)."""
    order = np.argsort(-(unit_rows(vectors) @ pivots.T), axis=1, kind="stable")
    places = np.empty(order.shape, np.int16)
    np.put_along_axis(places, order, np.arange(len(pivots), dtype=np.int16)[None, :], 1)
    return np.ascontiguousarray(places.T)


def _search(pivots: np.ndarray, neighbours: int):
    def run(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(index) and len(queries):
            index = index.sort_values("vec_id", kind="stable")
            ids, vectors, asked = index["vec_id"].to_numpy(), matrix(index["embedding"]), matrix(queries["embedding"])
            files, places = pivot_places(vectors, pivots), pivot_places(asked, pivots)
            norms = np.sqrt((vectors * vectors).sum(axis=1))
            for n, query in enumerate(queries["vec_id"]):
                footrule = np.abs(files - places[:, n, None]).sum(axis=0, dtype=np.int64)
                # Equal sums go by id: the rows are in that order.
                ranked = footrule * len(ids) + np.arange(len(ids))
                ranked = ranked[ids != query]
                near = np.partition(ranked, RERANKED)[:RERANKED] if len(ranked) > RERANKED else ranked
                near = near % len(ids)
                length = np.sqrt((asked[n] * asked[n]).sum())
                scores = (vectors[near] * asked[n]).sum(axis=1) / (norms[near] * length)
                best = np.lexsort((ids[near], -scores))[:neighbours]
                rows += [(query, ids[near[m]], scores[m]) for m in best]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(table: DataFrame, queries: DataFrame, neighbours: int = 5) -> DataFrame:
    """The ``neighbours`` rows of ``table`` found nearest by cosine to each row of ``queries``.

    Both have ``vec_id`` and ``embedding`` (others ignored).  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    cosine in double precision; ties go to the smaller id.  A row is no neighbour of its own id.  Vectors that are
    null, zero or hold null or non-finite components take no part.  Rows repeated under one id count once, with the best score.

    Every block of queries visits every block of the index; both have a bounded size.
    """
    index, asked = saved(usable_vectors(table), "permutation-index"), saved(usable_vectors(queries), "permutation-index")
    blocks, parts = -(-index.count() // BLOCK_VECTORS) or 1, -(-asked.count() // BLOCK_QUERIES) or 1
    # A fixed number of rows, whatever the size of the table.
    sample = index.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).select("embedding").toPandas()
    pivots = unit_rows(matrix(sample["embedding"])) if len(sample) else np.empty((0, 0))

    def each(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    spread = F.xxhash64("vec_id", F.lit(1))
    posted = index.select("*", F.pmod(spread, F.lit(blocks)).cast("int").alias("block"), each(parts).alias("part"))
    visits = asked.select("*", F.pmod(spread, F.lit(parts)).cast("int").alias("part"), each(blocks).alias("block"))
    found = (
        posted.groupBy("block", "part")
        .cogroup(visits.groupBy("block", "part"))
        .applyInPandas(_search(pivots, neighbours), "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")
