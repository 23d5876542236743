"""Near-duplicate embeddings through spherical caps around the words of a random product code.

The space is turned at random and cut into two halves, each with its own random code words.  A pair of
words is a direction, and a cap is the region around one.  Each vector belongs to the caps of all directions that
exceed its threshold, which is set so that there are equally many for all, and more in a larger code.  Because the nearness to a direction is the sum over
its halves, these are decoded from two short sorted lists instead of trying all pairs of words.  Similar vectors
share a cap almost surely, others hardly ever; what shares a cap is compared on the vectors themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isp_analytics.llm.common import saved
from isp_analytics.llm.components import connected_components
from isp_analytics.llm.linking import shared_keys, smallest_linked
from isp_analytics.llm.vectors import matrix, unit_rows, usable_vectors

#: Caps that hold each vector with up to so many words in each half of the code.  With more words they grow by this power of their
#: number, because similar vectors share a smaller part of their caps the more directions there are.
CAPS, FEW_WORDS, CAPS_GROWTH = 64, 1_600, 0.3

#: There are this many directions for each vector, so that a cap holds few by chance, up to a number of words that tasks can hold.
DIRECTIONS, MOST_WORDS = 200, 16_384

#: Vectors that are compared at once, with themselves or with as many others.  Small caps are put together
#: in bins of about half that size, a large one is cut into blocks.
BLOCK_VECTORS = 256

#: Vectors that are decoded at once.
BATCH_VECTORS = 500


class ProductCode:
    """Random code for vectors of one dimension; the same in every task."""

    def __init__(self, dimensions: int, words: int):
        random = np.random.default_rng(dimensions)
        self.turn = np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0]
        self.cut = (dimensions + 1) // 2
        self.held = held = max(CAPS, math.ceil(CAPS * (words / FEW_WORDS) ** CAPS_GROWTH))
        self.halves = [unit_rows(random.standard_normal((words, size))) for size in (self.cut, dimensions - self.cut) if size]
        # With sorted lists, the pair of the m-th and n-th word has m * n - 1 pairs before it that are as good.
        self.ranks = np.array([(m, n) for m in range(min(held, words)) for n in range(min(held // (m + 1), words))]).T

    def caps(self, vectors: np.ndarray) -> np.ndarray:
        """Numbers of the caps that hold each of the unit ``vectors``, in ascending order."""
        turned = vectors @ self.turn
        if len(self.halves) == 1:
            return np.argmax(turned @ self.halves[0].T, axis=1)[:, None]
        sums, numbers = 0.0, 0
        for part, words, rank in zip((turned[:, : self.cut], turned[:, self.cut :]), self.halves, self.ranks):
            nearness = part @ words.T
            most = min(self.held, len(words))
            best = np.argpartition(-nearness, most - 1, axis=1)[:, :most]
            values = np.take_along_axis(nearness, best, 1)
            order = np.argsort(-values, axis=1, kind="stable")
            sums = sums + np.take_along_axis(values, order, 1)[:, rank]
            numbers = numbers * len(words) + np.take_along_axis(best, order, 1)[:, rank]
        nearest = np.argpartition(-sums, self.held - 1, axis=1)[:, : self.held]
        return np.sort(np.take_along_axis(numbers, nearest, 1), axis=1)


def _capped(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codes: dict[int, ProductCode] = {}
        for batch in batches:
            for start in range(0, len(batch), BATCH_VECTORS):
                part = batch.iloc[start : start + BATCH_VECTORS]
                for size, rows in part.groupby(part["embedding"].map(len)):
                    code = codes.setdefault(size, ProductCode(size, words))
                    # Vectors of different dimensions never meet.
                    caps = code.caps(unit_rows(matrix(rows["embedding"]))) * 65_536 + size
                    yield rows.assign(caps=list(caps))

    return run


def _compared(similarity: float):
    """Links within a bin of caps, or between two blocks of a large one.

    A pair that shares several bins is counted in the first of them only.
    """

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        here, low, high = key
        vectors = unit_rows(matrix(rows["embedding"]))
        block = rows["block"].to_numpy()
        linked = vectors @ vectors.T >= similarity
        np.fill_diagonal(linked, False)
        if low != high:
            linked &= block[:, None] != block[None, :]
        keep = np.flatnonzero(linked.any(axis=1))
        linked, rows = linked[np.ix_(keep, keep)], rows.iloc[keep]
        earlier = [bins[: np.searchsorted(bins, here)] for bins in rows["bins"]]
        names, column = np.unique(np.concatenate([np.empty(0, np.int64), *earlier]), return_inverse=True)
        holds = np.zeros((len(rows), len(names)), np.float32)
        holds[np.repeat(np.arange(len(rows)), [len(bins) for bins in earlier]), column] = 1
        counted = linked & (holds @ holds.T == 0)
        items = rows["item"].to_numpy()
        root = smallest_linked(linked, items)
        return pd.DataFrame({"item": items, "links": counted @ rows["copies"].to_numpy(), "root": root})

    return run


def near_duplicate_vectors(table: DataFrame, similarity: float = 0.9) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``table`` (``vec_id``, ``embedding``, others ignored).

    Two vectors are linked if their cosine in double precision is at least ``similarity``; ``n_links`` counts the
    other ids linked directly, ``component_id`` is the smallest id that links lead to, and ``kept`` marks it.  Vectors that are
    null, zero or hold null or non-finite components have no links.  Equal vectors are compared as one.  A pair at a cosine of
    0.9 is missed in about one case of a thousand, however large the table is, more similar ones hardly ever.
    """
    usable = saved(usable_vectors(table), "cap-filters")
    classes = saved(
        usable.groupBy("embedding").agg(F.min("vec_id").alias("item"), F.count_distinct("vec_id").alias("copies")), "cap-filters"
    )
    words = min(MOST_WORDS, max(CAPS, math.isqrt(DIRECTIONS * classes.count())))
    capped = classes.select("embedding", "item").mapInPandas(_capped(words), "embedding array<float>, item long, caps array<long>")
    postings = shared_keys(capped.select(F.explode("caps").alias("key"), F.lit(0).cast("long").alias("size"), "item"))

    bins = 2 * postings.count() // BLOCK_VECTORS + 1
    members = saved(postings.select(F.pmod("key", F.lit(bins)).alias("bin"), "item").distinct(), "cap-filters")
    described = members.groupBy("item").agg(F.sort_array(F.collect_set("bin")).alias("bins")).join(classes, "item")
    sizes = members.groupBy("bin").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("item"), F.col("blocks")).cast("int")
    dealt = members.join(saved(sizes, "cap-filters"), "bin").select("bin", "item", own.alias("block"), "blocks")
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("bin", "item", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = saved(
        dealt.join(saved(described, "cap-filters"), "item")
        .groupBy("bin", "low", "high")
        .applyInPandas(_compared(similarity), "item long, links long, root long"),
        "cap-filters",
    )
    counts = saved(found.groupBy("item").agg(F.sum("links").alias("links")), "cap-filters")
    parts = connected_components(found, "item", "root")

    described = classes.join(counts, "item", "left").join(parts, F.col("item") == F.col("node"), "left")
    described = described.select(
        F.col("embedding").alias("_embedding"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "item").alias("component_id"),
    )
    rows = table.select("vec_id", "embedding").join(
        saved(described, "cap-filters"), F.col("embedding") == F.col("_embedding"), "left"
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
