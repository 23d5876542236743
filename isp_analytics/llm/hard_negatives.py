"""Hard negatives: vectors of another label that are almost as near to an anchor as those of its own.

Every vector is cut into segments, and each segment is described by its mean and its deviation from it.  The means of two
vectors multiply to the middle of a range that holds their score (the inner product), and their deviations to its half width.
Pairs whose range misses the wanted scores are left out, those that remain get finer segments, and what is left
after the finest ones is scored exactly.  As better partners are found, the wanted range narrows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isp_analytics.llm.common import saved

#: Segments of a vector, from coarse to fine.
SEGMENTS = (4, 16)

#: Components are multiplied by this and rounded down, so that scores are whole numbers and the same on every machine.
SCALE = 256

#: Vectors in a block of the table, anchors that visit it together, and vectors and anchors that are compared at once.
BLOCK_VECTORS, BLOCK_ANCHORS, TILE_VECTORS, TILE_ANCHORS = 16_384, 8_192, 1_024, 256

_PAIR = "anchor_id long, positive_id long, vec_id long, score long"


class Summarised:
    """Vectors with the scaled means and deviations of their segments."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.levels = vectors, []
        for segments in SEGMENTS:
            size = -(-vectors.shape[1] // segments) or 1
            padded = np.pad(vectors, ((0, 0), (0, size * segments - vectors.shape[1])))
            parts = padded.reshape(len(vectors), segments, size)
            means, deviations = parts.mean(axis=2), parts.std(axis=2)
            # A millionth more covers what rounding may take off.
            self.levels.append((means * size**0.5, (deviations + 1e-6 * (np.abs(means) + deviations)) * size**0.5))

    def part(self, rows) -> Summarised:
        chosen = object.__new__(Summarised)
        chosen.vectors, chosen.levels = self.vectors[rows], [(means[rows], deviations[rows]) for means, deviations in self.levels]
        return chosen


def scores_within(
    anchors: Summarised, vectors: Summarised, wanted: np.ndarray, least: np.ndarray, most: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the vectors that may matter and their scores (anchor, vector); -inf for pairs that don't.

    ``wanted`` (anchor, vector) marks the pairs asked for; of these, only scores from ``least`` to ``most`` of the anchor matter.
    """
    left = np.arange(len(vectors.vectors))
    for level, (means, deviations) in enumerate(anchors.levels):
        keep = wanted.any(axis=0)
        left, wanted = left[keep], wanted[:, keep]
        other_means, other_deviations = vectors.levels[level]
        middle, half = means @ other_means[left].T, deviations @ other_deviations[left].T
        wanted = wanted & (middle + half >= least[:, None]) & (middle - half <= most[:, None])
    keep = wanted.any(axis=0)
    left, wanted = left[keep], wanted[:, keep]
    return left, np.where(wanted, anchors.vectors @ vectors.vectors[left].T, -np.inf)


class Best:
    """The highest scores within a range for each of several rows, found in any order; equal scores go by the smaller id."""

    def __init__(self, least: np.ndarray, most: np.ndarray, count: int):
        self.least, self.most = least, most
        self.scores = np.full((len(least), count), -np.inf)
        self.ids = np.full((len(least), count), np.iinfo(np.int64).max)

    @property
    def floor(self) -> np.ndarray:
        """Scores below this no longer matter."""
        return np.maximum(self.least, self.scores[:, -1])

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        row, column = np.nonzero((scores >= self.floor[:, None]) & (scores <= self.most[:, None]) & (scores > -np.inf))
        count = self.scores.shape[1]
        rows, old = np.unique(row), np.isin(np.arange(len(self.least)), row)
        owner = np.concatenate([np.repeat(rows, count), row])
        score = np.concatenate([self.scores[old].ravel(), scores[row, column]])
        found = np.concatenate([self.ids[old].ravel(), ids[column]])
        order = np.lexsort((found, -score, owner))
        owner, score, found = owner[order], score[order], found[order]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        first = place < count
        self.scores[owner[first], place[first]], self.ids[owner[first], place[first]] = score[first], found[first]


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors of ``size`` components, scaled and rounded down, as doubles."""
    flat = column.combine_chunks().flatten() if len(column) else pa.array([], pa.float64())
    return np.floor(SCALE * flat.to_numpy(zero_copy_only=False).astype(np.float64)).reshape(len(column), size)


def _search(positives: int, negatives: int, least: int, most: int):
    """Best partners of a block of anchors in a block of vectors.

    Anchors without ``positive_ids`` ask for vectors of their own label, the others for those of other labels, once per positive.
    """

    def run(key: tuple, anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "positive_id": [], "vec_id": [], "score": []}
        size = key[0].as_py()
        ids, labels = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
        rows = Summarised(_matrix(vectors["embedding"], size))
        asked = Summarised(_matrix(anchors["embedding"], size))
        for start in range(0, len(anchors), TILE_ANCHORS):
            tile = anchors.slice(start, TILE_ANCHORS)
            here = asked.part(slice(start, start + TILE_ANCHORS))
            own, label = tile["vec_id"].to_numpy(), tile["label"].to_numpy()
            partners = [list(zip(a or [], b or [])) for a, b in zip(tile["positive_ids"].to_pylist(), tile["positive_scores"].to_pylist())]
            mining = any(partners)
            places = max(map(len, partners)) if mining else 1
            ask = []
            for place in range(places):
                score = np.array([row[place][1] if place < len(row) else np.nan for row in partners]) if mining else None
                # In hundredths of the positive's score; an absent positive has an empty range.
                low = np.nan_to_num(np.ceil(score * least / 100), nan=np.inf) if mining else np.full(len(tile), -np.inf)
                high = np.nan_to_num(np.floor(score * most / 100), nan=-np.inf) if mining else np.full(len(tile), np.inf)
                ask.append(Best(low, high, negatives if mining else positives))
            for first in range(0, len(ids), TILE_VECTORS):
                part = slice(first, first + TILE_VECTORS)
                same = label[:, None] == labels[None, part]
                wanted = ~same if mining else same & (own[:, None] != ids[None, part])
                low = np.min([best.floor for best in ask], axis=0)
                high = np.max([best.most for best in ask], axis=0)
                left, scores = scores_within(here, rows.part(part), wanted, low, high)
                for best in ask:
                    best.add(scores, ids[part][left])
            for place, best in enumerate(ask):
                row, column = np.nonzero(best.scores > -np.inf)
                found["anchor_id"].append(own[row])
                found["positive_id"].append(np.array([partners[n][place][0] if mining else 0 for n in row], np.int64))
                found["vec_id"].append(best.ids[row, column])
                found["score"].append(best.scores[row, column].astype(np.int64))
        return pa.table({name: np.concatenate([np.empty(0, np.int64), *parts]) for name, parts in found.items()})

    return run


def hard_negatives(
    table: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """Hard negatives for each row of ``anchors`` and each of its ``positives`` best partners of the same label in ``table``.

    Both have ``vec_id``, ``embedding`` and ``label`` (others are ignored, whatever their names).  A pair's score is the inner product of the vectors, each
    component multiplied by 256 and rounded down.  The result has up to ``negatives`` rows for each anchor and positive, those of other
    labels with the highest scores from ``least`` to ``most`` hundredths of the positive's: ``anchor_id, positive_id, rank`` from 1,
    ``negative_id, positive_score, negative_score``.  Equal scores go by the smaller id.  Rows with a null id or label, or with a vector
    that is null or holds null or non-finite components, take no part; vectors of different sizes never meet.  Rows repeated under
    one id count once, the smallest by label and vector.  An anchor is no partner of its own id.  Empty tables give an empty result.  Scores
    are exact below 2**53.

    Every block of anchors visits every block of the table; both have a bounded size.
    """

    def usable(rows: DataFrame) -> DataFrame:
        broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        whole = rows.select("vec_id", "label", "embedding").where("vec_id is not null and label is not null and embedding is not null")
        once = whole.where(~broken).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
        return saved(once.select("vec_id", F.col("row.label").cast("long").alias("label"), "row.embedding"), "hard-negatives")

    vectors, asking = usable(table), usable(anchors)
    blocks, parts = -(-vectors.count() // BLOCK_VECTORS) or 1, -(-asking.count() // BLOCK_ANCHORS) or 1
    spread = F.xxhash64("vec_id", F.lit(1))

    def dealt(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        visits = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return rows.select("*", F.size("embedding").alias("size"), F.pmod(spread, F.lit(count)).cast("int").alias(own), visits.alias(other))

    def best(rows: DataFrame, count: int) -> DataFrame:
        asked = dealt(rows, "part", parts, "block", blocks).groupBy("size", "block", "part")
        stored = dealt(vectors, "block", blocks, "part", parts).groupBy("size", "block", "part")
        found = asked.cogroup(stored).applyInArrow(_search(positives, negatives, least, most), _PAIR)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return saved(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count), "hard-negatives")

    none = F.lit(None).cast("array<bigint>")
    near = best(asking.select("*", none.alias("positive_ids"), none.alias("positive_scores")), positives)
    near = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    lists = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("near"))
    far = best(
        asking.join(lists, "vec_id").select(
            "vec_id", "label", "embedding", F.col("near.positive_id").alias("positive_ids"), F.col("near.positive_score").alias("positive_scores")
        ),
        negatives,
    )
    return far.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
