"""Hard negatives against a comparison of all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from isp_analytics.llm import hard_negatives as mining
from isp_analytics.llm.hard_negatives import SEGMENTS, Summarised, hard_negatives, scores_within

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, size int"


def rows_of(seed: int, count: int) -> list[tuple]:
    chosen = np.random.default_rng(seed)
    data = chosen.standard_normal((count, 24)).astype(np.float32)
    data[5::9] = data[5]  # a large group of equal vectors
    return [(n, data[n].tolist(), int(chosen.integers(3)), "x", 1) for n in range(count)]


def expected(rows: list[tuple], step: int) -> list[tuple]:
    whole = {row[0]: ([int(np.floor(256 * np.float64(np.float32(x)))) for x in row[1]], row[2]) for row in rows}
    found = []
    for anchor in (n for n in whole if n % step == 0):
        score = {n: sum(a * b for a, b in zip(vector, whole[anchor][0])) for n, (vector, _) in whole.items()}
        ranked = sorted(whole, key=lambda n: (-score[n], n))
        for positive in [n for n in ranked if whole[n][1] == whole[anchor][1] and n != anchor][:5]:
            near = [n for n in ranked if whole[n][1] != whole[anchor][1] and 50 * score[positive] <= 100 * score[n] <= 95 * score[positive]]
            found += [(anchor, positive, place, n, score[positive], score[n]) for place, n in enumerate(near[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("tile", [1_024, 16])
def test_negatives_equal_a_comparison_of_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(mining, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(mining, "BLOCK_ANCHORS", 10)
    monkeypatch.setattr(mining, "TILE_VECTORS", tile)
    rows = rows_of(1, 350)
    odd = [
        (1000, None, 1, "x", 1), (1050, [None] + [1.0] * 23, 1, "x", 1), (1100, [float("nan")] * 24, 1, "x", 1),
        (1150, [float("inf")] * 24, 1, "x", 1), (1200, [1.0] * 24, None, "x", 1), (1250, [9.0] * 5, 1, "x", 1), (None, [1.0] * 24, 1, "x", 1),
    ]
    table = spark.createDataFrame([*rows, *odd, rows[7], rows[0]], SCHEMA)
    found = hard_negatives(table, table.where("vec_id % 25 = 0"))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, 25)


def test_empty_tables_and_a_single_label(spark):
    table = spark.createDataFrame(rows_of(2, 30), SCHEMA)
    assert not hard_negatives(table, table.limit(0)).collect()
    assert not hard_negatives(table.limit(0), table).collect()
    assert not hard_negatives(table.selectExpr("vec_id", "embedding", "1 as label"), table.selectExpr("vec_id", "embedding", "1 as label")).collect()


def test_summaries_bound_every_score_and_leave_out_most_pairs_of_smooth_vectors():
    chosen = np.random.default_rng(3)
    steps = np.repeat(chosen.standard_normal((500, SEGMENTS[0])), 16, axis=1) + 0.1 * chosen.standard_normal((500, 64))
    for vectors in (steps, chosen.standard_normal((500, 64))):
        rows = Summarised(np.floor(256 * vectors))
        exact = rows.vectors @ rows.vectors.T
        for means, deviations in rows.levels:
            middle, half = means @ means.T, deviations @ deviations.T
            assert (middle - half <= exact).all() and (exact <= middle + half).all()
    rows = Summarised(np.floor(256 * steps))
    for anchor in range(20):
        one, scores = rows.part(slice(anchor, anchor + 1)), rows.vectors @ rows.vectors[anchor]
        floor = np.sort(scores)[-5:][:1]
        left, _ = scores_within(one, rows, np.ones((1, 500), bool), floor, np.array([np.inf]))
        assert set(np.flatnonzero(scores >= floor)) <= set(left) and len(left) < 50
