"""Periodic runs against a comparison of all lags.  All texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np

from isp_analytics.llm.jobs import run_digests
from isp_analytics.llm.periodic_runs import periodic_runs, scan_lags


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """Every run, by looking at each lag and each shorter period."""
    found = []
    for lag in range(1, len(words) // 2 + 1):
        start = 0
        while start + lag < len(words):
            stop = start
            while stop + lag < len(words) and words[stop] == words[stop + lag]:
                stop += 1
            part = words[start : stop + lag]
            shorter = any(part[period:] == part[:-period] for period in range(1, lag))
            if len(part) >= max(12, 2 * lag) and not shorter:
                found.append((start, len(part), lag))
            start = stop + 1
    return sorted(found)


def texts(seed: int, count: int) -> list[str]:
    """Texts of few different words, half of them with a periodic part."""
    chosen, made = random.Random(seed), []
    for _ in range(count):
        words = [f"w{chosen.randrange(chosen.choice([2, 5, 40]))}" for _ in range(chosen.randint(0, 80))]
        if words and chosen.random() < 0.5:
            start, period = chosen.randrange(len(words)), chosen.randint(1, 12)
            words = [word if n < start else words[(start + (n - start) % period) % len(words)] for n, word in enumerate(words)]
        made.append(chosen.choice([" ", "\n", " \t "]).join(words))
    return made


def test_runs_equal_a_comparison_of_all_lags(spark):
    odd = [None, "", " \n ", " ".join(["again"] * 11), " ".join(["again"] * 12), " ".join("no break one two three four".split(" ") * 3)]
    rows = list(enumerate([*odd, *texts(1, 400)])) + [(3, "one"), (3, "one")]
    docs = spark.createDataFrame([(n, text, "x", 1) for n, text in rows], "doc_id long, text string, runs string, start int")
    found = periodic_runs(docs.coalesce(2)).collect()
    assert len(found) == len(rows)
    for (doc_id, text), row in zip(sorted(rows, key=lambda r: r[0]), sorted(found, key=lambda r: r.doc_id)):
        words = [word.decode() for word in (text or "").encode().split()]
        expected = runs_of(words)
        assert list(map(tuple, row.runs)) == expected
        kept = [word for n, word in enumerate(words) if not any(start + period <= n < start + size for start, size, period in expected)]
        assert row.text == " ".join(kept)


def test_digests_of_a_text_with_two_runs(spark):
    text = " ".join(["a b"] * 6 + ["x"] + ["c d e"] * 4)
    row = run_digests(spark.createDataFrame([(1, text), (2, "plain")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 2, 0, 12, 2, 6000) and tuple(row[1])[:6] == (2, 0, None, None, None, None)
    assert not run_digests(spark.createDataFrame([], "doc_id long, text string")).collect()


def test_very_long_texts_are_scanned_as_a_whole():
    random_words = np.random.default_rng(0).integers(0, 50, 7_000)
    assert scan_lags(random_words[np.arange(150_000) % 7_000]) == [(0, 150_000, 7_000)]
    bars = np.where(np.arange(100_000) % 2, 0, np.random.default_rng(1).integers(1, 90, 100_000))
    assert not [run for run in scan_lags(bars) if run[1] > 40]
