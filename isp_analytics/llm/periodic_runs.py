"""Periodic runs of words: stretches of text that repeat the same few words over and over.

A word of a run occurs in it at least twice, so a word that occurs once in a stretch of text belongs to
no run there and splits the stretch.  The parts are counted anew and split again until every
word in them repeats; parts that are too short for a run go.  Little is left of ordinary text.  What is left is compared with
itself at every lag up to half its length, and the stretches that agree are the runs.

A lag is compared word by word only where a few sampled words agree and no run with a shorter period explains it, so long texts
don't take time with the square of their length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that the shortest run has; it also has at least two periods.
SHORTEST_RUN = 12

#: Where words are looked at in each block of a lag, as shares of the block, before it is compared in full.
SAMPLED_WORDS = np.random.default_rng(0).random(8)

#: Words of different texts that are split together, and different words that a task numbers before it starts afresh.
BATCH_WORDS, NUMBERED_WORDS = 400_000, 1_000_000

_SCHEMA = "doc_id long, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"


def repeating_segments(words: np.ndarray, text: np.ndarray, shortest: int = SHORTEST_RUN) -> list[tuple[int, int]]:
    """Start and stop of the stretches in which every word repeats.

    ``words`` are word numbers and ``text`` the number of the text each belongs to, in ascending order.
    """
    places, segment = np.arange(len(words)), text
    while len(places):
        key = segment * (int(words.max()) + 1) + words[places]
        order = np.argsort(key, kind="stable")
        ranked = key[order]
        edge = np.concatenate([[True], ranked[1:] != ranked[:-1], [True]])
        repeats = np.empty(len(places), bool)
        repeats[order] = ~(edge[1:] & edge[:-1])
        kept = places[repeats]
        # A segment ends where a word is missing or another text begins.
        breaks = np.flatnonzero((np.diff(kept) != 1) | (np.diff(text[kept]) != 0)) + 1
        bounds = np.concatenate([[0], breaks, [len(kept)]]) if len(kept) else np.zeros(1, np.int64)
        sizes = np.diff(bounds)
        if repeats.all() and (sizes >= shortest).all():
            return [(int(kept[a]), int(kept[b - 1]) + 1) for a, b in zip(bounds, bounds[1:])]
        long = np.repeat(sizes >= shortest, sizes)
        places, segment = kept[long], np.repeat(np.arange(len(sizes)), sizes)[long]
    return []


def _may_agree(words: np.ndarray, low: int, high: int, shortest: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Lags from ``low`` to below ``high`` and the starts of the blocks whose sampled words equal those a lag on, and the block size.

    Blocks are so short that every agreeing stretch that makes a run holds a whole one.
    """
    needs = [max(shortest, 2 * lag) - lag for lag in {low, min(high - 1, max(low, shortest // 2)), high - 1}]
    block = (min(needs) + 1) // 2
    padded = np.concatenate([words, np.full(high + block, -1)])
    starts = np.arange(0, len(words) - low, block)
    lags, starts = np.repeat(np.arange(low, high), len(starts)), np.tile(starts, high - low)
    for offset in SAMPLED_WORDS:
        at = starts + int(offset * block)
        same = padded[at] == padded[at + lags]
        lags, starts = lags[same], starts[same]
        if not len(lags):
            break
    return lags, starts, block


def scan_lags(words: np.ndarray, shortest: int = SHORTEST_RUN) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs in ``words``.

    A run has at least ``shortest`` words and two periods, its period is the smallest it has, and no neighbouring word continues it.
    """
    runs: dict[tuple[int, int], int] = {}
    explaining: list[tuple[int, int, int]] = []
    low, most = 1, len(words) // 2 + 1
    while low < most:
        high = min(max(4 * low, shortest), most)
        lags, starts, block = _may_agree(words, low, high, shortest)
        low, bounds = high, np.flatnonzero(np.diff(lags, prepend=0, append=0))
        for first, last in zip(bounds.tolist(), bounds[1:].tolist()):
            lag, at = int(lags[first]), starts[first:last]
            # A run of two lags or more whose period divides the lag agrees there as well.
            explaining = [run for run in explaining if run[1] - run[0] >= 2 * lag]
            for start, stop, period in explaining:
                if lag % period == 0:
                    at = at[(at < start) | (at + block + lag > stop)]
            if not len(at):
                continue
            agree = np.concatenate([[False], words[lag:] == words[:-lag], [False]])
            edges = np.flatnonzero(agree[1:] != agree[:-1])
            for start, stop in zip(edges[::2].tolist(), edges[1::2].tolist()):
                # Lags rise, so the first period found for a stretch is its smallest.
                if stop - start >= max(shortest, 2 * lag) - lag and (start, stop + lag) not in runs:
                    runs[start, stop + lag] = lag
                    explaining.append((start, stop + lag, lag))
    return sorted((start, stop - start, period) for (start, stop), period in runs.items())


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that a run repeats after its first period."""
    if not runs:
        return words
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [word for word, covers in zip(words, np.cumsum(dropped).tolist()) if not covers]


def _found(ids: pa.Array, texts: list[list[bytes]], numbers: defaultdict[bytes, int], shortest: int) -> pa.RecordBatch:
    sizes = [len(words) for words in texts]
    first = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(first[-1]))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, stop in repeating_segments(words, np.repeat(np.arange(len(texts)), sizes), shortest):
        text = int(np.searchsorted(first, start, "right")) - 1
        runs[text] += [(start - int(first[text]) + at, length, period) for at, length, period in scan_lags(words[start:stop], shortest)]
    parts = [b" ".join(_collapsed(text, found)).decode("utf-8", "replace") for text, found in zip(texts, runs)]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    rows = [[{"start": start, "length": length, "period": period} for start, length, period in found] for found in runs]
    return pa.RecordBatch.from_arrays([ids, pa.array(rows, kind), pa.array(parts, pa.string())], ["doc_id", "runs", "text"])


def periodic_runs(docs: DataFrame, shortest: int = SHORTEST_RUN) -> DataFrame:
    """``doc_id``, ``runs`` and ``text`` for every row of ``docs`` (``doc_id``, ``text``; others are ignored, whatever their names).

    Words are separated by ASCII white space and compared as they are.  ``runs`` has the ``start`` (a word number from 0),
    ``length`` and ``period`` in words of each run of ``shortest`` words and two periods or more, by start and period.  ``text`` has the
    words joined by one space, without those that a run repeats after its first period.  Null and empty texts have no runs and an
    empty text.  Repeated rows and ids are answered row by row, an empty table gives an empty one, and a text of any length is
    searched as a whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = defaultdict(count().__next__)
        for batch in batches:
            start, texts, held = 0, [], 0
            for row, text in enumerate(batch.column("text")):
                # `bytes.split` separates at exactly the six ASCII white space characters.
                texts.append((text.as_py() or b"").split())
                held += len(texts[-1])
                if held >= BATCH_WORDS or row == len(batch) - 1:
                    yield _found(batch.column("doc_id").slice(start, row + 1 - start), texts, numbers, shortest)
                    start, texts, held = row + 1, [], 0
                    if len(numbers) > NUMBERED_WORDS:
                        numbers = defaultdict(count().__next__)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, _SCHEMA)
