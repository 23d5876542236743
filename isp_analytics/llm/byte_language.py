"""Language of texts, from a small convolutional network that reads bytes.

A text is read in windows of a fixed number of bytes.  Filters of several widths slide over a window; each keeps its
strongest answer, wherever that is, and a softmax over these gives the chance of every language.  The
windows of a text are averaged by the bytes they hold.  A filter is stored as one table of weights for each place in it,
with a row for each byte value, so that applying it means looking up rows and adding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes in a window, widths of the filters and filters of each width.
WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 16

#: At most this many texts of each language are used to learn, with one window from each.
SAMPLED_TEXTS = 3_000

#: Passes over the sample, windows in a step, and the size of a step.
PASSES, BATCH_WINDOWS, STEP = 6, 64, 0.01

#: Windows that are read at once, few enough for the processor's cache.
READ_WINDOWS = 16

#: The answer for texts without a letter.
UNDETERMINED = "und"


def byte_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ``texts`` cut into windows filled up with spaces, the text number of each window and the bytes it holds."""
    counts = np.array([max(1, -(-len(text) // WINDOW)) for text in texts], np.int64)
    data = b"".join(text.ljust(count * WINDOW) for text, count in zip(texts, counts.tolist()))
    owner = np.repeat(np.arange(len(texts)), counts)
    held = np.full(len(owner), WINDOW)
    held[np.cumsum(counts) - 1] = np.maximum(1, np.array([len(text) for text in texts], np.int64) - (counts - 1) * WINDOW)
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW), owner, held


@dataclass
class ByteNetwork:
    """Weights of the network: a table (place in the filter, byte, filter) for each width, and those of the softmax."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, languages: list[str]) -> ByteNetwork:
        random = np.random.default_rng(len(languages))
        filters = [random.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        weights = random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        return cls(languages, filters, weights, np.zeros(len(languages), np.float32))

    def answers(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """For each width, what its filters answer at every place of the windows."""
        windows = windows.astype(np.intp)
        for table in self.filters:
            places = WINDOW - len(table) + 1
            total = table[0].take(windows[:, :places], axis=0)
            for at in range(1, len(table)):
                total += table[at].take(windows[:, at : at + places], axis=0)
            yield total

    def chances(self, strongest: np.ndarray) -> np.ndarray:
        values = strongest @ self.weights + self.bias
        values = np.exp(values - values.max(axis=1, keepdims=True))
        return values / values.sum(axis=1, keepdims=True)

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Number of the likeliest language of each text, and its chance."""
        windows, owner, held = byte_windows(texts)
        found = np.empty((len(windows), len(self.languages)))
        for start in range(0, len(windows), READ_WINDOWS):
            part = windows[start : start + READ_WINDOWS]
            strongest = np.concatenate([total.max(axis=1) for total in self.answers(part)], axis=1)
            found[start : start + READ_WINDOWS] = self.chances(strongest)
        first = np.flatnonzero(np.diff(owner, prepend=-1))
        mean = np.add.reduceat(found * held[:, None], first) / np.add.reduceat(held, first)[:, None]
        return mean.argmax(axis=1), mean.max(axis=1)

    def gradients(self, windows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """How the loss changes with each array of ``parameters``; only the places with the strongest answers matter."""
        tops, values = [], []
        for total in self.answers(windows):
            tops.append(total.argmax(axis=1))
            values.append(np.take_along_axis(total, tops[-1][:, None, :], 1)[:, 0, :])
        strongest = np.concatenate(values, axis=1)
        error = self.chances(strongest)
        error[np.arange(len(truth)), truth] -= 1
        error /= len(truth)
        back = np.split(error @ self.weights.T, len(self.filters), axis=1)
        slopes = []
        for table, top, part in zip(self.filters, tops, back):
            slope, column = np.zeros_like(table), np.broadcast_to(np.arange(FILTERS), top.shape)
            for at in range(len(table)):
                np.add.at(slope[at], (np.take_along_axis(windows, top + at, 1), column), part)
            slopes.append(slope)
        return [*slopes, strongest.T @ error, error.sum(axis=0)]

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.filters, self.weights, self.bias]


def train_network(texts: list[bytes], languages: list[str]) -> ByteNetwork:
    """A network fitted to ``texts`` of known ``languages`` by stochastic descent with momentum and scaled steps (Adam).

    Half of the windows are cut short at random, so that short texts are learned too.
    """
    known = sorted(set(languages))
    network, random = ByteNetwork.start(known), np.random.default_rng(1)
    truth = np.array([known.index(language) for language in languages], np.int64)
    # Every language weighs the same, however many texts it has: rare ones are drawn more often.
    share = 1 / np.bincount(truth, minlength=len(known))[truth] if len(truth) else truth
    drift, size = ([np.zeros_like(array) for array in network.parameters] for _ in range(2))
    for step in range(1, PASSES * -(-len(texts) // BATCH_WINDOWS) + 1):
        chosen = random.choice(len(texts), BATCH_WINDOWS, p=share / share.sum())
        cut = np.where(random.random(BATCH_WINDOWS) < 0.5, WINDOW, random.integers(12, WINDOW, BATCH_WINDOWS))
        windows = byte_windows([texts[n][:length] for n, length in zip(chosen, cut)])[0]
        for array, slope, mean, square in zip(network.parameters, network.gradients(windows, truth[chosen]), drift, size):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            array -= STEP * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return network


def has_letter(text):
    """Whether a text column holds a letter; false for null."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def learn_languages(labelled: DataFrame) -> ByteNetwork:
    """A network for the languages of ``labelled`` (``doc_id``, ``text``, ``lang``; others are ignored).

    Rows without a language or a letter are ignored; of the others a bounded sample of each language is used, picked by a hash
    of ``doc_id``, with a window from a place that the hash picks.  Without rows the network knows no language.
    """
    rows = labelled.where("lang is not null and text is not null")
    # One number for each language.  By it, about twice the texts wanted are let through, so that few rows are ranked.
    share = {row.lang: 2 * SAMPLED_TEXTS / row["count"] for row in rows.groupBy("lang").count().collect()}
    if not share:
        return train_network([], [])
    shares = F.create_map(*(F.lit(part) for item in share.items() for part in item))
    order = F.xxhash64("doc_id", F.lit(13))
    drawn = rows.withColumn("_order", order).where((F.pmod("_order", F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20)) & has_letter("text"))
    start = 1 + F.pmod("_order", F.greatest(F.lit(1), F.length("text") - WINDOW)).cast("int")
    part = F.lower(F.substring("text", start, F.lit(WINDOW))).cast("binary")
    ranked = F.row_number().over(Window.partitionBy("lang").orderBy("_order", "part"))
    sample = drawn.select("lang", part.alias("part"), "_order").withColumn("_rank", ranked).where(F.col("_rank") <= SAMPLED_TEXTS)
    found = sorted(sample.collect(), key=lambda row: (row.lang, row._order))
    return train_network([bytes(row.part)[:WINDOW] for row in found], [row.lang for row in found])


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the chance that the network gives that language.

    The whole ``text`` is read, whatever its length.  Null texts and those without a letter get ``und`` and 0, as do all if the network
    knows no language.  Columns of ``docs`` with these two names are replaced; the others, repeated rows and empty tables stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for texts in batches:
            number, score = np.full(len(texts), -1), np.zeros(len(texts))
            read = np.flatnonzero(texts.notna().to_numpy()) if shared.value.languages else []
            if len(read):
                number[read], score[read] = shared.value.predict([bytes(text) for text in texts.iloc[read]])
            yield pd.DataFrame({"lang_pred": names[number], "score": score})

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    told = F.pandas_udf(run, "lang_pred string, score double")(F.when(has_letter("text"), F.lower("text").cast("binary")))
    kept = [F.col(f"`{name}`") for name in docs.columns if name not in ("lang_pred", "score")]
    return docs.select(*kept, told.alias("_told")).select(*kept, "_told.lang_pred", "_told.score")
