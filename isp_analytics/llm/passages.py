"""Removal of passages that occur again in other documents or further on in the same one.

Texts are cut between words: where a sentence or line ends, and inside longer sentences at places that the two words around them
pick.  Equal passages are thus cut at the same places, wherever they begin.  From each cut a span runs to the
first cut that gives it enough words.  Spans are grouped by digest over the whole corpus, and the occurrence in the lowest document
id, at the lowest offset, is kept.  The others are removed, joined where they overlap; short sentences that everybody writes stay.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isp_analytics.llm.common import WIDE_ROWS, saved
from isp_analytics.llm.shingles import REMEMBERED_WORDS, WordHashes, mixed

#: Words that a repeated passage needs to be removed.
PASSAGE_WORDS = 30

#: Of so many places between words in a row, one at least is a cut.  A repeated passage shares all its cuts but for
#: those among the first and last so many words, so one of ``PASSAGE_WORDS`` and twice this number is always found.
CUT_WINDOW = 10

#: Bits of the table that tells which digests may repeat, 16 MB whatever the size of the corpus.
SKETCH_BITS = 1 << 27

#: An odd factor, and its inverse in 64 bits, for digests of spans from running sums.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)

_BREAK = re.compile(r"(?<=[.!?…])\s+|\s*\n\s*")

#: Whether each of the first characters is white space; there is none above.
_SPACE = np.array([chr(code).isspace() for code in range(0x3002)])


def text_units(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each sentence or line part of ``text``."""
    start = 0
    for gap in _BREAK.finditer(text):
        if gap.start() > start:
            yield start, gap.start()
        start = gap.end()
    if start < len(text):
        yield start, len(text)


def _sliding(values: np.ndarray, least: bool) -> np.ndarray:
    """The least or largest of each ``CUT_WINDOW`` values in a row."""
    best, width = np.minimum if least else np.maximum, 1
    while width < CUT_WINDOW:
        step = min(width, CUT_WINDOW - width)
        values, width = best(values[:-step], values[step:]), width + step
    return values


def _cuts(sentences: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Numbers of the words before which a text is cut, its end included; ``sentences`` has those that begin one."""
    cut = np.zeros(len(hashes) + 1, bool)
    cut[sentences] = cut[-1] = True
    if len(hashes) > CUT_WINDOW:
        # The place in the lower half lets the first of equal values win.
        values = mixed(hashes[:-1] * np.uint64(_FACTOR) + hashes[1:]) | np.uint64(2**32 - 1)
        values ^= np.arange(len(values), 0, -1, dtype=np.uint64)
        # Only windows inside a sentence count, so that equal sentences are cut alike whatever surrounds them.
        begun = np.cumsum(cut[:-1])
        lowest = np.where(begun[CUT_WINDOW:] == begun[:-CUT_WINDOW], _sliding(values, True), np.uint64(0))
        cut[1:-1] |= values == _sliding(np.pad(lowest, CUT_WINDOW - 1), False)
    return np.flatnonzero(cut)


def text_spans(text: str, least_words: int, known: WordHashes) -> np.ndarray:
    """Start and end in characters, the same in words, and digest of each span of ``text`` that is compared, as columns."""
    words = text.lower().split()
    if len(words) < least_words:
        return np.empty((0, 5), np.int64)
    if len(known) > REMEMBERED_WORDS:
        known.clear()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    blank = np.concatenate([[True], _SPACE[np.minimum(codes, len(_SPACE) - 1)], [True]])
    starts, stops = np.flatnonzero(blank[1:] != blank[:-1]).reshape(-1, 2).T
    sentences = np.searchsorted(starts, [start for start, _ in text_units(text)])
    cuts = _cuts(sentences, hashes)
    to = np.searchsorted(cuts, cuts + least_words)
    low, high = cuts[to < len(cuts)], cuts[to[to < len(cuts)]]
    # Further spans end with each sentence, so that a passage is removed up to its last one.
    ends = np.append(sentences[1:], len(words))
    ends = ends[ends >= least_words]
    begins = cuts[np.searchsorted(cuts, ends - least_words, "right") - 1]
    low, high = np.divmod(np.unique(np.append(low, begins) << 32 | np.append(high, ends)), 2**32)
    powers, back = (np.cumprod(np.full(len(words), factor, np.uint64)) for factor in (_FACTOR, _INVERSE))
    sums = np.append(np.uint64(0), np.cumsum(hashes * powers))
    digests = mixed((sums[high] - sums[low]) * back[low] + (high - low).astype(np.uint64)).view(np.int64)
    spans = np.stack([starts[low], stops[high - 1], low, high, digests], axis=1)
    if len(set(digests.tolist())) == len(digests):
        return spans
    # Where a text repeats itself at once, a span is no copy of one that it overlaps.
    upto: dict[int, int] = {}
    apart = []
    for begin, end, digest in spans[:, 2:].tolist():
        apart.append(upto.get(digest, 0) <= begin)
        if apart[-1]:
            upto[digest] = end
    return spans[apart]


def _digests(least_words: int):
    """The digests of the spans of each text, once for each text and place."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            found = [text_spans(text, least_words, known)[:, 4] for text in batch["text"]]
            yield pd.DataFrame({"digest": np.concatenate([np.empty(0, np.int64), *found])})

    return run


def digest_sketch(digests: DataFrame) -> np.ndarray:
    """One bit for each value that ``digests`` may have in its lowest bits, set if one has it: a table of fixed size."""
    place = F.pmod("digest", F.lit(SKETCH_BITS))
    parts = digests.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    sketch = np.zeros(SKETCH_BITS // 8 + 4096, np.uint8)
    for row in parts.collect():
        sketch[row.bucket * 4096 : (row.bucket + 1) * 4096] = np.frombuffer(row.bits, np.uint8)
    return sketch


def in_sketch(digests: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Whether each of ``digests`` (signed) may be one of those that the ``sketch`` was made of; true for all that are."""
    # Places count from 1 in the bitmaps, with 0 alone before them.
    place = digests % SKETCH_BITS
    place = np.where(place > 0, place - 1 + 32_768, 0)
    return sketch[place >> 3] >> (place & 7) & 1 > 0


def _spans(least_words: int, sketch):
    """The spans of each text whose digest may be in the ``sketch``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, bits = WordHashes(), sketch.value
        for batch in batches:
            found = []
            for text in batch["text"]:
                spans = text_spans(text, least_words, known)
                found.append(spans[in_sketch(spans[:, 4], bits)])
            out = pd.DataFrame(np.concatenate([np.empty((0, 5), np.int64), *found]), columns=["start", "stop", "low", "high", "digest"])
            owners = np.repeat(np.arange(len(batch)), [len(spans) for spans in found])
            of = batch[["doc_id", "version"]].astype({"doc_id": "Int64"}).iloc[owners].reset_index(drop=True)
            yield pd.concat([of, out], axis=1)

    return run


def later_occurrences(units: DataFrame, key: str) -> DataFrame:
    """Rows of ``units`` whose ``key`` occurs earlier, with ``first_doc_id``, the document of the first occurrence.

    ``units`` is a written table with ``doc_id``, ``version`` and ``start``, which give the order.  Only keys that
    repeat are joined back, as a table of its own, so that Spark can split a key that holds many rows.
    """
    place = F.struct("doc_id", "version", "start")
    repeated = units.groupBy(key).agg(F.min(place).alias("first"), F.max(place).alias("last"))
    repeated = saved(repeated.where(F.col("first") != F.col("last")).select(key, "first"), "passages")
    later = units.join(repeated, key).where(place > F.col("first"))
    return later.withColumn("first_doc_id", F.col("first.doc_id")).drop(key, "first").distinct()


def repeated_passages(docs: DataFrame, least_words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``, others ignored) that occur earlier, by document id and offset.

    Returns ``doc_id``, ``start`` and ``stop`` (offsets of the passage in the original text, in characters), ``words``,
    ``first_doc_id`` (the document that keeps it, or its beginning) and ``version`` (a digest of the text).  A passage has ``least_words``
    words or more, compared in lower case with single spaces; up to ``CUT_WINDOW`` words at an end that lies inside a sentence may stay.
    Null and blank texts have none.  Rows repeated with the same id and text count as one document; different texts
    under one id are apart.  A null id comes before all others.
    """
    texts = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("version"), "text")
    # Few spans repeat.  Their digests are found first, so that the others are never written or shuffled with their places.
    digests = texts.mapInPandas(_digests(least_words), "digest long").groupBy("digest").count().where("count > 1")
    sketch = docs.sparkSession.sparkContext.broadcast(digest_sketch(saved(digests.select("digest"), "passages", WIDE_ROWS)))
    spans = texts.mapInPandas(_spans(least_words, sketch), "doc_id long, version long, start int, stop int, low int, high int, digest long")
    again = later_occurrences(saved(spans, "passages", WIDE_ROWS), "digest")
    in_text = Window.partitionBy("doc_id", "version").orderBy("low", "high")
    before = F.max("high").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    begins = again.withColumn("begins", F.when(F.col("low") <= before, 0).otherwise(1))
    passages = begins.withColumn("run", F.sum("begins").over(in_text)).groupBy("doc_id", "version", "run").agg(
        F.min("start").alias("start"),
        F.max("stop").alias("stop"),
        (F.max("high") - F.min("low")).alias("words"),
        F.min_by("first_doc_id", F.struct("low", "high")).alias("first_doc_id"),
    )
    return passages.drop("run")


def without_spans(text: str, bounds: list[int]) -> str:
    """``text`` without the parts from each even to the next odd bound, and the white space behind them."""
    kept, at = [], 0
    for start, stop in zip(bounds[::2], bounds[1::2]):
        kept.append(text[at:start])
        at = stop
        while at < len(text) and text[at].isspace():
            at += 1
    return ("".join(kept) + text[at:]).rstrip()


def _cut(texts: pd.Series, bounds: pd.Series) -> pd.Series:
    return pd.Series([text if cuts is None else without_spans(text, list(cuts)) for text, cuts in zip(texts, bounds)])


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the ``passages`` cut out of ``text``; the other columns stay.

    ``passages`` has ``doc_id``, ``version``, ``start`` and ``stop`` as from ``repeated_passages``.
    """
    cuts = passages.groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(
        F.flatten(F.array_sort(F.collect_list(F.array("start", "stop")))).alias("_cuts")
    )
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_version"))
    joined = docs.join(saved(cuts, "passages"), same, "left")
    return joined.withColumn("text", F.pandas_udf(_cut, "string")("text", "_cuts")).select(*docs.columns)
