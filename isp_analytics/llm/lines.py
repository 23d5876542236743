"""Removal of lines that nearly equal an earlier line, by edit distance.

Lines are compared word by word, and more words may differ the longer they are; short lines are compared by
characters.  An edited word changes three sequences of three words at most.  Long lines are therefore filed under a few of their
sequences, the rarest ones, one more than the edits can change.  With at most ``n`` edited characters between two
short lines, one of ``n + 1`` segments of the shorter one occurs unchanged in the other, shifted by no more than the edits allow.  These are filed
under their own segments and under the substrings of the same place and size that a slightly shorter line could have as segments.
Lines that share a key are compared with a bit-parallel edit distance in a band of a few diagonals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isp_analytics.llm.common import WIDE_ROWS, saved
from isp_analytics.llm.linking import linked_groups, shared_keys
from isp_analytics.llm.passages import digest_sketch, in_sketch, later_occurrences
from isp_analytics.llm.shingles import mixed

#: Two lines are compared word by word if both have so many words.
WORD_LINE = 16

#: Edits in characters between two shorter lines that count as the same, and the characters both need for that; others must be equal.
MAX_EDITS, EDITED_LENGTH = 2, 24

#: Lines with fewer characters are never removed.
LEAST_LENGTH = 10

#: Characters whose keys are computed at once.
PORTION = 1 << 20

#: Words in a row that long lines are filed under.
SEQUENCE_WORDS = 3

#: Words in each of the stretches that tell roughly where in a line a sequence lies.
STRETCH_WORDS = 16

#: Texts in the sample that tells common sequences from rare ones, the uses there that make one common, and how many are told apart at most.
#: The sample only sets the order in which sequences become keys; every line gets its keys, and none is missed for it.
SAMPLE_TEXTS, COMMON_USES, COMMON_SEQUENCES = 4_000, 4, 100_000

#: No sequence counts as common.
ALL_RARE = np.zeros(1 << 22, np.uint8)

#: An odd factor, and its inverse in 64 bits, for digests of segments from running sums.
_FACTOR = 0xC2B2AE3D27D4EB4F
_INVERSE = pow(_FACTOR, -1, 2**64)


def edited_words(words: int) -> int:
    """Words that may be changed, added or left out between two lines, the shorter of which has so many ``words``.

    It grows with the square root of the length: 2 of 16 words, 4 of 100, 9 of 500.
    """
    return max(2, math.isqrt(words // 6))


def within_edits(first: Sequence, second: Sequence, most: int) -> bool:
    """Whether the edit distance of two strings or lists of words is ``most`` or less.

    Bit ``n`` of each word is the cell ``n - most`` rows from the diagonal.  The distance is followed down the
    lowest diagonal of the band and then along the last row.
    """
    if len(first) < len(second):
        first, second = second, first
    rows, columns = len(second), len(first)
    if columns - rows > most:
        return False
    if rows <= most:
        # The whole table is no larger than the band.
        line = list(range(rows + 1))
        for n, char in enumerate(first, 1):
            above, line[0] = line[0], n
            for m, other in enumerate(second, 1):
                above, line[m] = line[m], min(above + (char != other), line[m] + 1, line[m - 1] + 1)
        return line[rows] <= most
    places: dict = {}
    for place, char in enumerate(second):
        places[char] = places.get(char, 0) | 1 << place + most
    width = 2 * most + 1
    full, lowest = (1 << width) - 1, 1 << width - 1
    rising, falling, distance = full ^ ((1 << most) - 1), 0, most
    last_row = lowest
    for column, char in enumerate(first):
        match = places.get(char, 0) >> column & full
        zero = ((((match & rising) + rising) ^ rising) | match | falling) & full
        right_up, right_down = (falling | ~(zero | rising)) & full, zero & rising
        if column < rows - most:
            distance += not zero & lowest
        else:
            last_row >>= 1
            distance += bool(right_up & last_row) - bool(right_down & last_row)
        if distance - (columns - column - 1 if column >= rows - most else 2 * most) > most:
            return False
        zero >>= 1
        rising, falling = (right_down | ~(zero | right_up)) & full, zero & right_up
    return distance <= most


@lru_cache(2048)
def _segments(length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each substring to file a line of ``length`` characters under, and what tells its kind."""
    found = []
    for other in range(length, max(length - MAX_EDITS, EDITED_LENGTH) - 1, -1):
        longer, at = length - other, 0
        for segment in range(MAX_EDITS + 1):
            size = other // (MAX_EDITS + 1) + (segment >= MAX_EDITS + 1 - other % (MAX_EDITS + 1))
            # A match has at most `segment` edits on its left and `MAX_EDITS - segment` on its right.
            low = max(at - segment, at + longer - (MAX_EDITS - segment), 0)
            high = min(at + segment, at + longer + (MAX_EDITS - segment), length - size)
            found += [(start, start + size, other * (MAX_EDITS + 1) + segment) for start in range(low, high + 1)]
            at += size
    starts, stops, kinds = np.array(found, np.int64).reshape(-1, 3).T
    return starts, stops, mixed(kinds.astype(np.uint64))


def _running_sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``sums`` and ``back`` such that ``(sums[stop] - sums[start]) * back[start]`` is a digest of the codes between, wherever they are."""
    powers, back = (np.cumprod(np.full(len(codes) + 1, factor, np.uint64)) for factor in (_FACTOR, _INVERSE))
    return np.append(np.uint64(0), np.cumsum((codes + np.uint64(1)) * powers[:-1])), back


def _character_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of ``lines`` and a digest of each of the segments that a line is filed under."""
    lengths = np.array([len(line) for line in lines], np.int64)
    sums, back = _running_sums(mixed(np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32) + np.uint64(1)))
    first, owners, keys = np.cumsum(lengths) - lengths, [], []
    for length in np.unique(lengths):
        starts, stops, kinds = _segments(int(length))
        of = np.flatnonzero(lengths == length)
        low, high = first[of, None] + starts, first[of, None] + stops
        owners.append(np.repeat(of, len(starts)))
        keys.append(mixed((sums[high] - sums[low]) * back[low] + kinds).ravel())
    return np.concatenate(owners), np.concatenate(keys)


def _sequences(lines: list[str], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The line and the digest of all ``SEQUENCE_WORDS`` words in a row; each word of ``lines`` has one space behind it."""
    codes = np.frombuffer("".join(lines).encode(), np.uint8)
    stops = np.flatnonzero(codes == ord(" "))
    starts = np.append(0, stops[:-1] + 1)
    sums, back = _running_sums(codes)
    words = mixed((sums[stops] - sums[starts]) * back[starts])
    owners = np.repeat(np.arange(len(lines)), counts - SEQUENCE_WORDS + 1)
    at = np.arange(len(owners)) + owners * (SEQUENCE_WORDS - 1)
    total = words[at]
    for place in range(1, SEQUENCE_WORDS):
        total = total * np.uint64(_FACTOR) + words[at + place]
    return owners, mixed(total)


def _stretches(place: np.ndarray, edits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of ``place`` and each stretch that it or a place up to ``edits`` words further lies in."""
    first = place // STRETCH_WORDS
    count = (place + edits) // STRETCH_WORDS - first + 1
    of = np.repeat(np.arange(len(place)), count)
    return of, first[of] + np.arange(len(of)) - (np.cumsum(count) - count)[of]


def _enough(places: np.ndarray, edits: int) -> np.ndarray:
    """For each row of ``places`` of sequences, the column by which ``edits`` cannot have changed all; the last one at the latest."""
    apart = np.zeros(places.shape, bool)
    for column in range(places.shape[1]):
        # Sequences without a word in common take an edit each.
        near = np.abs(places[:, :column] - places[:, column, None]) < SEQUENCE_WORDS
        apart[:, column] = ~(near & apart[:, :column]).any(axis=1)
    reached = np.cumsum(apart, axis=1) > edits
    reached[:, -1] = True
    return reached.argmax(axis=1)


def _word_keys(lines: list[str], counts: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of ``lines`` and the digests of each line's first sequences, those that are rare before the common ones.

    They are so many that the edits allowed cannot change them all.  One is in the other line as well, then, and among the first
    of that line, since the order is the same everywhere.  It is moved by no more words than there are
    edits, so its distances from both ends are part of the key.  The lowest bit of a key is set for rare sequences.
    """
    owners, digests = _sequences(lines, counts)
    # One number holds the line, how common the sequence is, and 44 bits of its digest.
    order = owners.astype(np.uint64) << 48 | common[digests & np.uint64(len(common) - 1)].astype(np.uint64) << 44 | digests >> 20
    size = counts - SEQUENCE_WORDS + 1
    first, edits = np.cumsum(size) - size, np.maximum(2, np.sqrt(counts // 6).astype(np.int64))
    # An edit changes `SEQUENCE_WORDS` sequences at most, so one more than that for each edit is always enough.
    last = np.sort(order)[first + SEQUENCE_WORDS * edits]
    kept = np.flatnonzero(order <= last[owners])
    kept = kept[np.argsort(order[kept], kind="stable")]
    begin = np.searchsorted(owners[kept], np.arange(len(lines)))
    for most in np.unique(edits):
        of = np.flatnonzero(edits == most)
        at = kept[begin[of, None] + np.arange(SEQUENCE_WORDS * most + 1)]
        last[of] = order[at[np.arange(len(of)), _enough(at, most)]]
    kept = kept[order[kept] <= last[owners[kept]]]
    of, before = _stretches(kept - first[owners[kept]], edits[owners[kept]])
    kept = kept[of]
    of, behind = _stretches((first + size)[owners[kept]] - kept, edits[owners[kept]])
    kept, found = kept[of], order[kept[of]] << 16 >> 16
    keys = mixed(mixed(found + (before[of] << 44).astype(np.uint64)) + behind.astype(np.uint64))
    return owners[kept], keys >> 1 << 1 | (found >> 44 == 0)


def segment_keys(lines: list[str], common: np.ndarray = ALL_RARE) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of ``lines`` and a key of each, such that two lines that nearly equal each other have a key in common.

    ``common`` is the result of ``common_sequences``; the keys of all lines must be made with the same one.
    """
    size = np.array([len(line) for line in lines], np.int64)
    spaced = [" ".join(line.split()) + " " for line in lines]
    count = np.array([line.count(" ") for line in spaced], np.int64)
    owners, keys = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    # An edit of one character makes a word more or less at most.
    short = (count < WORD_LINE + MAX_EDITS) & (size >= EDITED_LENGTH)
    for chosen, by_words in ((count >= WORD_LINE, True), (short, False)):
        # Few characters at a time, so that memory does not grow with the lines.
        portion = np.cumsum(np.where(chosen, size, 0)) // PORTION
        for number in np.unique(portion[chosen]):
            rows = np.flatnonzero(chosen & (portion == number))
            if by_words:
                of, found = _word_keys([spaced[n] for n in rows], count[rows], common)
            else:
                of, found = _character_keys([lines[n] for n in rows])
            owners.append(rows[of])
            keys.append(found)
    return np.concatenate(owners), np.concatenate(keys).view(np.int64)


def _trimmed(first: Sequence, second: Sequence) -> tuple[Sequence, Sequence]:
    """Both without the beginning and end that they share."""
    for ends in range(2):
        low, high = 0, min(len(first), len(second))
        while low < high:
            middle = (low + high + 1) // 2
            same = first[-middle:] == second[-middle:] if ends else first[:middle] == second[:middle]
            low, high = (middle, high) if same else (low, middle - 1)
        first, second = (first[: len(first) - low], second[: len(second) - low]) if ends else (first[low:], second[low:])
    return first, second


def near_equal(first: str, second: str) -> bool:
    """Whether few enough words, or characters in short lines, differ between two lines."""
    ours, theirs = first.split(), second.split()
    words = min(len(ours), len(theirs))
    if words >= WORD_LINE:
        return within_edits(*_trimmed(ours, theirs), edited_words(words))
    return min(len(first), len(second)) >= EDITED_LENGTH and within_edits(*_trimmed(first, second), MAX_EDITS)


def _similar(content: bytes, others: list[bytes]) -> list[bool]:
    line = content.decode("utf-8")
    return [near_equal(line, other.decode("utf-8")) for other in others]


def _links_among(contents: list[bytes]) -> np.ndarray:
    """Links enough to connect all lines that are linked, directly or through others."""
    lines = [content.decode("utf-8") for content in contents]
    # An edited word changes the counts of two words at most, an edited character those of three.  This rules out nearly all pairs.
    counts = np.zeros((len(lines), 64), np.int32)
    for n, line in enumerate(lines):
        counts[n] = np.bincount([hash(word) % 64 for word in line.split()], minlength=64)
    most = np.array([max(3 * MAX_EDITS, 2 * edited_words(words)) for words in counts.sum(axis=1).tolist()])
    linked, apart = np.zeros((len(lines), len(lines)), bool), np.ones(len(lines), bool)
    for first in range(len(lines)):
        # Each line is compared only with those that no earlier one has led to.
        reached = [first] if apart[first] else []
        apart[first] = False
        for n in reached:
            others = np.flatnonzero(apart)
            changed = np.abs(counts[others] - counts[n]).sum(axis=1)
            for m in others[changed <= np.minimum(most[others], most[n])].tolist():
                if near_equal(lines[n], lines[m]):
                    linked[n, m] = linked[m, n] = True
                    apart[m] = False
                    reached.append(m)
    return linked


def text_lines(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each line that counts, without white space around it."""
    at = 0
    for line in text.split("\n"):
        start = at + len(line) - len(line.lstrip())
        stop = start + len(line.strip())
        if stop - start >= LEAST_LENGTH:
            yield start, stop
        at += len(line) + 1


def _line_digest(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line) - 2**63


def _placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            (doc_id, version, start, stop, _line_digest(text[start:stop]))
            for doc_id, version, text in zip(batch["doc_id"], batch["version"], batch["text"])
            for start, stop in text_lines(text)
        ]
        yield pd.DataFrame(rows, columns=["doc_id", "version", "start", "stop", "digest"])


def _distinct_lines(texts: pd.Series) -> dict[int, str]:
    """The lines of some texts by digest, so that a line that they repeat is handled once."""
    return {_line_digest(text[start:stop]): text[start:stop] for text in texts for start, stop in text_lines(text)}


def _sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Where the sequences of each long line lie in the table of common ones."""
    for batch in batches:
        lines = [" ".join(line.split()) + " " for line in _distinct_lines(batch["text"]).values()]
        lines = [line for line in lines if line.count(" ") >= WORD_LINE]
        digests = _sequences(lines, np.array([line.count(" ") for line in lines]))[1] if lines else np.empty(0, np.uint64)
        yield pd.DataFrame({"place": (digests & np.uint64(len(ALL_RARE) - 1)).astype(np.int32)})


def common_sequences(texts: DataFrame) -> np.ndarray:
    """How common word sequences are, from 0 for rare ones to 15, by the last bits of their digest: a table of fixed size."""
    sample = texts.sample(min(1.0, SAMPLE_TEXTS / max(1, texts.count())), seed=0)
    uses = sample.mapInPandas(_sampled, "place int").groupBy("place").agg(F.count("*").alias("uses")).where(F.col("uses") >= COMMON_USES)
    common = ALL_RARE.copy()
    for row in uses.orderBy(F.desc("uses"), "place").limit(COMMON_SEQUENCES).collect():
        common[row.place] = min(15, row.uses.bit_length())
    return common


def _filed(common):
    """Each line with its keys; ``size`` is the number of rare ones, so that the lines most like others come first."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lines = _distinct_lines(batch["text"])
            owners, keys = segment_keys(list(lines.values()), common.value)
            rare = np.bincount(owners, keys & 1, len(lines)).astype(np.int64)
            yield pd.DataFrame({"key": keys, "size": rare[owners], "item": np.array(list(lines), np.int64)[owners]})

    return run


def _contents(sketch):
    """The lines whose digest may be in the ``sketch``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = sketch.value
        for batch in batches:
            lines = _distinct_lines(batch["text"])
            items = np.array(list(lines), np.int64)
            items = items[in_sketch(items, bits)]
            yield pd.DataFrame({"item": items, "content": [lines[item].encode() for item in items.tolist()]})

    return run


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines of ``docs`` (``doc_id``, ``text``, others ignored) that an earlier line nearly equals.

    Returns ``doc_id``, ``version`` (a digest of the text), ``start`` and ``stop`` (offsets in the original text, in
    characters) and ``first_doc_id``, the document whose line is kept: the first one by document id and
    offset in a group of lines that ``near_equal`` links, directly or through others.  Pass the result to ``remove_passages`` to cut the lines out.
    Null texts and lines under ``LEAST_LENGTH`` characters are left alone; an empty table has no such lines.  Lines of any length are
    compared whole.  Rows repeated with the same id and text count as one document.  A null id comes before all others.
    """
    context = docs.sparkSession.sparkContext
    source = docs.where("text is not null").select("text")
    # Ids pass through Python as text, because large ones beside nulls would become floating-point numbers.
    named = docs.where("text is not null").select(F.col("doc_id").cast("string"), F.xxhash64("text").alias("version"), "text")
    lines = named.mapInPandas(_placed, "doc_id string, version long, start int, stop int, digest long")
    lines = saved(lines.withColumn("doc_id", F.col("doc_id").cast("long")), "lines", WIDE_ROWS)

    common = context.broadcast(common_sequences(source))
    postings = shared_keys(saved(source.mapInPandas(_filed(common), "key long, size long, item long"), "lines", WIDE_ROWS))
    compared = context.broadcast(digest_sketch(postings.select(F.col("item").alias("digest"))))
    contents = source.mapInPandas(_contents(compared), "item long, content binary").dropDuplicates(["item"])
    parts = linked_groups(postings, saved(contents, "lines", WIDE_ROWS), _similar, _links_among)

    grouped = lines.join(parts, F.col("digest") == F.col("node"), "left")
    grouped = grouped.select("doc_id", "version", "start", "stop", F.coalesce("component", "digest").alias("part"))
    return later_occurrences(saved(grouped, "lines"), "part")
