"""Byte-level BPE: texts to token ids and back.

Merges of a word are taken from a priority queue by rank.  The word's symbols form a doubly
linked list; a merge joins two neighbours in place and queues the two pairs it
creates.  Entries whose symbols have changed since are skipped when they come up.
Words repeat, so each task remembers the ids of the pieces it has seen.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: Text pieces, and words in them, whose ids a task remembers before it starts afresh.
REMEMBERED_PIECES = 800_000

#: Documents that leave a task in one batch.
BATCH_DOCUMENTS = 250

#: How byte-level vocabularies of this kind cut a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: A space next to other white space: only there does a word depend on more than the piece between two spaces.
_WIDE_SPACE = re.compile(r" (?:(?=\s)|(?<=\s ))")
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + n): byte for n, byte in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder of one vocabulary, given as the JSON text of a tokenizer file."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        vocabulary, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        to_byte = byte_characters()
        self.added = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        self.strings = [b""] * (1 + max([*vocabulary.values(), *self.added.values()]))
        for string, number in vocabulary.items():
            self.strings[number] = bytes(to_byte[c] for c in string) if set(string) <= to_byte.keys() else string.encode()
        for string, number in self.added.items():
            self.strings[number] = string.encode()
        self.byte_ids = [vocabulary[c] for c, _ in sorted(to_byte.items(), key=lambda item: item[1])]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        # A pair is one number here: the id of the left symbol times 2**32, plus that of the right one.
        self.ranks = {(vocabulary[a] << 32) + vocabulary[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocabulary[a + b] for a, b in pairs]
        self.split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def merge_word(self, word: str) -> list[int]:
        """Token ids of one word."""
        symbols = [self.byte_ids[byte] for byte in word.encode("utf-8", "replace")]
        size, rank_of, merged = len(symbols), self.ranks.get, self.merged
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        # Entries are the rank times 2**32 plus the place of the left symbol, so that the leftmost of equals goes first.
        queue = [
            (rank << 32) + at
            for at in range(size - 1)
            if (rank := rank_of((symbols[at] << 32) + symbols[at + 1])) is not None
        ]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, left = entry >> 32, entry & 0xFFFFFFFF
            right = after[left]
            if right >= size or symbols[left] < 0 or rank_of((symbols[left] << 32) + symbols[right]) != rank:
                continue  # stale: one of the two has been merged since
            symbol = symbols[left] = merged[rank]
            symbols[right] = -1
            following = after[left] = after[right]
            if following < size:
                before[following] = left
                if (found := rank_of((symbol << 32) + symbols[following])) is not None:
                    heappush(queue, (found << 32) + left)
            previous = before[left]
            if previous >= 0 and (found := rank_of((symbols[previous] << 32) + symbol)) is not None:
                heappush(queue, (found << 32) + previous)
        return [symbol for symbol in symbols if symbol >= 0]

    def _piece(self, piece: str) -> bytes:
        known, found = self.words, []
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        for word in WORDS.findall(piece):
            if (ids := known.get(word)) is None:
                ids = known[word] = array("i", self.merge_word(word)).tobytes()
            found.append(ids)
        return found[0] if len(found) == 1 else b"".join(found)

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of pieces that follow a space."""
        for piece in pieces:
            self.pieces[piece] = self._piece(" " + piece)

    def _plain(self, text: str) -> bytes:
        """Ids of a text without added tokens, four bytes each."""
        if _WIDE_SPACE.search(text) or text[:1] == " " or text[-1:] == " ":
            return self._piece(text)
        first, *rest = text.split(" ")
        known = self.pieces
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        self._learn(list(set(rest).difference(known)))
        return self._piece(first) + b"".join(map(known.__getitem__, rest))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; the strings of added tokens become their ids."""
        parts = self.split_added.split(text) if self.split_added else [text]
        if len(parts) == 1:
            return np.frombuffer(self._plain(text), np.int32)
        data = [np.int32(self.added[part]).tobytes() if n % 2 else self._plain(part) for n, part in enumerate(parts) if part]
        return np.frombuffer(b"".join(data), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The vocabulary strings of ``ids`` in a row; broken UTF-8 becomes replacement characters."""
        return b"".join(map(self.strings.__getitem__, ids.tolist())).decode("utf-8", "replace")


def id_lists(rows: list[np.ndarray]) -> pa.ListArray:
    """Arrays of token ids as one Arrow column."""
    ends = np.cumsum([0, *map(len, rows)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *rows])))


class _Numbers(dict):
    """A number for each string, counted from 0 in the order of first use."""

    def __missing__(self, string: str) -> int:
        number = self[string] = len(self)
        return number


class LibraryCodec:
    """Encoder that asks the tokenizer file's own library, once for each piece between two spaces."""

    def __init__(self, definition: str):
        # Spark runs a task for each core already; threads inside the tasks would only get in each other's way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        added = [token.content for token in self.library.get_added_tokens_decoder().values()]
        self.entries = 1 + max(self.library.get_vocab(with_added_tokens=True).values())
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.forget()

    def forget(self) -> None:
        """Give back the memory that the pieces seen so far take."""
        self.numbers = _Numbers()
        # The ids of all pieces in a row, and where those of each piece begin and end.
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _pieces(self, text: str) -> list[str]:
        """The parts of ``text`` that can be encoded one by one; the first has a space before it, the others have lost theirs."""
        if self.added and self.added.search(text):
            return [" " + text]
        pieces = _BETWEEN_WORDS.split(text) if _WIDE_SPACE.search(text) or text[:1] == " " or text[-1:] == " " else text.split(" ")
        pieces[0] = " " + pieces[0]
        return pieces

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each whole text."""
        if len(self.numbers) > REMEMBERED_PIECES:
            self.forget()
        parts = [self._pieces(text) for text in texts]
        known, count = len(self.numbers), np.array([len(part) for part in parts], np.int64)
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(parts)), np.int64, count.sum())
        new = [piece[1:] if piece[:1] == " " else " " + piece for piece in islice(self.numbers, known, None)]
        found = [encoding.ids for encoding in self.library.encode_batch_fast(new, add_special_tokens=False)]
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int32))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(ids) for ids in found], dtype=np.int64))
        starts, sizes = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        stops = np.cumsum(sizes)
        ids = self.ids[np.arange(sizes.sum()) + np.repeat(starts - stops + sizes, sizes)]
        bounds = np.append(0, stops)[np.append(0, np.cumsum(count))].tolist()
        return [ids[start:stop] for start, stop in zip(bounds, bounds[1:])]


@lru_cache(maxsize=1)
def worker_codec(definition: str) -> LibraryCodec:
    """The codec that all tasks of a worker process share, one after the other."""
    return LibraryCodec(definition)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BATCH_DOCUMENTS):
            yield batch.slice(start, BATCH_DOCUMENTS)


def _with_codec(spark_frame: DataFrame, tokenizer_file: str, step: Callable, schema: str) -> DataFrame:
    """Run ``step(codec, batch)`` over the table; the vocabulary, a few MB, is sent to the executors."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark_frame.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = BytePairCodec(definition.value)
        for batch in _chunks(batches):
            yield step(codec, batch)

    return spark_frame.mapInArrow(run, schema)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs`` (``doc_id``, ``text``, others ignored).

    The ids are those of the tokenizer file's library without special tokens at the ends.  A null text has no ids.
    """

    def encode(codec: BytePairCodec, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = [codec.encode(text or "") for text in batch.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), id_lists(ids)], ["doc_id", "ids"])

    return _with_codec(docs.select("doc_id", "text"), tokenizer_file, encode, "doc_id long, ids array<int>")


def decode_documents(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``text`` to a table of ``doc_id, ids``; null ids give an empty text."""

    def decode(codec: BytePairCodec, batch: pa.RecordBatch) -> pa.RecordBatch:
        column = batch.column("ids")
        texts = [codec.decode(ids.values.to_numpy()) if ids.is_valid else "" for ids in column]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), column, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return _with_codec(tokens.select("doc_id", "ids"), tokenizer_file, decode, "doc_id long, ids array<int>, text string")
