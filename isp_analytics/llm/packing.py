"""Training sequences of related documents, found with a sharded BM25 index.

Long documents fill whole sequences by themselves.  What remains of each document goes to a shard of
the index together with documents that begin alike in a random order of tokens, so that related ones tend to meet.  A shard is an inverted
index of token ids with BM25 weights; the document frequencies are those of the whole corpus.  One
document starts a sequence, the index returns its unused neighbours, and these fill the sequence from the
nearest on.  The last one is cut where the sequence ends, and what is left of it starts the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isp_analytics.llm.bpe import LibraryCodec, worker_codec
from isp_analytics.llm.common import WIDE_ROWS, saved

#: Tokens in a sequence, and the id that ends each document.
SEQUENCE_TOKENS, END_ID = 2_048, 1

#: Documents in a shard of the index, and terms of a document that its query consists of: those with the highest weight.
SHARD_DOCUMENTS, QUERY_TERMS = 512, 24

#: The usual constants of BM25: how soon a repeated term stops counting, and how far length is made up for.
SATURATION, LENGTH_SHARE = 1.2, 0.75

#: Partial document frequencies that one task adds up.
ADDED_AT_ONCE = 64

_PIECE = "doc_id long, start long, doc_tokens long, theme int, next_theme int, ids binary"


def _encoded(definition, width: str):
    """Pieces of each document's ids, and at the end one row with the document frequencies of the task."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = worker_codec(definition.value)
        size = codec.entries
        order = np.random.default_rng(0).permutation(size)
        frequencies = np.zeros(size, np.int64)
        names = [field.split()[0] for field in _PIECE.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, encoded in zip(batch["doc_id"], codec.encode_all([text or "" for text in batch["text"]])):
                ids = np.append(encoded, np.int32(END_ID))
                present = np.unique(ids)
                frequencies[present] += 1
                ranks = np.sort(order[present])
                themes = int(ranks[0]), int(ranks[min(1, len(ranks) - 1)])
                rows += [
                    (doc_id, start, len(ids), *themes, ids[start : start + SEQUENCE_TOKENS].astype(width).tobytes())
                    for start in range(0, len(ids), SEQUENCE_TOKENS)
                ]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})
        # The worker process goes on to other steps, which need the memory.
        codec.forget()
        yield pd.DataFrame([(None, -1, 0, 0, 0, frequencies.tobytes())], columns=names).astype({"doc_id": "Int64"})

    return run


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = None
    for batch in batches:
        for data in batch["ids"]:
            part = np.frombuffer(data, np.int64)
            total = part if total is None else total + part
    if total is not None:
        yield pd.DataFrame({"ids": [total.tobytes()]})


def _document_frequencies(partial: DataFrame) -> np.ndarray:
    """One number per vocabulary entry, added up in a tree so that no task reads more than a few rows."""
    rows = partial.count()
    while rows > 1:
        rows = -(-rows // ADDED_AT_ONCE)
        partial = saved(partial.repartition(rows).mapInPandas(_summed, "ids binary"), "packing")
        rows = partial.count()
    first = partial.first()
    return np.frombuffer(first.ids, np.int64) if first else np.zeros(1, np.int64)


class Shard:
    """BM25 inverted index of a bounded number of documents, given as arrays of token ids."""

    def __init__(self, documents: list[np.ndarray], rarity: np.ndarray):
        lengths = np.array([len(ids) for ids in documents], np.float64)
        share = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * lengths / lengths.mean())
        terms, owners, weights, self.queries = [], [], [], []
        for number, ids in enumerate(documents):
            found, uses = np.unique(ids, return_counts=True)
            weight = rarity[found] * uses * (SATURATION + 1) / (uses + share[number])
            terms.append(found)
            owners.append(np.full(len(found), number))
            weights.append(weight)
            self.queries.append(found[np.argsort(-weight, kind="stable")[:QUERY_TERMS]])
        terms = np.concatenate(terms)
        order = np.argsort(terms, kind="stable")
        self.terms, self.owners, self.weights = terms[order], np.concatenate(owners)[order], np.concatenate(weights)[order]

    def neighbours(self, number: int) -> np.ndarray:
        """All documents from the nearest to the farthest from document ``number``."""
        low, high = (np.searchsorted(self.terms, self.queries[number], side) for side in ("left", "right"))
        at = np.concatenate([np.arange(a, b) for a, b in zip(low, high)])
        scores = np.bincount(self.owners[at], self.weights[at], len(self.queries))
        return np.argsort(-scores, kind="stable")


def _filled(pieces: list[tuple], rarity: np.ndarray, last: bool) -> tuple[list[list[tuple]], list[tuple]]:
    """Sequences of ``pieces`` (document, its tokens, start, ids), and the pieces left over.

    All sequences are full.  After the ``last`` shard the rest is cut at powers of two, which need no padding.
    """
    shard = Shard([piece[3] for piece in pieces], rarity)
    unused, sequences, tail = dict.fromkeys(range(len(pieces))), [], None
    left = sum(len(piece[3]) for piece in pieces)
    while left >= SEQUENCE_TOKENS or (last and left):
        room = SEQUENCE_TOKENS if left >= SEQUENCE_TOKENS else 1 << left.bit_length() - 1
        left, sequence = left - room, []
        number, piece = tail or (next(iter(unused)), None)
        order = iter(shard.neighbours(number))
        while True:
            if piece is None:
                piece = pieces[number]
                del unused[number]
            doc_id, tokens, start, ids = piece
            sequence.append((doc_id, tokens, start, ids[:room]))
            tail = (number, (doc_id, tokens, start + room, ids[room:])) if len(ids) > room else None
            room -= min(room, len(ids))
            if not room:
                break
            number, piece = next(other for other in order if other in unused), None
        sequences.append(sequence)
    return sequences, [*([tail[1]] if tail else []), *(pieces[number] for number in unused)]


def _packed(rarity, width: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 33
        held: list[tuple] = []
        made = 0

        def rows(last: bool) -> pd.DataFrame:
            nonlocal held, made
            sequences, held = _filled(held, rarity.value, last)
            out = []
            for sequence in sequences:
                offset = 0
                for doc_id, tokens, start, ids in sequence:
                    out.append((doc_id, start, tokens, 2 * (first + made) + 1, offset, ids.astype("<u4").tobytes()))
                    offset += len(ids)
                made += 1
            return pd.DataFrame(out, columns=["doc_id", "start", "doc_tokens", "sequence_id", "offset", "ids"]).astype({"doc_id": "Int64"})

        for batch in batches:
            for doc_id, tokens, start, data in zip(batch["doc_id"], batch["doc_tokens"], batch["start"], batch["ids"]):
                held.append((doc_id, tokens, start, np.frombuffer(data, width)))
                if len(held) >= SHARD_DOCUMENTS:
                    yield rows(last=False)
        if held:
            yield rows(last=True)

    return run


def _whole(width: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(ids=[np.frombuffer(data, width).astype("<u4").tobytes() for data in batch["ids"]])

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id``, ``text``, others ignored) into sequences of ``SEQUENCE_TOKENS`` tokens.

    A document is its token ids and ``END_ID``; a null text is only that id.  Returns one row per piece of a document:
    ``doc_id``, ``start`` (ids of the document before the piece), ``doc_tokens``, ``sequence_id``, ``offset`` in the
    sequence, and ``ids`` as unsigned 4-byte numbers, low byte first.  Every id is in exactly one piece.  All sequences are full
    but for a few at the end of each partition, whose lengths are powers of two.  Repeated rows are packed one by one; an empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    entries = LibraryCodec(text).entries
    width = "<u2" if entries <= 65_536 else "<u4"
    encoded = docs.select("doc_id", "text").mapInPandas(_encoded(spark.sparkContext.broadcast(text), width), _PIECE)
    encoded = saved(encoded, "packing", WIDE_ROWS)
    frequencies = _document_frequencies(encoded.where("start < 0").select("ids"))
    total = frequencies.max()
    # As large as the vocabulary.
    rarity = spark.sparkContext.broadcast(np.log1p((total - frequencies + 0.5) / (frequencies + 0.5)))

    schema = "doc_id long, start long, doc_tokens long, sequence_id long, offset int, ids binary"
    full = F.octet_length("ids") == SEQUENCE_TOKENS * np.dtype(width).itemsize
    pieces = encoded.where("start >= 0")
    whole = pieces.where(full).select(
        "doc_id", "start", "doc_tokens", (2 * F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).alias("offset"), "ids"
    )
    # The document id at the end of the key lets a group of copies fill several shards.
    key = ["theme", "next_theme", "doc_id", "start"]
    parts = pieces.where(~full).repartitionByRange(*key).sortWithinPartitions(*key)
    return whole.mapInPandas(_whole(width), schema).union(parts.mapInPandas(_packed(rarity, width), schema))
