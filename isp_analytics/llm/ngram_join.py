"""Groups of documents whose word n-gram sets have a high Jaccard similarity.

Every document is its set of n-grams in one global order.  Sets are kept in prefix
trees: documents that begin with the same n-grams share a path.  A single order
would separate two similar sets whose first n-grams differ, so a forest is
used: each tree has its own global order, and two sets meet if their first
``DEPTH`` n-grams agree in any of them.  At a similarity of 0.8 a pair of long texts fails to
meet in all ``TREES`` trees with a probability of about 5e-8.  Small sets would fail more often, so
they are also filed under so many of their first n-grams that two similar ones must have one in common.  Whatever meets is
compared on the complete sets, again through a prefix tree: sets that share
their beginning share the overlap counted so far, and a branch is left as soon as what
remains can no longer reach the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isp_analytics.llm.common import WIDE_ROWS, saved
from isp_analytics.llm.linking import linked_groups, shared_keys
from isp_analytics.llm.shingles import WordHashes, mixed, shingle_set

#: Prefix trees, and n-grams on the path under which a set is filed in each.
TREES, DEPTH = 32, 4

#: N-grams in a set that is also filed under its first ones.
SMALL_SET = 25

#: N-grams that are counted at once when all sets of a block are compared.
COUNTED_AT_ONCE = 8_192

_ORDERS = mixed(np.arange(1, TREES + 1, dtype=np.uint64)) | np.uint64(1)


def tree_paths(ngrams: np.ndarray) -> np.ndarray:
    """Key of the path that leads to a set in each tree."""
    ranked = ngrams[None, :] * _ORDERS[:, None]
    if len(ngrams) > DEPTH:
        ranked = np.partition(ranked, DEPTH - 1, axis=1)[:, :DEPTH]
    total = _ORDERS.copy()
    for place in np.sort(ranked, axis=1).T:
        total = mixed(total + place)
    return total.view(np.int64)


def set_keys(ngrams: np.ndarray, percent: int) -> np.ndarray:
    """All keys of a set.  Two sets of up to ``SMALL_SET`` n-grams with a similarity of ``percent`` per cent always share one."""
    paths = tree_paths(ngrams)
    if len(ngrams) > SMALL_SET:
        return paths
    # A similar set holds this share of the n-grams at least, so it lacks fewer than the first ones that are taken.
    common = -(-percent * len(ngrams) // 100)
    return np.append(paths, ngrams[: len(ngrams) - common + 1].view(np.int64))


def prefix_tree_overlaps(query: np.ndarray, sets: list[np.ndarray], needed: list[int]) -> list[int]:
    """Common elements of ``query`` with each set, or -1 where ``needed`` is out of reach.

    ``sets`` are sorted arrays in lexicographic order, which is the order in which
    a depth-first walk of their prefix tree meets them.  Only what follows the part
    shared with the set before is looked up.
    """
    found: list[int] = []
    path, counts = np.empty(0, np.uint64), np.zeros(1, np.int64)
    for ngrams, least in zip(sets, needed):
        span = min(len(path), len(ngrams))
        differ = np.flatnonzero(path[:span] != ngrams[:span])
        shared = int(differ[0]) if len(differ) else span
        if counts[shared] + min(len(ngrams) - shared, len(query)) < least:
            found.append(-1)
            path, counts = ngrams[:shared], counts[: shared + 1]
            continue
        rest = ngrams[shared:]
        at = np.minimum(np.searchsorted(query, rest), len(query) - 1)
        counts = np.concatenate([counts[: shared + 1], counts[shared] + np.cumsum(query[at] == rest)])
        path = ngrams
        found.append(int(counts[-1]) if counts[-1] >= least else -1)
    return found


def _filed(width: int, percent: int):
    """Size and digest of each document's n-gram set, and the keys under which it is filed."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ngrams = shingle_set(text, width, known)
                key = xxhash.xxh3_64_intdigest(ngrams.tobytes()) - 2**63 if len(ngrams) else None
                rows.append((doc_id, len(ngrams), key, set_keys(ngrams, percent) if len(ngrams) else None))
            # As objects: next to a null, pandas would round the keys.
            out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "keys"], dtype="object")
            yield out.astype({"doc_id": "Int64", "set_key": "Int64"})

    return run


def _sets(width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            rows = []
            for key, text in zip(batch["set_key"], batch["text"]):
                data = shingle_set(text, width, known).tobytes()
                if data and xxhash.xxh3_64_intdigest(data) - 2**63 == key:
                    rows.append((key, data))
            yield pd.DataFrame(rows, columns=["item", "content"])

    return run


def _similar(percent: int):
    """Which of the sets have a Jaccard similarity of ``percent`` per cent or more with the first one."""

    def run(content: bytes, others: list[bytes]) -> list[bool]:
        query, sets = np.frombuffer(content, np.uint64), [np.frombuffer(other, np.uint64) for other in others]
        order = sorted(range(len(sets)), key=lambda n: sets[n].astype(">u8").tobytes())
        # common / (a + b - common) >= similarity, in whole numbers
        needed = [-(-percent * (len(query) + len(sets[n])) // (100 + percent)) for n in order]
        overlaps = dict(zip(order, prefix_tree_overlaps(query, [sets[n] for n in order], needed)))
        return [overlaps[n] >= 0 for n in range(len(sets))]

    return run


def _links_among(percent: int):
    """Links between any two of the sets, from the number of n-grams they have in common."""

    def run(contents: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(content, np.uint64) for content in contents]
        sizes = np.array([len(ngrams) for ngrams in sets])
        owners = np.repeat(np.arange(len(sets)), sizes)
        _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = uses[column] > 1
        owners, column = owners[shared], np.unique(column[shared], return_inverse=True)[1]
        common = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(column.max(initial=-1)) + 1, COUNTED_AT_ONCE):
            here = (column >= start) & (column < start + COUNTED_AT_ONCE)
            holds = np.zeros((len(sets), COUNTED_AT_ONCE), np.float32)
            holds[owners[here], column[here] - start] = 1
            common += holds @ holds.T
        linked = common * (100 + percent) >= percent * (sizes[:, None] + sizes[None, :])
        np.fill_diagonal(linked, False)
        return linked

    return run


def similar_document_groups(docs: DataFrame, width: int = 5, similarity: float = 0.8) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id``, ``text``, others ignored).

    Two documents are linked if the Jaccard similarity of their sets of ``width``-word
    n-grams is at least ``similarity`` (a multiple of 0.01).  ``component_id`` is the
    smallest ``doc_id`` that links lead to, the document's own included.  Documents with equal sets are
    one node.  Null and blank texts have no n-grams and no links: their component is their own id.
    Repeated rows each get a row; an empty table gives an empty result.
    """
    source, percent = docs.select("doc_id", "text"), round(similarity * 100)
    filed = saved(
        source.mapInPandas(_filed(width, percent), "doc_id long, n_shingles long, set_key long, keys array<long>"),
        "ngram-join",
        WIDE_ROWS,
    )
    postings = shared_keys(
        filed.where("set_key is not null").select(
            F.explode("keys").alias("key"), F.col("n_shingles").alias("size"), F.col("set_key").alias("item")
        )
    )
    met = postings.select(F.col("item").alias("set_key")).distinct()
    chosen = filed.groupBy("set_key").agg(F.min("doc_id").alias("chosen")).join(met, "set_key")
    texts = source.join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen"))).select("set_key", "text")
    sets = saved(texts.mapInPandas(_sets(width), "item long, content binary"), "ngram-join", WIDE_ROWS)
    parts = linked_groups(postings, sets, _similar(percent), _links_among(percent), similarity)

    grouped = filed.join(parts, F.col("set_key") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "set_key").alias("part")
    )
    grouped = saved(grouped, "ngram-join")
    names = saved(grouped.where("part is not null").groupBy("part").agg(F.min("doc_id").alias("component_id")), "ngram-join")
    return grouped.join(names, "part", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
