"""Groups of similar items, from keys that similar items share.

An item is filed under several keys such that two similar items have a key in
common.  Comparing all pairs of a key would make rows with the square of its list, so one
item of each key is compared with all others first.  A group of near copies becomes
one component that way.  Only keys that still hold several components are compared in full: short
lists pair by pair, long ones in blocks that are compared as a whole inside a task and give back no
more links than it takes to connect them.
The largest component of a list is not compared with itself again.  No link between components is lost, and no list is held in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isp_analytics.llm.common import WIDE_ROWS, saved
from isp_analytics.llm.components import connected_components

#: Lists up to this length are compared pair by pair.
SHORT_LIST = 12

#: Items of a longer list that are compared at once, with themselves or with as many others.
BLOCK_ITEMS = 256

_POSTING = ["key", "size", "item"]


def _shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep one row per item and key, for keys with two items or more.

    Rows come sorted by key and item, so comparing neighbours is enough, however
    long a key's list is; only one row is carried from batch to batch.
    """
    held, held_shared = None, False
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if rows.empty:
            continue
        key, item = rows["key"].to_numpy(), rows["item"].to_numpy()
        rows = rows[np.append(True, (key[1:] != key[:-1]) | (item[1:] != item[:-1]))]
        key = rows["key"].to_numpy()
        same = np.concatenate([[held_shared], key[1:] == key[:-1], [False]])
        shared = same[1:] | same[:-1]
        held, held_shared = rows[-1:], shared[-1]
        yield rows[:-1][shared[:-1]]
    if held is not None and held_shared:
        yield held


def shared_keys(postings: DataFrame) -> DataFrame:
    """The rows of ``postings`` (``key``, ``size``, ``item``, all long) whose key has several items, once each."""
    rows = postings.select(*_POSTING).repartition("key").sortWithinPartitions(*_POSTING)
    return saved(rows.mapInPandas(_shared, "key long, size long, item long"), "linking")


def _paired(skip: int, leaders: int, size_ratio: float):
    """Pairs of the items ranked ``skip`` to ``skip + leaders`` under a key with all later items of the key."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, rank, heads = None, 0, []
        for batch in batches:
            out = set()
            for row_key, size, item, part in zip(batch["key"], batch["size"], batch["item"], batch["part"]):
                if row_key != key:
                    key, rank, heads = row_key, 0, []
                for head, head_size, head_part in heads:
                    if head_part != part and head_size >= size_ratio * size:
                        out.add((head, item))
                if skip <= rank < skip + leaders:
                    heads.append((item, size, part))
                rank += 1
            yield pd.DataFrame(list(out), columns=["leader", "member"], dtype="int64")

    return run


def _compared(similar: Callable[[bytes, list[bytes]], list[bool]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for leader, rows in batch.groupby("leader", sort=False):
                verdicts = similar(rows["leader_content"].iloc[0], list(rows["content"]))
                out += [(leader, member) for member, linked in zip(rows["member"], verdicts) if linked]
            yield pd.DataFrame(out, columns=["leader", "member"], dtype="int64")

    return run


def smallest_linked(linked: np.ndarray, items: np.ndarray) -> np.ndarray:
    """The smallest item that links of the square matrix ``linked`` lead to from each of ``items``."""
    root = items
    while len(items):
        lower = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    return root


def _compared_block(links_among: Callable[[list[bytes]], np.ndarray]):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        items = rows["item"].to_numpy()
        root = smallest_linked(links_among(list(rows["content"])), items)
        return pd.DataFrame({"leader": root, "member": items})[root != items]

    return run


def linked_groups(
    postings: DataFrame,
    contents: DataFrame,
    similar: Callable[[bytes, list[bytes]], list[bool]],
    links_among: Callable[[list[bytes]], np.ndarray],
    size_ratio: float = 0.0,
) -> DataFrame:
    """``node, component`` for each item that is linked with another one.

    ``postings`` are those of ``shared_keys``; ``contents`` has the ``content`` (binary) of every
    ``item`` in them.  ``similar(content, others)`` decides which of the others are linked, and
    ``links_among(contents)`` does so for all pairs, as a square matrix.
    Items whose smaller ``size`` is less than ``size_ratio`` times the larger are known not to be linked.
    """

    def links(rows: DataFrame, skip: int, leaders: int) -> DataFrame:
        pairs = (
            rows.repartition("key")
            .sortWithinPartitions(*_POSTING)
            .mapInPandas(_paired(skip, leaders, size_ratio), "leader long, member long")
            .distinct()
        )
        members = pairs.join(contents.withColumnRenamed("item", "member"), "member")
        heads = contents.select(F.col("item").alias("leader"), F.col("content").alias("leader_content"))
        found = members.join(heads, "leader").mapInPandas(_compared(similar), "leader long, member long")
        return saved(found, "linking", WIDE_ROWS)

    first = links(postings.withColumn("part", F.col("item")), 0, 1)
    parts = saved(connected_components(first, "leader", "member"), "linking")
    labelled = postings.join(parts, F.col("item") == F.col("node"), "left").select(
        *_POSTING, F.coalesce("component", "item").alias("part")
    )
    labelled = saved(labelled, "linking")
    parts_of = labelled.repartition("key").groupBy("key", "part").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("item")).alias("digest"))
    several = parts_of.groupBy("key").agg(
        F.count("*").alias("parts"),
        F.sum("n").alias("items"),
        F.max("n").alias("most"),
        F.max_by("part", "n").alias("main"),
        F.bit_xor("digest").alias("digest"),
    )
    # Near copies share most of their keys; a list of the same items is compared once.
    several = several.where("parts > 1 and items > 2").dropDuplicates(["items", "digest"]).drop("parts", "digest")
    several = saved(several, "linking")
    open_keys = saved(labelled.join(several, "key"), "linking")
    short = links(open_keys.where(F.col("items") <= SHORT_LIST), 1, SHORT_LIST)

    # The items of a key's largest component are linked already, so their blocks only meet those of the others, which come first.
    long = open_keys.where(F.col("items") > SHORT_LIST).withColumn("inside", F.col("part") == F.col("main"))
    outer, inner = (F.ceil(count / BLOCK_ITEMS).cast("int") for count in (F.col("items") - F.col("most"), F.col("most")))
    own = F.when(F.col("inside"), outer + F.pmod(F.xxhash64("item"), inner)).otherwise(F.pmod(F.xxhash64("item"), outer)).cast("int")
    met = F.when(F.col("inside"), outer).otherwise(outer + inner)
    dealt = long.select("key", "item", own.alias("block"), F.explode(F.sequence(F.lit(0), met - 1)).alias("other"))
    dealt = dealt.select("key", "item", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    blocks = dealt.join(contents, "item").groupBy("key", "low", "high")
    inside = saved(blocks.applyInPandas(_compared_block(links_among), "leader long, member long"), "linking")
    return saved(connected_components(first.union(short).union(inside), "leader", "member"), "linking")
