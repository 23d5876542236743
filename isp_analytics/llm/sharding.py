"""Balanced label propagation: even shards that keep linked documents together.

Documents start out dealt evenly over the shards.  In every round each group of
linked documents names the shard that holds most of it, and its members elsewhere
ask to move there.  Quotas between the shards settle how many may: two
shards swap equal numbers, and a shard takes in more where it has unlinked documents to
give away, which then fill the places that became free elsewhere.  Every move is thus part of an
exchange, so the sizes never change, while the number of links cut between
shards falls until hardly anybody gains by moving.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isp_analytics.llm.common import saved

#: About how many rows are numbered in one task.
CHUNK_ROWS = 10_000

#: Propagation ends with the round that moves less than this share of the rows.
SETTLED = 0.001


def _numbered(df: DataFrame, *keys: str) -> DataFrame:
    """Add ``number``, counting from 0 within ``keys``, without gathering a key in one task.

    Rows are numbered within the chunks of a key; the sizes of earlier chunks are added.
    """
    sizes = df.groupBy(*keys, "chunk").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, "chunk", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy(*keys, "chunk").orderBy("doc_id", "link")
    ranked = df.withColumn("number", F.row_number().over(inside) - 1)
    return ranked.join(starts, [*keys, "chunk"]).withColumn("number", F.col("number") + F.col("start")).drop("start")


def _by_shard(values: list[int], shard: Column) -> Column:
    """Look up a number per shard in a short list."""
    return F.element_at(F.array(*(F.lit(int(v)) for v in values)), shard + 1)


def _quotas(wanted: dict[tuple[int, int], int], spare: list[int]) -> dict[tuple[int, int], int]:
    """How many movers may go from shard to shard so that no shard grows by more than it has to spare.

    Two shards swap what both want; the rest of a wish is met with fillers of the shard wished for.
    """
    quota, spare = {}, list(spare)
    for (at, to), n in sorted(wanted.items()):
        swapped = min(n, wanted.get((to, at), 0))
        extra = min(n - swapped, spare[to])
        quota[at, to] = swapped + extra
        spare[to] -= extra
    return quota


def _asked_moves(state: DataFrame, roomy: list[int]) -> DataFrame:
    """Add ``role`` and ``place``: a ``mover`` with the shard it asks for, or an unlinked ``filler`` with its own shard."""
    held = state.where("linked").groupBy("link", "shard").agg(F.count("*").alias("members"))
    weight = F.struct("members", F.xxhash64("link", "shard").alias("tie"), "shard")
    has_room = F.col("shard").isin(roomy)
    wishes = saved(
        held.groupBy("link").agg(
            F.max(F.when(has_room, weight)).alias("best"),
            F.map_from_entries(F.collect_list(F.struct("shard", F.struct("members", F.xxhash64("link", "shard"))))).alias("held"),
        ),
        "shards",
    )
    gains = F.struct("best.members", "best.tie") > F.element_at("held", F.col("shard"))
    return (
        state.join(wishes, "link", "left")
        .withColumn("role", F.when(~F.col("linked"), "filler").when((F.col("best.shard") != F.col("shard")) & gains, "mover"))
        .withColumn("place", F.when(F.col("role") == "mover", F.col("best.shard")).otherwise(F.col("shard")))
        .drop("best", "held")
    )


def balanced_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Deal every row of ``docs`` (``doc_id``, ``text``, others ignored) over ``shards`` shards of equal row counts.

    Documents of equal text are linked.  Returns ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``,
    ``shard`` and ``slot``, which counts from 0 without gaps in each shard.  The row counts of two shards
    differ by one at most, also if a group of copies is larger than a shard: it then
    fills several.  A null text counts as an empty one; repeated rows are dealt one by one; an
    empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text, F.crc32(text.cast("binary"))).alias("link"),
    )
    rows = saved(rows, "shards")
    chunks = -(-rows.count() // CHUNK_ROWS) or 1
    copied = saved(rows.groupBy("link").agg(F.count("*").alias("copies")).where("copies > 1").select("link"), "shards")
    start = rows.join(copied.withColumn("linked", F.lit(True)), "link", "left").select(
        *rows.columns,
        F.coalesce("linked", F.lit(False)).alias("linked"),
        F.pmod(F.xxhash64("doc_id", "link"), F.lit(chunks)).alias("chunk"),
        F.lit(0).alias("all"),
    )
    state = _numbered(start, "all").select(
        *rows.columns, "linked", "chunk", F.pmod("number", F.lit(shards)).cast("int").alias("shard")
    )
    state, roomy, total = saved(state, "shards"), list(range(shards)), rows.count()
    while roomy:
        asked = _asked_moves(state, roomy)
        idle = asked.where("role is null").withColumn("number", F.lit(None).cast("long"))
        asked = saved(_numbered(asked.where("role is not null"), "role", "shard", "place").unionByName(idle), "shards")
        # One count per role and pair of shards: these few numbers steer the round.
        counts = asked.where("role is not null").groupBy("role", "shard", "place").count().collect()
        wanted = {(r.shard, r.place): r["count"] for r in counts if r.role == "mover"}
        spare = [sum(r["count"] for r in counts if r.role == "filler" and r.shard == s) for s in range(shards)]
        quota = _quotas(wanted, spare)
        if not any(quota.values()):
            break
        gain = [sum(n * ((to == s) - (at == s)) for (at, to), n in quota.items()) for s in range(shards)]
        given, free = [max(0, g) for g in gain], [max(0, -g) for g in gain]
        moves = F.col("number") < F.element_at(
            F.array(*(F.lit(quota.get((at, to), 0)) for at in range(shards) for to in range(shards))),
            F.col("shard") * shards + F.col("place") + 1,
        )
        # Fillers that are given away, counted through all shards, take the free places in order.
        turn = F.col("number") + _by_shard([0, *accumulate(given)][:shards], F.col("shard"))
        place = F.size(F.filter(F.array(*(F.lit(upto) for upto in accumulate(free))), lambda upto: upto <= turn))
        moved = (
            F.when((F.col("role") == "mover") & moves, F.col("place"))
            .when((F.col("role") == "filler") & (F.col("number") < _by_shard(given, F.col("shard"))), place)
            .otherwise(F.col("shard"))
        )
        state = saved(asked.withColumn("shard", moved.cast("int")).select(*state.columns), "shards")
        full = {to for pair, n in wanted.items() if n > quota[pair] for to in pair[1:]}
        if not full and sum(quota.values()) < SETTLED * total:
            break
        roomy = [s for s in roomy if s not in full]
    return _numbered(state, "shard").select("doc_id", "size", "text_crc32", "shard", F.col("number").cast("long").alias("slot"))
