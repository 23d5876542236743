"""Finding repeats: subscribers who share contacts, and write requests that were sent again.

Neither job compares every pair of rows in a group.  Subscribers are linked
through *contact keys* (a normalised email or the last ten digits of a phone
number): each subscriber points at its keys, and connected components are
found by alternately taking the smallest label over each key's subscribers
and over each subscriber's keys.  Both steps are ``groupBy().min()``, which
combine map-side, so a key shared by a third of all subscribers costs one
partial row per partition.  Resent calls form bursts of equal calls; a burst
received in order is settled by window functions, and only one out of order is
joined with itself, on (payload, minute) and the minute before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isp_analytics.functions.expressions import wall_clock_micros

#: White space trimmed from emails: Unicode white space and the ASCII separator controls.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def email_key(email: Column) -> Column:
    """An email trimmed of white space at both ends and lower-cased; NULL when empty."""
    norm = F.lower(F.regexp_replace(email, _EDGE_SPACE, ""))
    return F.when(F.length(norm) > 0, norm)


def phone_key(phone: Column) -> Column:
    """The last ten digits of a phone number with at least ten digits; NULL otherwise."""
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))


def _settled_step(labels: DataFrame, candidates: DataFrame, node: str) -> tuple[DataFrame, bool]:
    """Lower each ``label`` to its ``candidate`` and on to the label which that node itself has.

    The second step halves the way to the smallest label, so long chains take few rounds.  Also
    returns whether nothing changed.  Each round cuts the lineage with a checkpoint.
    """
    lowered = labels.join(candidates, node, "left").select(
        node, F.col("label").alias("_before"), F.least("label", F.coalesce("candidate", "label")).alias("label")
    )
    onward = labels.select(F.col(node).alias("label"), F.col("label").alias("_onward"))
    stepped = lowered.join(onward, "label", "left").select(
        node, "_before", F.least("label", F.coalesce("_onward", "label")).alias("label")
    ).checkpoint()
    return stepped.drop("_before"), stepped.where("label < _before").isEmpty()


def propagate_min_label(edges: DataFrame, node: str, key: str) -> DataFrame:
    """Smallest ``node`` id in each connected component of the bipartite ``node``-``key`` graph.

    Returns ``(node, label)`` for every node with at least one edge.
    """
    edges = edges.select(node, key).distinct().checkpoint()
    labels = edges.select(node).distinct().withColumn("label", F.col(node)).checkpoint()
    settled = False
    while not settled:
        key_labels = edges.join(labels, node).groupBy(key).agg(F.min("label").alias("key_label"))
        candidates = edges.join(key_labels, key).groupBy(node).agg(F.min("key_label").alias("candidate"))
        labels, settled = _settled_step(labels, candidates, node)
    return labels


def duplicate_subscriber_groups(subscriber: DataFrame) -> DataFrame:
    """Subscribers linked, directly or through others, by a shared email or phone number.

    One row per subscriber in a group of two or more: ``group_id`` is the
    smallest customer id of the group and ``group_size`` its number of subscribers.
    """
    keys = subscriber.select(
        "customer_id",
        F.concat(F.lit("e:"), email_key(F.col("email"))).alias("k1"),
        F.concat(F.lit("p:"), phone_key(F.col("phone_number"))).alias("k2"),
    )
    edges = (
        keys.select("customer_id", F.col("k1").alias("contact"))
        .unionByName(keys.select("customer_id", F.col("k2").alias("contact")))
        .where(F.col("contact").isNotNull())
    )
    labels = propagate_min_label(edges, "customer_id", "contact")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2)
    return labels.join(sizes, "label").select("customer_id", F.col("label").alias("group_id"), "group_size")


PAYLOAD_COLUMNS = (
    "customer_id", "plan_id", "employee_id", "application_id", "new_status_id", "connection_id",
    "equipment_ids", "reason", "amount", "payment_method",
)

#: A resend arrives at most this many seconds after the call it repeats.
RESEND_WINDOW_SECONDS = 60


def _bursts(calls: DataFrame, width: int) -> DataFrame:
    """``calls`` (``call_id, payload, t``) with ``slot``, ``original`` and ``mixed`` of their burst.

    Equal calls belong to one burst as long as no two neighbours in time are more than
    ``width`` apart.  ``original`` is the burst's smallest ``call_id``; ``mixed`` tells whether
    some call was received before one made earlier.  Calls are reduced to one row per payload
    and slot of ``width`` first, so a payload repeated all year does not end up in one sort.
    """
    calls = calls.withColumn("slot", F.floor(F.col("t") / width).cast("bigint")).checkpoint()
    received = Window.partitionBy("payload", "slot").orderBy("call_id")
    slots = (
        calls.withColumn("back", F.coalesce(F.lag("t").over(received) > F.col("t"), F.lit(False)))
        .groupBy("payload", "slot")
        .agg(
            F.min("t").alias("begin"), F.max("t").alias("end"), F.min("call_id").alias("low"), F.max("call_id").alias("high"),
            F.max("back").alias("back"),
        )
    )
    in_time = Window.partitionBy("payload").orderBy("slot")
    follows = F.coalesce(F.col("begin") - F.lag("end").over(in_time) <= width, F.lit(False))
    slots = slots.withColumn("follows", follows).withColumn("before", F.lag("high").over(in_time))
    numbered = slots.withColumn("burst", F.sum((~F.col("follows")).cast("int")).over(in_time))
    burst = Window.partitionBy("payload", "burst")
    marked = numbered.select(
        "payload", "slot",
        F.min("low").over(burst).alias("original"),
        F.max(F.col("back") | (F.col("follows") & (F.col("before") > F.col("low")))).over(burst).alias("mixed"),
    )
    return calls.join(marked, ["payload", "slot"]).checkpoint()


def resent_calls(calls: DataFrame, window_seconds: int = RESEND_WINDOW_SECONDS) -> DataFrame:
    """Calls that resend an earlier call, each pointed at the first call of its chain.

    Call B resends call A when A has a smaller ``call_id``, the same type and
    payload (NULLs equal, arrays element by element), and B's ``called_at`` is
    0 to ``window_seconds`` seconds after A's.  ``original_call_id`` is the
    smallest ``call_id`` reachable by following resends back.

    In a burst received in the order in which it was made, every call leads back to the
    first.  Only bursts with calls out of order are followed link by link.
    """
    width = window_seconds * 1_000_000
    keyed = _bursts(
        calls.select(
            "call_id",
            F.concat_ws("|", F.col("call_type"), F.to_json(F.struct(*PAYLOAD_COLUMNS))).alias("payload"),
            wall_clock_micros(F.col("called_at")).alias("t"),
        ).where(F.col("t").isNotNull()),
        width,
    )
    in_order = keyed.where(~F.col("mixed") & (F.col("call_id") != F.col("original"))).select(
        "call_id", F.col("original").alias("original_call_id")
    )
    mixed = keyed.where("mixed")
    later = mixed.select(F.col("call_id").alias("b"), "payload", F.col("t").alias("tb"), "slot")
    # An earlier call lies in the resend's own slot or the one before.
    earlier = mixed.select(
        F.col("call_id").alias("a"), "payload", F.col("t").alias("ta"),
        F.explode(F.array(F.col("slot"), F.col("slot") + 1)).alias("slot"),
    )
    edges = (
        later.join(earlier, ["payload", "slot"])
        .where((F.col("a") < F.col("b")) & (F.col("tb") - F.col("ta")).between(0, width))
        .select("b", "a")
        .distinct()
        .checkpoint()
    )
    labels = edges.select(F.col("a").alias("node")).unionByName(edges.select(F.col("b").alias("node"))).distinct()
    labels = labels.withColumn("label", F.col("node")).checkpoint()
    settled = False
    while not settled:
        candidates = (
            edges.join(labels.withColumnRenamed("node", "a"), "a")
            .groupBy(F.col("b").alias("node"))
            .agg(F.min("label").alias("candidate"))
        )
        labels, settled = _settled_step(labels, candidates, "node")
    resends = edges.select(F.col("b").alias("node")).distinct()
    followed = labels.join(resends, "node").select(F.col("node").alias("call_id"), F.col("label").alias("original_call_id"))
    return in_order.unionByName(followed)
