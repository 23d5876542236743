"""Duplicate subscribers, resent calls and estimates, checked against direct computations."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from fixture import SERVICE_CALL, SUBSCRIBER
from isp_analytics.operators import estimates, matching
from isp_analytics.plans import jobs
from isp_analytics.sources.tables import SCHEMAS, load_tables
from isp_analytics.streaming.calls import hourly_counts


def components(subscribers) -> dict[int, tuple[int, int]]:
    """Groups by shared contacts, computed with a union-find over every pair of keys."""
    parent: dict[int, int] = {}

    def find(x):
        while parent.get(x, x) != x:
            x = parent[x]
        return x

    keys: dict[tuple, list[int]] = {}
    for row in subscribers:
        cid, email, phone = row[0], row[3], row[4]
        if email is not None and email.strip().lower():
            keys.setdefault(("e", email.strip().lower()), []).append(cid)
        if phone is not None:
            digits = re.sub(r"[^0-9]", "", phone)
            if len(digits) >= 10:
                keys.setdefault(("p", digits[-10:]), []).append(cid)
    for ids in keys.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups: dict[int, list[int]] = {}
    for row in subscribers:
        groups.setdefault(find(row[0]), []).append(row[0])
    return {c: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for c in g}


def resends(calls) -> dict[int, int]:
    """Original call of every resend, by comparing every pair of calls."""
    def payload(c):
        return (c[2],) + tuple(tuple(v) if isinstance(v, list) else v for v in c[3:])

    parents: dict[int, list[int]] = {}
    for b in calls:
        for a in calls:
            if a[0] < b[0] and payload(a) == payload(b) and 0 <= (b[1] - a[1]).total_seconds() <= 60:
                parents.setdefault(b[0], []).append(a[0])

    def first(c):
        return min([c] + [first(p) for p in parents.get(c, [])])

    return {b: first(b) for b in parents}


def test_duplicate_groups_on_fixture(spark):
    df = spark.createDataFrame(SUBSCRIBER, SCHEMAS["subscriber"])
    got = {r.customer_id: (r.group_id, r.group_size) for r in matching.duplicate_subscriber_groups(df).collect()}
    # 1 and 2 share an email up to case and spaces; 2 and 3 share the last ten phone digits.
    assert got == components(SUBSCRIBER) == {1: (1, 3), 2: (1, 3), 3: (1, 3)}


def test_duplicate_groups_follow_long_chains(spark):
    # Made-up subscribers linked in a chain: email, then phone, then email, and so on.
    rows = []
    for i in range(1, 41):
        email = f"u{(i + 1) // 2}@chain.test" if i % 2 else f"u{i // 2}@chain.test"
        phone = f"+1 555 000 {((i // 2) * 2):04d}" if i % 2 == 0 else f"+1 555 000 {((i - 1) // 2 * 2):04d}"
        rows.append((i, None, None, email, phone, None, None, None, None, None, None, None))
    df = spark.createDataFrame(rows, SCHEMAS["subscriber"])
    got = {r.customer_id: (r.group_id, r.group_size) for r in matching.duplicate_subscriber_groups(df).collect()}
    assert got == components(rows)


def test_resent_calls_on_fixture(spark):
    df = spark.createDataFrame(SERVICE_CALL, SCHEMAS["service_call"])
    got = {r.call_id: r.original_call_id for r in matching.resent_calls(df).collect()}
    assert got == resends(SERVICE_CALL)
    assert got[2] == 1 and got[21] == 20 and got[22] == 20  # a chain points at its first call


def test_resent_calls_on_bundled_log(spark, sf0001):
    db = load_tables(spark, sf0001)
    calls = [tuple(r) for r in db.service_call.collect()]
    got = {r.call_id: r.original_call_id for r in matching.resent_calls(db.service_call).collect()}
    assert got == resends(calls)


def test_estimates_stay_within_their_bounds(spark, sf0001):
    db = load_tables(spark, sf0001)
    exact = {
        (r.city, r.plan_name): r.n
        for r in db.application.join(db.tariff_plan, "plan_id").join(db.subscriber, "customer_id")
        .groupBy("city", "plan_name").agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    }
    estimated = estimates.approx_unique_customers_by_city_plan(db).collect()
    assert {(r.city, r.plan_name) for r in estimated} == set(exact)
    for r in estimated:
        n = exact[(r.city, r.plan_name)]
        assert abs(r.unique_customers_approx - n) <= max(2, 0.05 * n)
    values: dict[int, list[int]] = {}
    approved = {r.application_id: r for r in db.application.where("application_status_id = 3").collect()}
    plans = {r.plan_id for r in db.tariff_plan.collect()}
    for c in db.service_connection.collect():
        a = approved.get(c.application_id)
        if a and a.plan_id in plans and c.connection_date and a.application_date:
            values.setdefault(a.plan_id, []).append((c.connection_date - a.application_date).days)
    quantiles = estimates.days_to_connect_quantiles(db).collect()
    assert {r.plan_id for r in quantiles} == set(values)
    for r in quantiles:
        v = sorted(values[r.plan_id])
        assert r.rows == len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90)):
            target, tol = math.ceil(q * len(v)), max(1, 0.01 * len(v))
            assert any(abs(i + 1 - target) <= tol for i, y in enumerate(v) if y == x)


def test_risk_scores_rank_held_out_connections(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F

    scores = jobs.disconnection_risk(spark, sf001)
    labels = load_tables(spark, sf001).service_connection.select(
        "connection_id", F.col("disconnection_date").isNotNull().cast("double").alias("label")
    )
    scored = scores.join(labels, "connection_id")
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1) | (F.col("connection_id") % 5 != 0)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc >= 0.62



def test_long_chains_of_shared_contacts_are_one_group(spark):
    links = [(n, str(n + shift)) for n in range(1000) for shift in (0, 1)]
    labels = matching.propagate_min_label(spark.createDataFrame(links, "customer_id long, contact string"), "customer_id", "contact")
    assert {(r.customer_id, r.label) for r in labels.collect()} == {(n, 0) for n in range(1000)}


def test_long_chains_of_resends_point_at_the_first_call(spark):
    """A client that repeats one request every 50 seconds."""
    calls = spark.range(1000).selectExpr(
        "id AS call_id",
        "timestampadd(SECOND, CAST(50 * id AS INT), TIMESTAMP_NTZ'2024-01-02 00:00:00') AS called_at",
        "'register_payment' AS call_type",
        *(f"CAST(NULL AS STRING) AS {name}" for name in matching.PAYLOAD_COLUMNS),
    )
    found = {(r.call_id, r.original_call_id) for r in matching.resent_calls(calls).collect()}
    assert found == {(n, 0) for n in range(1, 1000)}


def _repeated_calls(spark, rows: int, seconds: str):
    """Made-up calls with one payload, ``seconds`` after midnight each."""
    return spark.range(rows).selectExpr(
        "id AS call_id",
        f"TIMESTAMP_NTZ'2024-03-10 00:00:00' + make_dt_interval(0, 0, 0, CAST({seconds} AS DECIMAL(18, 6))) AS called_at",
        "'register_payment' AS call_type",
        *(f"CAST(NULL AS STRING) AS {name}" for name in matching.PAYLOAD_COLUMNS),
    )


def test_a_burst_of_equal_calls_points_at_its_first(spark):
    found = matching.resent_calls(_repeated_calls(spark, 10_000, "id / 200.0")).collect()
    assert {(r.call_id, r.original_call_id) for r in found} == {(n, 0) for n in range(1, 10_000)}


def test_calls_out_of_order_are_followed_link_by_link(spark):
    # Call 1 was made before call 0, so it resends nothing; call 2 leads back to 0, call 3 comes too late.
    calls = _repeated_calls(spark, 4, "element_at(array(100, 70, 130, 191), CAST(id AS INT) + 1)")
    assert {(r.call_id, r.original_call_id) for r in matching.resent_calls(calls).collect()} == {(2, 0)}


def test_wall_clock_times_ignore_summer_time(spark):
    """On this night clocks in New York jump from 2:00 to 3:00."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        calls = _repeated_calls(spark, 2, "7170 + 3630 * id")  # 01:59:30 and 03:00:00
        assert matching.resent_calls(calls).isEmpty()
        hours = hourly_counts(_repeated_calls(spark, 1, "9000")).selectExpr("CAST(hour_start AS STRING)").collect()
        assert [r[0] for r in hours] == ["2024-03-10 02:00:00"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
