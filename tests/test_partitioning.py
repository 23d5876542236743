"""Results do not depend on how many shuffle partitions the session uses."""

from __future__ import annotations

import pytest

from compare import normalise
from isp_analytics.plans import jobs

NAMES = ("monthly_finance", "city_distribution", "payment_aging", "employee_rejections", "series_ordered",
         "service_call_replay", "duplicate_subscriber_groups")


@pytest.mark.parametrize("name", NAMES)
def test_same_rows_for_any_partition_count(spark, sf0001, name):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(normalise(tuple(r) for r in getattr(jobs, name)(spark, sf0001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
