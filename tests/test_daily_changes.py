"""Stored changes rebuild every day's tables, and what is written follows the calls."""

from __future__ import annotations

import datetime
import os

import pytest

from compare import normalise
from fixture import write_fixture
from isp_analytics.operators import writes
from isp_analytics.operators.changes import WRITTEN_TABLES, with_batch_day
from isp_analytics.plans.daily_changes import DailyChanges
from isp_analytics.plans.replay import replay_log
from isp_analytics.sources.tables import KEYS, load_tables


def rows(df) -> object:
    return normalise(tuple(row) for row in df.collect())


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory, sf0001):
    return {"fixture": write_fixture(spark, str(tmp_path_factory.mktemp("daily"))), "sf0.001": sf0001}


def days_of(db) -> dict[int, datetime.date]:
    """The day of each call, worked out call by call."""
    latest, found = datetime.datetime.min, {}
    for call in db.service_call.select("call_id", "called_at").orderBy("call_id").collect():
        latest = max(latest, call.called_at)
        found[call.call_id] = latest.date()
    return found


@pytest.mark.parametrize("which", ["fixture", "sf0.001"])
def test_every_day_can_be_rebuilt(spark, folders, scratch, which):
    db = load_tables(spark, folders[which])
    days = days_of(db)
    assert {r.call_id: r.batch_day for r in with_batch_day(db.service_call).select("call_id", "batch_day").collect()} == days
    stored = DailyChanges(spark, db, f"{scratch}/changes")
    stored.apply(db.service_call)
    all_days = sorted(set(days.values()))
    chosen = all_days if len(all_days) < 5 else [all_days[len(all_days) // 3]]
    changed = stored.changed_rows().collect()
    assert len({(r.batch_day, r.table_name, r.row_id) for r in changed}) == len(changed) > 0
    for day in chosen:
        last = max(call for call, of in days.items() if of <= day)
        expected = writes.apply_calls(db, db.service_call.where(f"call_id <= {last}"))
        rebuilt = stored.tables_as_of(day)
        place = all_days.index(day)
        before = stored.tables_as_of(all_days[place - 1]) if place else db
        for name in WRITTEN_TABLES:
            after = rows(rebuilt.table(name))
            assert after == rows(getattr(expected, name)), (day, name)
            # The rows of the day are exactly those that differ from the day before.
            different = {row[0] for row in after - rows(before.table(name))}
            assert different == {r.row_id for r in changed if r.batch_day == day and r.table_name == name}
    old = {name: {r[0] for r in db.table(name).select(KEYS[name]).collect()} for name in WRITTEN_TABLES}
    first = {}
    for r in sorted(changed, key=lambda r: r.batch_day):
        seen = r.row_id in old[r.table_name] or (r.table_name, r.row_id) in first
        assert r.change == ("update" if seen else "insert")
        first.setdefault((r.table_name, r.row_id), r.batch_day)


def test_a_run_continues_where_the_last_one_ended(spark, folders, scratch):
    db = load_tables(spark, folders["sf0.001"])
    whole, parts = DailyChanges(spark, db, f"{scratch}/whole"), DailyChanges(spark, db, f"{scratch}/parts")
    whole.apply(db.service_call)
    all_days = sorted(set(days_of(db).values()))
    for through in (all_days[60], all_days[60], None):
        parts.apply(db.service_call, through)
        # A stopped attempt leaves a folder without a marker, which is neither read nor overwritten.
        os.makedirs(f"{scratch}/parts/99999999-stopped/application", exist_ok=True)
        assert parts.progress().batch_day == (through or all_days[-1])
    assert len(parts._runs()) == 2
    assert rows(parts.changed_rows()) == rows(whole.changed_rows())
    late = spark.createDataFrame([(10**9, datetime.datetime(2020, 1, 1), "register_payment")], "call_id long, called_at timestamp_ntz, call_type string")
    with pytest.raises(ValueError, match="finished"):
        parts.apply(db.service_call.unionByName(late, allowMissingColumns=True))


def stored_bytes(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(path, name)) for path, _, names in os.walk(folder) for name in names)


def test_bytes_written_follow_the_calls_and_not_the_tables(spark, sf001, scratch):
    db = load_tables(spark, sf001)
    few = replay_log(spark, db, db.service_call.where("call_id % 50 = 0"), f"{scratch}/few")
    everything = replay_log(spark, db, db.service_call, f"{scratch}/all")
    assert few["payment"].count() > 30_000
    tables = sum(os.path.getsize(f"{sf001}/{name}.parquet") for name in WRITTEN_TABLES)
    assert 4 * stored_bytes(f"{scratch}/few") < min(tables, stored_bytes(f"{scratch}/all"))
    result = writes.apply_calls(db, db.service_call)
    for name in WRITTEN_TABLES:
        assert rows(everything[name]) == rows(getattr(result, name)), name
