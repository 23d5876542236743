"""Applying a call log as one batch equals applying its calls one by one, in call order."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from compare import normalise
from fixture import write_fixture
from isp_analytics.operators import writes
from isp_analytics.plans import replay
from isp_analytics.sources.tables import load_tables


def _rows(folder: str, name: str) -> list[dict]:
    path = os.path.join(folder, f"{name}.parquet")
    return pq.read_table(path).to_pylist()


def apply_one_by_one(folder: str):
    """A plain sequential reading of the back-office rules, one call at a time."""
    subscribers = {r["customer_id"] for r in _rows(folder, "subscriber")}
    plans = {r["plan_id"] for r in _rows(folder, "tariff_plan")}
    items = {r["equipment_id"] for r in _rows(folder, "equipment")}
    apps = {r["application_id"]: dict(r) for r in _rows(folder, "application")}
    conns = {r["connection_id"]: dict(r) for r in _rows(folder, "service_connection")}
    links = [dict(r) for r in _rows(folder, "connection_equipment")]
    pays = [dict(r) for r in _rows(folder, "payment")]
    next_app = max(apps, default=0)
    next_conn = max(conns, default=0)
    next_link = max((r["connection_equipment_id"] for r in links), default=0)
    next_pay = max((r["payment_id"] for r in pays), default=0)
    outcomes = []
    for call in sorted(_rows(folder, "service_call"), key=lambda r: r["call_id"]):
        kind, day = call["call_type"], call["called_at"].date()
        new_id = found = None
        failed = False
        if kind == "create_application":
            if (call["customer_id"] is not None and call["customer_id"] not in subscribers) or (
                call["plan_id"] is not None and call["plan_id"] not in plans
            ):
                failed = True
            else:
                next_app += 1
                new_id = next_app
                apps[new_id] = dict(application_id=new_id, customer_id=call["customer_id"], plan_id=call["plan_id"],
                                    application_date=day, application_status_id=1, employee_id=call["employee_id"])
        elif kind == "update_application_status":
            found = call["application_id"] in apps
            status = call["new_status_id"]
            if found and status is not None and status not in (1, 2, 3, 4):
                failed = True
            elif found:
                apps[call["application_id"]]["application_status_id"] = status
        elif kind == "create_connection":
            ids = call["equipment_ids"]
            if ids is None or (call["application_id"] is not None and call["application_id"] not in apps) or any(
                i not in items for i in ids
            ):
                failed = True
            else:
                next_conn += 1
                new_id = next_conn
                conns[new_id] = dict(connection_id=new_id, application_id=call["application_id"], connection_date=day,
                                     disconnection_date=None, connection_status_id=1)
                for item in ids:
                    next_link += 1
                    links.append(dict(connection_equipment_id=next_link, connection_id=new_id, equipment_id=item))
        elif kind == "disconnect_service":
            found = call["connection_id"] in conns
            if found:
                conns[call["connection_id"]].update(disconnection_date=day, connection_status_id=2)
        elif kind == "register_payment":
            if call["application_id"] is not None and call["application_id"] not in apps:
                failed = True
            else:
                next_pay += 1
                new_id = next_pay
                pays.append(dict(payment_id=new_id, application_id=call["application_id"], payment_date=day,
                                 amount=call["amount"], payment_method=call["payment_method"],
                                 recorded_at=call["called_at"]))
        else:
            failed = True
        outcomes.append((call["call_id"], kind, new_id, found, failed))
    return outcomes, list(apps.values()), list(conns.values()), links, pays


def _as_rows(dicts: list[dict], columns: list[str]) -> list[tuple]:
    return [tuple(d[c] for c in columns) for d in dicts]


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    return write_fixture(spark, str(tmp_path_factory.mktemp("calls")))


@pytest.mark.parametrize("which", ["fixture", "sf0.001", "odd"])
def test_batch_equals_calls_one_by_one(spark, fixture_dir, sf0001, odd_dir, which):
    folder = {"fixture": fixture_dir, "sf0.001": sf0001, "odd": odd_dir}[which]
    if not os.path.exists(folder):
        pytest.skip("no such tables")
    outcomes, apps, conns, links, pays = apply_one_by_one(folder)
    result = writes.apply_calls(load_tables(spark, folder), load_tables(spark, folder).service_call)
    assert normalise(tuple(r) for r in result.outcomes.collect()) == normalise(outcomes)
    for df, expected in (
        (result.application, apps),
        (result.service_connection, conns),
        (result.connection_equipment, links),
        (result.payment, pays),
    ):
        assert normalise(tuple(r) for r in df.collect()) == normalise(_as_rows(expected, df.columns))


def test_fixture_outcomes_follow_creation_order(spark, fixture_dir):
    """Calls may use rows created earlier in the log, but not rows created later."""
    result = writes.apply_calls(load_tables(spark, fixture_dir), load_tables(spark, fixture_dir).service_call)
    out = {r.call_id: r for r in result.outcomes.collect()}
    assert out[1].new_id == 12 and out[2].new_id == 13  # a resend creates again
    assert out[3].failed and out[4].new_id == 14  # unknown customer fails; all-NULL request succeeds
    assert not out[5].failed and out[6].found  # application 12 exists from call 1 on
    assert out[7].failed and not out[8].found  # status 9 fails; unknown application is not found
    assert out[9].new_id == 12 and out[10].new_id == 13  # connection ids continue from 11
    assert out[11].failed and out[12].failed  # NULL equipment list; unknown item 77
    assert out[13].found  # connection 13 was created by call 10
    assert out[24].failed  # application 16 is never created
    assert out[25].new_id == 14 and not out[26].found  # connection 15 is never created


def test_publish_is_not_repeated(spark, fixture_dir, scratch):
    """A published replay folder is read back, not applied again."""
    db = load_tables(spark, fixture_dir)
    first = replay.replay_log(spark, db, db.service_call, f"{scratch}/replay")["outcomes"].collect()
    again = replay.replay_log(spark, db, db.service_call.limit(0), f"{scratch}/replay")["outcomes"].collect()
    assert normalise(tuple(r) for r in first) == normalise(tuple(r) for r in again)
