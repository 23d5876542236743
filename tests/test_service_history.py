"""Reports over time on two subscribers, with results worked out by hand.

The people, plans, payments and calls are made up for the test.  Ann leaves in March and comes back on
a dearer plan in April; Bo leaves at the end of March, and his second connection never starts.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from fixture import write_fixture
from isp_analytics.operators import quality, trends
from isp_analytics.operators import service_history as history
from isp_analytics.sources.tables import SCHEMAS, load_tables


def day(month: int, dom: int) -> dt.date:
    return dt.date(2023, month, dom)


def payment(number: int, when: dt.date, amount: str) -> tuple:
    return (number, 1, when, D(amount), "card", dt.datetime(when.year, when.month, when.day, 9))


def end_request(number: int, when: dt.date, connection: int, reason: str | None) -> tuple:
    called_at = dt.datetime(when.year, when.month, when.day, 23)
    return (number, called_at, "disconnect_service", None, None, None, None, None, connection, None, reason, None, None)


TABLES = {
    "subscriber": [(n, None, None, None, None, None, None, None, None, None, None, name) for n, name in ((1, "Ann Vale"), (2, "Bo Vale"))],
    "tariff_plan": [(1, "Coast", D("300.00"), 40, None), (2, "Hill", D("750.00"), 90, None)],
    "job_position": [(1, "Installer")],
    "employee": [(1, "Dee", "Moor", 1, None, None)],
    "equipment": [(n, name, None, None, None, "Depot") for n, name in ((1, "Router"), (2, "Modem"), (3, "Switch"), (4, "Cable"))],
    "application": [(1, 1, 1, day(1, 5), 3, None), (2, 1, 2, day(4, 2), 3, None), (3, 2, 1, day(2, 10), 3, None), (4, 2, 1, day(3, 1), 3, None)],
    "service_connection": [
        (1, 1, day(1, 10), day(3, 15), 2), (2, 2, day(4, 5), None, 1), (3, 3, day(2, 12), day(3, 31), 2), (4, 4, day(6, 1), None, 3)
    ],
    "connection_equipment": [(1, 1, 1), (2, 1, 1), (3, 3, 1), (4, 4, 1), (5, 2, 2), (6, 1, 3)],
    "payment": [
        payment(1, day(1, 20), "400.00"), payment(1, day(1, 20), "400.00"), payment(2, day(2, 25), "300.00"),
        payment(3, day(3, 1), "-200.00"), payment(4, day(3, 10), "250.00"), payment(5, day(5, 1), "900.00"),
    ],
    "service_call": [
        end_request(1, day(3, 1), 1, "Moved"), end_request(2, day(3, 15), 1, " price "), end_request(3, day(3, 30), 3, "PRICE"),
        end_request(4, day(5, 5), 2, " "), end_request(5, day(5, 6), 99, "Moved"),
    ],
}


@pytest.fixture(scope="module")
def db(spark, tmp_path_factory):
    return load_tables(spark, write_fixture(spark, str(tmp_path_factory.mktemp("history")), TABLES))


def rows(df) -> list[str]:
    return sorted("|".join(map(str, row)) for row in df.collect())


def test_plan_switches(db):
    assert rows(history.plan_switches(db)) == ["1|Ann Vale|2023-04-02|Coast|Hill|300.00|750.00|450.00"]


def test_equipment_idle_time(db):
    # The router's uses overlap until 31 March; the modem is still in use and the cable never was.
    assert rows(history.equipment_idle_time(db, day(7, 1))) == [
        "1|Router|None|Depot|2023-03-31|2023-06-01|62",
        "3|Switch|None|Depot|2023-03-15|None|108",
    ]


def test_disconnection_reasons(db):
    # 64 and 46 days for the price; Ann's earlier reason no longer counts.
    assert rows(history.disconnection_reasons(db)) == ["None|1|750.00|30.00", "price|2|600.00|55.00"]


def test_recurring_revenue_movement(db):
    assert rows(history.recurring_revenue_movement(db, day(6, 30))) == [
        "2023-01-01|1|0.00|300.00|0.00|0.00|0.00|0.00|300.00",
        "2023-02-01|2|300.00|300.00|0.00|0.00|0.00|0.00|600.00",
        "2023-03-01|1|600.00|0.00|0.00|0.00|0.00|300.00|300.00",
        "2023-04-01|1|300.00|0.00|750.00|0.00|0.00|300.00|750.00",
        "2023-05-01|1|750.00|0.00|0.00|0.00|0.00|0.00|750.00",
    ]


def test_account_settlement(db):
    # The refund of 1 March uncovers February until the payment of 10 March.
    assert rows(history.account_settlement(db, day(4, 30))) == [
        "1|2023-01-01|1|300.00|300.00|0.00|2023-01-20",
        "1|2023-02-01|1|300.00|300.00|0.00|2023-03-10",
        "1|2023-03-01|1|300.00|150.00|150.00|None",
        "2|2023-04-01|1|750.00|0.00|750.00|None",
        "3|2023-02-01|1|300.00|0.00|300.00|None",
        "3|2023-03-01|1|300.00|0.00|300.00|None",
    ]


def test_unfinished_cohorts_have_no_churn_figures(db):
    assert rows(trends.connection_cohort_churn(db, day(7, 1))) == [
        "2023-01-01|1|0|1|None|100.00",
        "2023-02-01|1|0|1|None|100.00",
        "2023-04-01|1|0|None|None|None",
        "2023-06-01|1|None|None|None|None",
    ]


def test_rows_without_a_key_break_one_rule(spark, db):
    positions = spark.createDataFrame([(None, "Clerk"), (None, "Clerk"), (1, "Installer")], SCHEMAS["job_position"])
    clean, quarantined = quality.quarantine(db.with_tables(job_position=positions), "job_position")
    assert [r.rule for r in quarantined.collect()] == ["null_key", "null_key"]
    assert rows(clean) == ["1|Installer"]
