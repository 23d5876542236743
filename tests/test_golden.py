"""Every report on four applications, with results worked out by hand.

The people, plans and dates are made up for the test.  Ann has two approved applications: the first
has an active connection with two items and two payments, the second a connection that
ended, with one item and one payment.  Bo's application was rejected, Cy's is new.  Staff are matched to applications by
customer id, so Dee (1) has Ann's applications and Eli (2) has Bo's.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from fixture import write_fixture
from isp_analytics.operators import lookups, reports
from isp_analytics.sources.tables import load_tables

AS_OF = dt.date(2023, 4, 10)
DATED = ("overdue_customers", "payment_aging")


def day(month: int, dom: int) -> dt.date:
    return dt.date(2023, month, dom)


def person(number: int, first: str, city: str) -> tuple:
    return (number, first, "Vale", f"{first.lower()}@mail.test", f"+7 999 {number}", None, None, None, None, city, None, f"{first} Vale")


TABLES = {
    "subscriber": [person(1, "Ann", "Azure Bay"), person(2, "Bo", "Azure Bay"), person(3, "Cy", "Lowfield")],
    "tariff_plan": [(1, "Coast", D("300.00"), 40, None), (2, "Hill", D("750.00"), 90, None)],
    "job_position": [(1, "Installer"), (2, "Clerk")],
    "employee": [(1, "Dee", "Moor", 1, "dee@mail.test", "+7 998 1"), (2, "Eli", "Moor", 2, None, "+7 998 2")],
    "equipment": [(1, "Router", "R-1", "X", None, "Depot"), (2, "Modem", "M-1", "Y", None, "Depot"), (3, "Switch", "S-1", "Z", None, "Depot")],
    "application": [
        (1, 1, 1, day(2, 3), 3, None), (2, 2, 2, day(2, 10), 4, None), (3, 1, 2, day(3, 1), 3, None), (4, 3, 1, day(3, 5), 1, None)
    ],
    "service_connection": [(1, 1, day(2, 6), None, 1), (2, 3, day(3, 4), day(3, 20), 2)],
    "connection_equipment": [(1, 1, 1), (2, 1, 2), (3, 2, 2)],
    "payment": [
        (1, 1, day(2, 6), D("300.00"), "card", dt.datetime(2023, 2, 6, 9)),
        (2, 1, day(3, 6), D("300.00"), "card", dt.datetime(2023, 3, 6, 9)),
        (3, 3, day(3, 4), D("750.00"), "cash", dt.datetime(2023, 3, 4, 9)),
    ],
}

#: Rows of each report; numbers and dates as text, columns in the report's order.
EXPECTED = {
    "plan_active_revenue": ["1|Coast|1|300.00|40|300.00"],
    "recent_customer_payments": ["1|Ann Vale|Hill|1|750.00|750.00", "1|Ann Vale|Coast|2|600.00|300.00"],
    # Her last payment, for any application, was on 6 March: 25 days of March and 10 of April.
    "overdue_customers": ["1|Ann Vale|+7 999 1|ann@mail.test|Coast|300.00|2023-03-06|35"],
    "employee_performance": ["1|Dee Moor|Installer|2|2|1|100.00", "2|Eli Moor|Clerk|1|0|0|0.00"],
    "plan_popularity_by_city": ["Azure Bay|Hill|2|2|750.00|90", "Azure Bay|Coast|1|1|300.00|40", "Lowfield|Coast|1|1|300.00|40"],
    "equipment_usage": ["2|Modem|Y|2|2|Depot|Активно, Отключено", "1|Router|X|1|1|Depot|Активно", "3|Switch|Z|0|0|Depot|None"],
    "monthly_conversion": ["2023-03-01|March     2023|2|1|0|0|50.00|0.00", "2023-02-01|February  2023|2|1|1|1|50.00|50.00"],
    "time_to_connect": ["1|Coast|1|3.00|3|3", "2|Hill|1|3.00|3|3"],
    "rejections_by_city_plan": ["Azure Bay|Hill|750.00|90|1|100.00|1|10.02.2023|10.02.2023"],
    "repeat_connections": ["1|Ann Vale|2|1|2023-03-04|Hill|750.00"],
    # Dee counts once for each application.
    "position_workload": ["1|Installer|2|2|1.00|1|100.00", "2|Clerk|1|1|1.00|0|0.00"],
    "employee_ranking": ["1|Dee Moor|Installer|2|2|100.00|3.00|1", "2|Eli Moor|Clerk|1|0|0.00|None|0"],
    "employee_monthly_trend": [
        "2023-03-01|March     2023|1|Dee Moor|Installer|1|1|100.00|0",
        "2023-02-01|February  2023|1|Dee Moor|Installer|1|1|100.00|1",
        "2023-02-01|February  2023|2|Eli Moor|Clerk|1|0|0.00|0",
    ],
    "employee_equipment": ["1|Dee Moor|Installer|2|Modem, Router|2|1.00"],
    # Dee has no rejections and Eli has one, so there are two bases.
    "employee_rejections": ["2|0|Eli Moor|Clerk|1|100.00|None|Hill", "2|1|Eli Moor|Clerk|1|100.00|100.00|Hill"],
    "monthly_finance": ["2023-03-01|March     2023|2|1050.00|525.00|1|1|1050.00", "2023-02-01|February  2023|1|300.00|300.00|1|1|300.00"],
    "plan_effectiveness": ["1|Coast|300.00|40|2|1|1|600.00|Azure Bay, Lowfield", "2|Hill|750.00|90|2|1|0|None|Azure Bay"],
    # Two items times two payments of 300, and one item times 750.
    "quarterly_connections": ["2023-01-01|2023-Q1|2|1|1|2|1950.00|1950.00"],
    # Ann's first application has two payments and so counts twice: (300 + 300 + 750 + 750) / 4.
    "city_distribution": ["Azure Bay|2|1|525.00|65.00|2|1350.00|Coast, Hill", "Lowfield|1|0|300.00|40.00|1|None|Coast"],
    "equipment_summary": [
        "2|Modem|Y|Depot|2|1|1|06.02.2023|04.03.2023|В использовании",
        "1|Router|X|Depot|1|1|0|06.02.2023|06.02.2023|В использовании",
        "3|Switch|Z|Depot|0|0|0|None|None|Не использовалось",
    ],
    "payment_aging": ["1|Ann Vale|+7 999 1|ann@mail.test|Coast|300.00|06.03.2023|35|2|600.00|Высокая"],
}


@pytest.fixture(scope="module")
def db(spark, tmp_path_factory):
    return load_tables(spark, write_fixture(spark, str(tmp_path_factory.mktemp("golden")), TABLES))


def test_every_report_has_expected_rows():
    assert set(EXPECTED) == set(reports.REPORTS)


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_report(db, name):
    report = reports.REPORTS[name]
    rows = (report(db, as_of=AS_OF) if name in DATED else report(db)).collect()
    assert sorted("|".join(map(str, row)) for row in rows) == sorted(EXPECTED[name])


def test_lookups(spark, db):
    ids = spark.createDataFrame([(1,), (99,)], "id long")
    assert {r.customer_id for r in lookups.customer_profile(db, ids, as_of=AS_OF).collect()} == {1}
    stats = {r.plan_id: r for r in lookups.plan_statistics(db, ids).collect()}
    assert (stats[1].total_customers, stats[1].active_connections, stats[1].average_payment, stats[1].total_revenue) == (
        2, 1, D("300.00"), D("600.00"))
    assert (stats[99].total_customers, stats[99].active_connections, stats[99].average_payment, stats[99].total_revenue) == (
        0, 0, None, None)
    assert {r.customer_id for r in lookups.overdue_payments(db, 30, as_of=AS_OF).collect()} == {1}
    assert not lookups.overdue_payments(db, 35, as_of=AS_OF).collect()
    staff = {r.employee_id: r for r in lookups.employee_statistics(db, ids).collect()}
    assert (staff[1].total_applications, staff[1].approved_applications, staff[1].active_connections, staff[1].approval_rate,
            staff[1].average_connection_time) == (2, 2, 1, D("100.00"), D("3.00"))
    # The modem is in use, but the ended connection it was part of still asks for a check.
    assert [(r.equipment_id, r.status) for r in lookups.available_equipment(db).collect()] == [(2, "Требует проверки"), (3, "Доступно")]
