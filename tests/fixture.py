"""A small hand-built set of provider tables with the awkward rows real extracts contain.

All names, contacts and calls here are made up for the tests.  The rows cover:
plans sharing a name or a price, a plan with no price, orphaned and NULL
references, unknown status codes, two active connections on one application,
payment copies, NULL and negative amounts, payments exactly 15, 16, 30, 31, 60
and 61 days before 2024-01-01, amounts whose mean is a half cent, items linked
twice to one connection or to connections of every status, staff without a
position or applications, and a call log whose calls depend on rows created
by earlier calls.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from pyspark.sql import SparkSession

from isp_analytics.sources.tables import SCHEMAS

d = dt.date
ts = dt.datetime

SUBSCRIBER = [
    # customer_id, first, last, email, phone, dob, street, house, apt, city, postal, full_name
    (1, "Anna", "Lee", "anna@example.test", "+7 (900) 000-00-01", d(1990, 1, 1), "Main", "1", "1", "Moscow", "01234", "Anna Lee"),
    (2, "Boris", "Kim", " ANNA@example.test\n", "8 900 000 00 02", None, None, None, None, "moscow  ", "00100", None),
    (3, "Вера", "Соколова", None, "9000000002", None, None, None, None, None, None, "ВЕРА СОКОЛОВА"),
    (4, "Dan", None, "dan@example.test", "12345", None, None, None, None, "Kazan", None, "  Dan  "),
    (5, "Eve", "Stone", "", None, None, None, None, None, "Kazan", None, "Eve Stone"),
    (6, "Fay", "Ray", "fay@example.test", "+7 900 000 00 06", None, None, None, None, "Ёлки", None, "Fay Ray"),
    (7, "Gus", "Hall", "gus@example.test", None, None, None, None, None, "Kazan", None, "Gus Hall"),
]

TARIFF_PLAN = [
    (1, "Basic", D("500.00"), 50, "entry"),
    (2, "Basic", D("800.00"), 100, "same name, other price"),
    (3, "Basic ", D("500.00"), 60, "trailing space, same price as plan 1"),
    (4, "Unpriced", None, None, None),
    (5, "Unused", D("900.00"), 120, None),
]

JOB_POSITION = [(1, "Engineer"), (2, "Manager "), (3, "Empty position")]

EMPLOYEE = [
    (1, "Ivan", "Petrov", 1, "ivan@example.test", "+7 900 100 00 01"),
    (2, "Olga", None, 1, None, "+7 900 100 00 02"),
    (3, "Petr", "Orlov", 2, "petr@example.test", None),
    (4, "Rita", "Vasko", None, "rita@example.test", "+7 900 100 00 04"),
    (6, "Sam", "Ode", 9, "sam@example.test", "+7 900 100 00 06"),
    (7, "Tom", "Hart", 2, "tom@example.test", "+7 900 100 00 07"),
]

EQUIPMENT = [
    (1, "Router", "SN1", "R-1", d(2022, 1, 1), "Store A"),
    (2, "Router", "SN2", None, None, None),
    (3, "Modem", "SN3", "M-1", None, "Store B"),
    (4, "Switch", "SN4", "S-1", None, "Store B"),
    (5, "Cable", "SN5", None, None, None),
]

APPLICATION = [
    # application_id, customer_id, plan_id, application_date, status, employee_id
    (1, 1, 1, d(2023, 10, 26), 3, None),
    (2, 1, 2, d(2023, 10, 26), 4, None),
    (3, 2, 3, d(2023, 11, 2), 3, None),
    (4, 3, 1, d(2023, 11, 15), 4, None),
    (5, 3, 4, None, 2, None),
    (6, 4, None, d(2023, 12, 1), 1, None),
    (7, 6, 2, d(2023, 5, 10), 3, 1),
    (8, 99, 1, d(2023, 6, 1), 3, None),
    (9, 7, 99, d(2023, 6, 2), 7, None),
    (10, None, 1, d(2023, 6, 3), None, None),
    (11, 7, 1, d(2023, 9, 9), 3, None),
]

SERVICE_CONNECTION = [
    # connection_id, application_id, connection_date, disconnection_date, status
    (1, 1, d(2023, 10, 27), None, 1),
    (2, 1, d(2023, 10, 30), None, 1),
    (3, 1, d(2023, 11, 3), d(2023, 11, 5), 2),
    (4, 3, d(2023, 11, 1), None, 1),
    (5, 3, d(2023, 11, 20), None, 2),
    (6, 7, d(2023, 5, 9), None, 3),
    (7, 7, d(2023, 5, 20), d(2023, 6, 1), 1),
    (8, 8, d(2023, 6, 2), None, 1),
    (9, None, d(2023, 6, 2), None, 1),
    (10, 11, None, None, None),
    (11, 11, d(2023, 9, 10), None, 1),
]

PAYMENT = [
    # payment_id, application_id, payment_date, amount, method, recorded_at
    (1, 1, d(2023, 12, 17), D("1.00"), "card", ts(2023, 12, 17, 10, 0)),
    (2, 1, d(2023, 12, 17), D("1.01"), "Card ", ts(2023, 12, 18, 9, 0)),
    (3, 3, d(2023, 12, 16), D("800.00"), None, ts(2023, 12, 30, 0, 0)),
    (3, 3, d(2023, 12, 16), D("800.00"), None, ts(2023, 12, 30, 0, 0)),
    (4, 7, d(2023, 12, 2), D("-1.00"), "наличные", ts(2023, 12, 9, 23, 59, 59)),
    (5, 7, d(2023, 12, 1), D("-1.01"), "cash", ts(2023, 12, 9, 0, 0)),
    (6, 11, d(2023, 11, 2), None, "cash", ts(2023, 11, 2, 12, 0)),
    (7, 11, d(2023, 11, 1), D("99999999.99"), "card", ts(2024, 1, 30, 8, 0)),
    (8, 8, d(2023, 10, 1), D("10.00"), "card", ts(2023, 10, 1, 8, 0)),
    (9, None, d(2023, 10, 2), D("5.00"), "card", ts(2023, 10, 2, 8, 0)),
    (10, 2, None, D("7.00"), "card", ts(2023, 10, 3, 8, 0)),
    (11, 4, d(2023, 9, 30), D("3.33"), "card", ts(2023, 10, 3, 8, 0)),
]

CONNECTION_EQUIPMENT = [
    (1, 1, 1),
    (2, 1, 1),
    (3, 3, 1),
    (4, 6, 1),
    (5, 4, 2),
    (6, None, 3),
    (7, 42, 3),
    (8, 5, 3),
    (9, 10, 4),
    (10, 2, None),
    (11, 7, 2),
    (12, 2, 2),
]

SERVICE_CALL = [
    # call_id, called_at, type, customer, plan, employee, application, new_status, connection, equipment_ids, reason, amount, method
    (1, ts(2024, 1, 2, 9, 0, 0), "create_application", 1, 1, 3, None, None, None, None, None, None, None),
    (2, ts(2024, 1, 2, 9, 0, 30), "create_application", 1, 1, 3, None, None, None, None, None, None, None),
    (3, ts(2024, 1, 2, 9, 5), "create_application", 99, 1, None, None, None, None, None, None, None, None),
    (4, ts(2024, 1, 2, 9, 6), "create_application", None, None, None, None, None, None, None, None, None, None),
    (5, ts(2024, 1, 2, 10, 0), "register_payment", None, None, None, 12, None, None, None, None, D("50.00"), "card"),
    (6, ts(2024, 1, 2, 10, 1), "update_application_status", None, None, None, 12, 3, None, None, None, None, None),
    (7, ts(2024, 1, 2, 10, 2), "update_application_status", None, None, None, 1, 9, None, None, None, None, None),
    (8, ts(2024, 1, 2, 10, 3), "update_application_status", None, None, None, 500, 2, None, None, None, None, None),
    (9, ts(2024, 1, 2, 10, 4), "create_connection", None, None, None, 12, None, None, [1, 1, 2], None, None, None),
    (10, ts(2024, 1, 2, 10, 5), "create_connection", None, None, None, 1, None, None, [], None, None, None),
    (11, ts(2024, 1, 2, 10, 6), "create_connection", None, None, None, 1, None, None, None, None, None, None),
    (12, ts(2024, 1, 2, 10, 7), "create_connection", None, None, None, 1, None, None, [4, 77], None, None, None),
    (13, ts(2024, 1, 2, 10, 8), "disconnect_service", None, None, None, None, None, 13, None, "moving", None, None),
    (14, ts(2024, 1, 3, 11, 0), "disconnect_service", None, None, None, None, None, 1, None, "x" * 300, None, None),
    (15, ts(2024, 1, 4, 11, 0), "disconnect_service", None, None, None, None, None, 1, None, None, None, None),
    (16, ts(2024, 1, 4, 11, 1), "disconnect_service", None, None, None, None, None, 999, None, None, None, None),
    (17, ts(2024, 1, 2, 8, 0), "register_payment", None, None, None, 1, None, None, None, None, D("-5.00"), None),
    (18, ts(2024, 1, 4, 12, 0), "register_payment", None, None, None, 404, None, None, None, None, D("1.00"), "card"),
    (19, ts(2024, 1, 4, 12, 0, 40), "update_application_status", None, None, None, 12, None, None, None, None, None, None),
    (20, ts(2024, 1, 4, 12, 1), "update_application_status", None, None, None, 2, 1, None, None, None, None, None),
    (21, ts(2024, 1, 4, 12, 1, 50), "update_application_status", None, None, None, 2, 1, None, None, None, None, None),
    (22, ts(2024, 1, 4, 12, 2, 30), "update_application_status", None, None, None, 2, 1, None, None, None, None, None),
    (23, ts(2024, 1, 4, 13, 0), "create_application", 2, 3, None, None, None, None, None, None, None, None),
    (24, ts(2024, 1, 4, 13, 0, 1), "create_connection", None, None, None, 16, None, None, [3], None, None, None),
    (25, ts(2024, 1, 4, 13, 0, 2), "create_connection", None, None, None, 15, None, None, [5], None, None, None),
    (26, ts(2024, 1, 4, 13, 1), "disconnect_service", None, None, None, None, None, 15, None, None, None, None),
    (27, ts(2024, 1, 4, 13, 2), "create_connection", None, None, None, None, None, None, [None], None, None, None),
]

SINE_SAMPLE = [
    (0.0, 0.0), (0.5, 0.479425538604203), (1.0, None), (2.0, 0.9092974268256817), (2.5, 0.5),
    (3.0, 0.1411200080598672), (3.5, -0.35078322768961984), (4.0, 0.3), (6.0, -0.27941549819892586),
    (6.5, 0.21511998808781552), (7.9, 0.0), (8.0, 0.9893582466233818), (10.0, -0.5440211108893698),
    (10.5, None), (15.0, 0.6502878401571168), (19.5, 0.6055398697196915),
]

TABLES = {
    "subscriber": SUBSCRIBER, "tariff_plan": TARIFF_PLAN, "job_position": JOB_POSITION, "employee": EMPLOYEE,
    "equipment": EQUIPMENT, "application": APPLICATION, "service_connection": SERVICE_CONNECTION,
    "payment": PAYMENT, "connection_equipment": CONNECTION_EQUIPMENT, "service_call": SERVICE_CALL,
    "sine_sample": SINE_SAMPLE,
}


def write_fixture(spark: SparkSession, folder: str, overrides: dict | None = None) -> str:
    """Write every fixture table as ``<folder>/<name>.parquet`` and return the folder."""
    tables = dict(TABLES, **(overrides or {}))
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1)
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
