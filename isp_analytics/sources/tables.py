"""The provider tables: declared schemas, text limits, keys, references, loading.

A :class:`ProviderTables` bundle holds one lazy DataFrame per table.  Loading
only declares parquet scans; Catalyst later prunes each scan to the columns a
report uses and pushes its filters into the reader.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, S, D, DEC, TS = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.DecimalType(10, 2), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


#: Declared schema of every table.  The first column is the table's key.
SCHEMAS: dict[str, T.StructType] = {
    "subscriber": _schema(
        ("customer_id", L), ("first_name", S), ("last_name", S), ("email", S), ("phone_number", S),
        ("date_of_birth", D), ("street", S), ("house_number", S), ("apartment", S), ("city", S),
        ("postal_code", S), ("full_name", S)),
    "tariff_plan": _schema(("plan_id", L), ("plan_name", S), ("price", DEC), ("speed", I), ("description", S)),
    "job_position": _schema(("position_id", L), ("position_name", S)),
    "employee": _schema(
        ("employee_id", L), ("first_name", S), ("last_name", S), ("position_id", L), ("email", S),
        ("phone_number", S)),
    "equipment": _schema(
        ("equipment_id", L), ("equipment_name", S), ("serial_number", S), ("model", S),
        ("purchase_date", D), ("location", S)),
    "application": _schema(
        ("application_id", L), ("customer_id", L), ("plan_id", L), ("application_date", D),
        ("application_status_id", I), ("employee_id", L)),
    "service_connection": _schema(
        ("connection_id", L), ("application_id", L), ("connection_date", D), ("disconnection_date", D),
        ("connection_status_id", I)),
    "payment": _schema(
        ("payment_id", L), ("application_id", L), ("payment_date", D), ("amount", DEC),
        ("payment_method", S), ("recorded_at", TS)),
    "connection_equipment": _schema(("connection_equipment_id", L), ("connection_id", L), ("equipment_id", L)),
    "service_call": _schema(
        ("call_id", L), ("called_at", TS), ("call_type", S), ("customer_id", L), ("plan_id", L),
        ("employee_id", L), ("application_id", L), ("new_status_id", I), ("connection_id", L),
        ("equipment_ids", T.ArrayType(L)), ("reason", S), ("amount", DEC), ("payment_method", S)),
    "sine_sample": _schema(("x", T.DoubleType()), ("y", T.DoubleType())),
}

#: The nine provider tables that make up the back-office model.
PROVIDER_TABLES = (
    "subscriber", "tariff_plan", "job_position", "employee", "equipment", "application",
    "service_connection", "payment", "connection_equipment",
)

#: Key column of each table: its first column.
KEYS = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

#: Maximum length in characters of the limited text columns.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "subscriber": {
        "first_name": 255, "last_name": 255, "email": 255, "phone_number": 20, "street": 255,
        "house_number": 10, "apartment": 10, "city": 100, "postal_code": 20, "full_name": 512,
    },
    "tariff_plan": {"plan_name": 255},
    "job_position": {"position_name": 255},
    "employee": {"first_name": 255, "last_name": 255, "email": 255, "phone_number": 20},
    "equipment": {"equipment_name": 255, "serial_number": 255, "model": 255, "location": 255},
    "payment": {"payment_method": 50},
}


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``table.column`` must name a row of ``parent`` (or a code in ``codes``)."""

    table: str
    column: str
    parent: str | None = None
    parent_column: str | None = None
    codes: tuple[int, ...] | None = None


#: The nine declared references of the provider tables.
REFERENCES = (
    Reference("application", "customer_id", "subscriber", "customer_id"),
    Reference("application", "plan_id", "tariff_plan", "plan_id"),
    Reference("application", "application_status_id", codes=(1, 2, 3, 4)),
    Reference("service_connection", "application_id", "application", "application_id"),
    Reference("service_connection", "connection_status_id", codes=(1, 2, 3)),
    Reference("payment", "application_id", "application", "application_id"),
    Reference("employee", "position_id", "job_position", "position_id"),
    Reference("connection_equipment", "connection_id", "service_connection", "connection_id"),
    Reference("connection_equipment", "equipment_id", "equipment", "equipment_id"),
)


@dataclass(frozen=True)
class ProviderTables:
    """One DataFrame per table.  Operators take the bundle and read what they need."""

    subscriber: DataFrame
    tariff_plan: DataFrame
    job_position: DataFrame
    employee: DataFrame
    equipment: DataFrame
    application: DataFrame
    service_connection: DataFrame
    payment: DataFrame
    connection_equipment: DataFrame
    service_call: DataFrame | None = None
    sine_sample: DataFrame | None = None
    #: Stored aggregates of the tables above, for runs of many reports: payments per application and day, and per application;
    #: facts per application; application measures per employee and month.
    payment_days: DataFrame | None = None
    application_payments: DataFrame | None = None
    application_facts: DataFrame | None = None
    staff_months: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **tables: DataFrame) -> "ProviderTables":
        """A copy with some tables replaced, as after a batch of writes."""
        return replace(self, **tables)

    def names(self) -> list[str]:
        return [f.name for f in fields(self) if f.name in SCHEMAS and getattr(self, f.name) is not None]


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of table ``name`` in order, cast to their declared types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<path>/<name>.parquet`` under its declared schema.

    The schema is given to the reader, so no file footer is read to infer it
    and a file whose columns do not fit the declared types fails the scan.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(path, f"{name}.parquet"))


def load_tables(spark: SparkSession, path: str, with_calls: bool = True, with_series: bool = True) -> ProviderTables:
    """Declare scans of every table stored as ``<path>/<table>.parquet``."""
    tables = {name: read_table(spark, path, name) for name in PROVIDER_TABLES}
    if with_calls:
        tables["service_call"] = read_table(spark, path, "service_call")
    if with_series:
        tables["sine_sample"] = read_table(spark, path, "sine_sample")
    return ProviderTables(**tables)
