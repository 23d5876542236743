"""Batch writes: applying the log of back-office write requests in call order.

The back office handled one request per call: create an application, change
its status, open a connection with equipment, end a connection, book a
payment.  Here a whole log of calls is applied in one set of jobs, and the
result equals applying the calls one by one in ``call_id`` order:

* New ids continue from the table's largest id before the batch and rise in
  ``call_id`` order over the calls that succeed (links: by call, then array
  position).  They are assigned with
  :func:`isp_analytics.operators.sequence.number_rows`, so no single task sees
  the whole log.
* A call may refer to a row created by an earlier call of the same log.  Every
  created row carries the ``call_id`` that created it, and a reference counts
  as existing only if the row existed before the batch or was created by a
  smaller ``call_id``.  Subscribers, plans and equipment never change during a
  replay, and creating an application depends only on them, so the created
  applications are known before any other call is judged.
* For status changes and disconnections the call with the highest ``call_id``
  per target wins, which is what applying them in order leaves behind.

The request frames and their numbering are checkpointed to the session's
checkpoint folder: they are small next to the tables, they are read several
times, and a lost executor then recomputes from the checkpoint rather than
from the whole log.  Nothing else is written here;
:mod:`isp_analytics.plans.replay` publishes results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isp_analytics.functions.expressions import APP_NEW, CONN_ACTIVE, CONN_DISCONNECTED, VALID_APPLICATION_STATUSES
from isp_analytics.operators.sequence import number_rows
from isp_analytics.sources.tables import SCHEMAS, ProviderTables

CREATE_APPLICATION = "create_application"
UPDATE_APPLICATION_STATUS = "update_application_status"
CREATE_CONNECTION = "create_connection"
DISCONNECT_SERVICE = "disconnect_service"
REGISTER_PAYMENT = "register_payment"
CALL_TYPES = (CREATE_APPLICATION, UPDATE_APPLICATION_STATUS, CREATE_CONNECTION, DISCONNECT_SERVICE, REGISTER_PAYMENT)

OUTCOME_COLUMNS = ("call_id", "call_type", "new_id", "found", "failed")
OUTCOME_SCHEMA = "call_id bigint, call_type string, new_id bigint, found boolean, failed boolean"


@dataclass(frozen=True)
class WriteResult:
    """Tables after a batch of calls, the created rows, and one outcome row per call."""

    application: DataFrame
    service_connection: DataFrame
    connection_equipment: DataFrame
    payment: DataFrame
    new_applications: DataFrame
    new_connections: DataFrame
    new_links: DataFrame
    new_payments: DataFrame
    outcomes: DataFrame
    status_changes: DataFrame
    disconnections: DataFrame


def _max_id(df: DataFrame, column: str) -> F.Column:
    """The largest id of a table as a scalar subquery; 0 for an empty table."""
    return df.select(F.coalesce(F.max(column), F.lit(0)).cast("bigint")).scalar()


def _exists_at_call(requests: DataFrame, index: DataFrame, ref: str, flag: str) -> DataFrame:
    """Add ``flag``: whether ``requests[ref]`` names a row existing at the request's call.

    ``index`` holds ``(id, created_by)``: ``created_by`` is NULL for rows that
    existed before the batch, else the creating ``call_id``.
    """
    idx = index.select(F.col("id").alias("_ref"), F.col("created_by").alias("_created_by"))
    joined = requests.join(idx, requests[ref] == idx["_ref"], "left")
    exists = F.col("_ref").isNotNull() & (F.col("_created_by").isNull() | (F.col("_created_by") < F.col("call_id")))
    return joined.withColumn(flag, exists).drop("_ref", "_created_by")


def _known(parent: DataFrame, key: str) -> DataFrame:
    return parent.select(F.col(key).alias("id")).where(F.col("id").isNotNull()).distinct().withColumn(
        "created_by", F.lit(None).cast("bigint")
    )


def _requests(calls: DataFrame, call_type: str, *columns: str) -> DataFrame:
    return calls.where(F.col("call_type") == call_type).select(
        "call_id", "call_type", F.to_date("called_at").alias("call_date"), "called_at", *columns
    )


def _stage(df: DataFrame, needed: bool) -> DataFrame:
    """Checkpoint a frame the batch reads several times, or stand in an empty one for an absent call type."""
    return df.checkpoint() if needed else df.limit(0)


def _number(df: DataFrame, needed: bool, **numbering) -> DataFrame:
    """:func:`number_rows` and a checkpoint, or an empty frame with the same columns for an absent call type."""
    if needed:
        return number_rows(df, "call_id", **numbering).checkpoint()
    extra = {numbering["out_col"]: F.lit(None).cast("bigint")}
    if numbering.get("weight"):
        extra[numbering["before_col"]] = F.lit(None).cast("bigint")
    return df.limit(0).withColumns(extra)


def apply_calls(db: ProviderTables, calls: DataFrame, types: tuple[str, ...] = CALL_TYPES) -> WriteResult:
    """Apply every call of ``calls`` to the tables of ``db`` as if one by one in ``call_id`` order.

    ``types`` names the call types the log may hold; steps for other types are
    skipped (their calls, if any, still get outcome rows as unknown types).
    """
    has = {t: t in types for t in CALL_TYPES}
    # Applications created by the log: valid when the named customer and plan exist (or are NULL).
    create_app = _requests(calls, CREATE_APPLICATION, "customer_id", "plan_id", "employee_id")
    create_app = _exists_at_call(create_app, _known(db.subscriber, "customer_id"), "customer_id", "_customer_ok")
    create_app = _exists_at_call(create_app, _known(db.tariff_plan, "plan_id"), "plan_id", "_plan_ok")
    create_app = create_app.withColumn(
        "failed",
        (F.col("customer_id").isNotNull() & ~F.col("_customer_ok")) | (F.col("plan_id").isNotNull() & ~F.col("_plan_ok")),
    )
    create_app = _stage(create_app, has[CREATE_APPLICATION])
    new_apps = _number(
        create_app.where(~F.col("failed")), has[CREATE_APPLICATION],
        out_col="new_id", start=_max_id(db.application, "application_id"),
    )
    app_index = _known(db.application, "application_id").unionByName(
        new_apps.select(F.col("new_id").alias("id"), F.col("call_id").alias("created_by"))
    )

    # Status changes: the last valid call per existing application wins.
    updates = _requests(calls, UPDATE_APPLICATION_STATUS, "application_id", "new_status_id")
    updates = _exists_at_call(updates, app_index, "application_id", "found")
    valid_status = F.col("new_status_id").isNull() | F.col("new_status_id").isin(*VALID_APPLICATION_STATUSES)
    updates = _stage(updates.withColumn("failed", F.col("found") & ~valid_status), has[UPDATE_APPLICATION_STATUS])
    last_status = (
        updates.where(F.col("found") & ~F.col("failed"))
        .groupBy("application_id")
        .agg(F.max(F.struct("call_id", "new_status_id")).alias("_last"))
        .select("application_id", F.col("_last.new_status_id").alias("_new_status"), F.lit(True).alias("_updated"))
    )

    # Connections created by the log, with their equipment links.
    create_conn = _requests(calls, CREATE_CONNECTION, "application_id", "equipment_ids")
    create_conn = _exists_at_call(create_conn, app_index, "application_id", "_app_ok")
    elements = create_conn.select("call_id", F.explode("equipment_ids").alias("equipment_id"))
    missing_items = (
        elements.join(db.equipment.select("equipment_id").distinct(), "equipment_id", "left_anti")
        .select("call_id").distinct().withColumn("_missing_item", F.lit(True))
    )
    create_conn = _stage(create_conn.join(missing_items, "call_id", "left").withColumn(
        "failed",
        F.col("equipment_ids").isNull()
        | (F.col("application_id").isNotNull() & ~F.col("_app_ok"))
        | F.coalesce(F.col("_missing_item"), F.lit(False)),
    ), has[CREATE_CONNECTION])
    new_conns = _number(
        create_conn.where(~F.col("failed")).withColumn("_n_links", F.size("equipment_ids").cast("bigint")),
        has[CREATE_CONNECTION],
        out_col="new_id",
        start=_max_id(db.service_connection, "connection_id"),
        weight="_n_links",
        before_col="_links_before",
        weight_start=_max_id(db.connection_equipment, "connection_equipment_id"),
    )
    conn_index = _known(db.service_connection, "connection_id").unionByName(
        new_conns.select(F.col("new_id").alias("id"), F.col("call_id").alias("created_by"))
    )

    # Disconnections: the last call per existing connection sets the end date.
    disconnects = _requests(calls, DISCONNECT_SERVICE, "connection_id")
    disconnects = _stage(
        _exists_at_call(disconnects, conn_index, "connection_id", "found").withColumn("failed", F.lit(False)),
        has[DISCONNECT_SERVICE],
    )
    last_disconnect = (
        disconnects.where(F.col("found"))
        .groupBy("connection_id")
        .agg(F.max(F.struct("call_id", "call_date")).alias("_last"))
        .select("connection_id", F.col("_last.call_date").alias("_ended_on"))
    )

    # Payments booked by the log.
    pays = _requests(calls, REGISTER_PAYMENT, "application_id", "amount", "payment_method")
    pays = _stage(_exists_at_call(pays, app_index, "application_id", "_app_ok").withColumn(
        "failed", F.col("application_id").isNotNull() & ~F.col("_app_ok")
    ), has[REGISTER_PAYMENT])
    new_pays = _number(
        pays.where(~F.col("failed")), has[REGISTER_PAYMENT], out_col="new_id", start=_max_id(db.payment, "payment_id")
    )

    # New and changed rows.
    new_application_rows = new_apps.select(
        F.col("new_id").alias("application_id"), "call_id", "customer_id", "plan_id",
        F.col("call_date").alias("application_date"), F.lit(APP_NEW).alias("application_status_id"), "employee_id",
    )
    all_apps = db.application.select(*SCHEMAS["application"].fieldNames()).unionByName(new_application_rows.drop("call_id"))
    application = (
        all_apps.join(last_status, "application_id", "left")
        .withColumn(
            "application_status_id",
            F.when(F.col("_updated"), F.col("_new_status")).otherwise(F.col("application_status_id")).cast("int"),
        )
        .select(*SCHEMAS["application"].fieldNames())
    )

    new_connection_rows = new_conns.select(
        F.col("new_id").alias("connection_id"), "application_id", F.col("call_date").alias("connection_date"),
        F.lit(None).cast("date").alias("disconnection_date"), F.lit(CONN_ACTIVE).alias("connection_status_id"),
    )
    all_conns = db.service_connection.select(*SCHEMAS["service_connection"].fieldNames()).unionByName(new_connection_rows)
    ended = F.col("_ended_on").isNotNull()
    service_connection = (
        all_conns.join(last_disconnect, "connection_id", "left")
        .withColumn("disconnection_date", F.when(ended, F.col("_ended_on")).otherwise(F.col("disconnection_date")))
        .withColumn(
            "connection_status_id",
            F.when(ended, F.lit(CONN_DISCONNECTED)).otherwise(F.col("connection_status_id")).cast("int"),
        )
        .select(*SCHEMAS["service_connection"].fieldNames())
    )

    new_links = new_conns.select(
        F.col("new_id").alias("connection_id"), "call_id", "_links_before", F.posexplode("equipment_ids").alias("_pos", "equipment_id")
    ).select(
        (F.col("_links_before") + F.col("_pos") + 1).alias("connection_equipment_id"), "call_id", "connection_id", "equipment_id"
    )
    connection_equipment = db.connection_equipment.select(*SCHEMAS["connection_equipment"].fieldNames()).unionByName(
        new_links.drop("call_id")
    )
    new_connections = new_conns.select(
        F.col("new_id").alias("connection_id"), "call_id", "application_id",
        F.col("call_date").alias("connection_date"), F.lit(CONN_ACTIVE).alias("connection_status_id"), "equipment_ids",
        F.when(
            F.col("_n_links") > 0, F.sequence(F.col("_links_before") + 1, F.col("_links_before") + F.col("_n_links"))
        ).otherwise(F.array().cast("array<bigint>")).alias("link_ids"),
    )

    new_payments = new_pays.select(
        F.col("new_id").alias("payment_id"), "call_id", "application_id", F.col("call_date").alias("payment_date"),
        F.col("amount").cast("decimal(10,2)").alias("amount"), "payment_method", F.col("called_at").alias("recorded_at"),
    )
    payment = db.payment.select(*SCHEMAS["payment"].fieldNames()).unionByName(new_payments.drop("call_id"))

    # One outcome row per call.
    null_found = F.lit(None).cast("boolean")
    outcomes = (
        create_app.join(new_apps.select("call_id", "new_id"), "call_id", "left")
        .select("call_id", "call_type", "new_id", null_found.alias("found"), "failed")
        .unionByName(updates.select("call_id", "call_type", F.lit(None).cast("bigint").alias("new_id"), "found", "failed"))
        .unionByName(
            create_conn.join(new_conns.select("call_id", "new_id"), "call_id", "left").select(
                "call_id", "call_type", "new_id", null_found.alias("found"), "failed"
            )
        )
        .unionByName(disconnects.select("call_id", "call_type", F.lit(None).cast("bigint").alias("new_id"), "found", "failed"))
        .unionByName(
            pays.join(new_pays.select("call_id", "new_id"), "call_id", "left").select(
                "call_id", "call_type", "new_id", null_found.alias("found"), "failed"
            )
        )
        .unionByName(
            calls.where(~F.col("call_type").isin(*types)).select(
                "call_id", "call_type", F.lit(None).cast("bigint").alias("new_id"), null_found.alias("found"),
                F.lit(True).alias("failed"),
            )
        )
    )
    return WriteResult(
        application=application,
        service_connection=service_connection,
        connection_equipment=connection_equipment,
        payment=payment,
        new_applications=new_application_rows,
        new_connections=new_connections,
        new_links=new_links,
        new_payments=new_payments,
        outcomes=outcomes,
        status_changes=updates.where(F.col("found") & ~F.col("failed")).select("call_id", "application_id", "new_status_id"),
        disconnections=disconnects.where(F.col("found")).select("call_id", "connection_id", "call_date"),
    )


def _only(calls: DataFrame, call_type: str) -> DataFrame:
    return calls.where(F.col("call_type") == call_type)


def create_applications(db: ProviderTables, calls: DataFrame) -> WriteResult:
    """Apply only the logged ``create_application`` calls (see :func:`apply_calls`)."""
    return apply_calls(db, _only(calls, CREATE_APPLICATION), (CREATE_APPLICATION,))


def update_application_statuses(db: ProviderTables, calls: DataFrame) -> WriteResult:
    """Apply only the logged ``update_application_status`` calls."""
    return apply_calls(db, _only(calls, UPDATE_APPLICATION_STATUS), (UPDATE_APPLICATION_STATUS,))


def create_connections(db: ProviderTables, calls: DataFrame) -> WriteResult:
    """Apply only the logged ``create_connection`` calls."""
    return apply_calls(db, _only(calls, CREATE_CONNECTION), (CREATE_CONNECTION,))


def disconnect_services(db: ProviderTables, calls: DataFrame) -> WriteResult:
    """Apply only the logged ``disconnect_service`` calls; the reason is accepted and not stored."""
    return apply_calls(db, _only(calls, DISCONNECT_SERVICE), (DISCONNECT_SERVICE,))


def register_payments(db: ProviderTables, calls: DataFrame) -> WriteResult:
    """Apply only the logged ``register_payment`` calls."""
    return apply_calls(db, _only(calls, REGISTER_PAYMENT), (REGISTER_PAYMENT,))
