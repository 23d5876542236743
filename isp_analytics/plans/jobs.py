"""Runnable jobs: each takes a session and the folder holding the tables.

A job loads the tables it needs as lazy parquet scans, runs one operator with
its default parameters and returns the resulting DataFrame without collecting
it.  Jobs that must store something (snapshots, stored results, replays,
streams) write under the session's shared folder (see
:mod:`isp_analytics.sources.storage`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isp_analytics.operators import estimates, lookups, maintenance, matching, quality, reports, revenue, risk, series, service_history, trends, writes
from isp_analytics.plans import loading, nightly, replay, series_sessions
from isp_analytics.plans.daily_changes import DailyChanges
from isp_analytics.sources import csv, storage
from isp_analytics.sources.tables import ProviderTables, load_tables, read_table
from isp_analytics.streaming import calls as calls_stream
from isp_analytics.streaming import incremental
from isp_analytics.streaming import payments as payments_stream

#: Seed of the samples appended through the positive view.
INSERT_SEED = 20240101


def _db(spark: SparkSession, tables_dir: str) -> ProviderTables:
    return load_tables(spark, tables_dir)


def plan_active_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.plan_active_revenue(_db(spark, tables_dir))


def recent_customer_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.recent_customer_payments(_db(spark, tables_dir))


def overdue_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.overdue_customers(_db(spark, tables_dir))


def employee_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.employee_performance(_db(spark, tables_dir))


def plan_popularity_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.plan_popularity_by_city(_db(spark, tables_dir))


def equipment_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.equipment_usage(_db(spark, tables_dir))


def monthly_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_conversion(_db(spark, tables_dir))


def time_to_connect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.time_to_connect(_db(spark, tables_dir))


def rejections_by_city_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rejections_by_city_plan(_db(spark, tables_dir))


def repeat_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repeat_connections(_db(spark, tables_dir))


def position_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.position_workload(_db(spark, tables_dir))


def employee_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.employee_ranking(_db(spark, tables_dir))


def employee_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.employee_monthly_trend(_db(spark, tables_dir))


def employee_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.employee_equipment(_db(spark, tables_dir))


def employee_rejections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.employee_rejections(_db(spark, tables_dir))


def monthly_finance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_finance(_db(spark, tables_dir))


def plan_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.plan_effectiveness(_db(spark, tables_dir))


def quarterly_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quarterly_connections(_db(spark, tables_dir))


def city_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.city_distribution(_db(spark, tables_dir))


def equipment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.equipment_summary(_db(spark, tables_dir))


def payment_aging(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_aging(_db(spark, tables_dir))


def customer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.customer_profile(_db(spark, tables_dir))


def plan_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.plan_statistics(_db(spark, tables_dir))


def overdue_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.overdue_payments(_db(spark, tables_dir))


def employee_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.employee_statistics(_db(spark, tables_dir))


def available_equipment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.available_equipment(_db(spark, tables_dir))


def _series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sine_sample")


def series_range_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.series_range_scan(_series(spark, tables_dir))


def series_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.series_roots(_series(spark, tables_dir))


def series_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.series_positive(_series(spark, tables_dir))


def series_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.series_ordered(_series(spark, tables_dir))


def series_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.series_top_k(_series(spark, tables_dir))


def series_plot_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.series_plot_bins(_series(spark, tables_dir))


def series_sign_change_roots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.series_sign_change_roots(_series(spark, tables_dir))


def table_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set ``y = sin(x)`` on every sample."""
    return maintenance.table_update(_series(spark, tables_dir), {"y": F.sin("x")})


def view_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Through the positive view, negate ``y`` where it is below 0.5."""
    return maintenance.view_update(
        _series(spark, tables_dir), series.positive_view_predicate(), F.col("y") < 0.5, {"y": -F.col("y")}
    )


def view_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Through the positive view, delete samples with ``2 < x < 8``."""
    return maintenance.view_delete(
        _series(spark, tables_dir), series.positive_view_predicate(), (F.col("x") > 2) & (F.col("x") < 8)
    )


def view_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Through the positive view, append 10,000 new samples in [10, 20) with ``y`` not yet computed."""
    base = _series(spark, tables_dir)
    new_rows = series.series_generate(spark, 10_000, 10.0, 20.0, INSERT_SEED, exclude=base)
    return maintenance.view_insert(base, new_rows)


def table_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot the samples under a new name and return the snapshot's rows."""
    return maintenance.table_snapshot(spark, _series(spark, tables_dir), storage.new_run_dir(spark, "snapshot"))


def matview_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store 'samples with x above 10' as a result that changes only on refresh; refresh it once."""
    source = _series(spark, tables_dir)
    stored = maintenance.StoredResult(
        spark, storage.new_run_dir(spark, "stored-result"), lambda: series.series_range_scan(source, 10.0), unique_key="x"
    )
    stored.refresh()
    return stored.read()


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the series in x order as headerless CSV and return the file's numbered lines."""
    path = f"{storage.new_run_dir(spark, 'csv-export')}/series_csv"
    csv.csv_export(_series(spark, tables_dir), path)
    return csv.csv_lines(spark, path)


def series_export_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the series to CSV, read it back typed and store the rows with x above 10."""
    run = storage.new_run_dir(spark, "export-session")
    return series_sessions.export_session(spark, _series(spark, tables_dir), run)


def series_lab_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot, edit through the positive view, restore, append and recompute the samples."""
    run = storage.new_run_dir(spark, "lab-session")
    return series_sessions.lab_session(spark, _series(spark, tables_dir), run, seed=INSERT_SEED)


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    db = _db(spark, tables_dir)
    return quality.check_primary_keys({name: db.table(name) for name in db.names()})


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_db(spark, tables_dir))


def payment_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.payment_dedup(read_table(spark, tables_dir, "payment"))


def equipment_double_booking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.equipment_double_booking(_db(spark, tables_dir))


def isp_tables_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the nine provider tables under their declared types; publish them only when clean.

    Returns the violations found (empty for a clean, published load).
    """
    result = loading.load_provider_tables(spark, tables_dir, storage.new_run_dir(spark, "typed-load"))
    return result.violations


def key_violation_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split every provider table into clean and quarantined rows; return the quarantine summary."""
    return loading.quarantine_tables(spark, _db(spark, tables_dir), storage.new_run_dir(spark, "quarantine"))


def _calls_batch(spark: SparkSession, tables_dir: str, label: str, apply, tables, extra: tuple[str, ...] = ()):
    return replay.publish_batch(spark, storage.new_run_dir(spark, label), _db(spark, tables_dir), apply, tables, extra)


def create_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the logged application requests; return the new application table."""
    published = _calls_batch(spark, tables_dir, "create-applications", writes.create_applications, ("application",))
    return published["application"]


def update_application_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the logged status changes; return the new application table."""
    published = _calls_batch(spark, tables_dir, "update-statuses", writes.update_application_statuses, ("application",))
    return published["application"]


def create_connections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open the logged connections with their links; return one row per new connection."""
    published = _calls_batch(
        spark, tables_dir, "create-connections", writes.create_connections,
        ("service_connection", "connection_equipment"), extra=("new_connections",),
    )
    return published["new_connections"]


def disconnect_services(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End the logged connections; return the new service_connection table."""
    published = _calls_batch(spark, tables_dir, "disconnect", writes.disconnect_services, ("service_connection",))
    return published["service_connection"]


def register_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book the logged payments; return the new payment rows with their call ids."""
    published = _calls_batch(
        spark, tables_dir, "register-payments", writes.register_payments, ("payment",), extra=("new_payments",)
    )
    return published["new_payments"]


def service_call_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every logged call in call order; publish what it changes and return one outcome per call."""
    db = _db(spark, tables_dir)
    published = replay.replay_log(spark, db, db.service_call, storage.new_run_dir(spark, "call-replay"))
    return published["outcomes"]


def provider_daily_changes(spark: SparkSession, tables_dir: str, name: str | None = None) -> DataFrame:
    """Apply the logged calls day by day and return which rows each day added or altered.

    Under a ``name``, finished days are kept from earlier runs and only later ones are applied.
    """
    db = _db(spark, tables_dir)
    folder = storage.named_dir(spark, "daily-changes", name) if name else storage.new_run_dir(spark, "daily-changes")
    stored = DailyChanges(spark, db, folder)
    stored.apply(db.service_call)
    return stored.changed_rows()


def _table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def payment_stream_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the payment extract and pass each payment on once; return the sink's rows."""
    run = storage.new_run_dir(spark, "payment-dedup-stream")
    stream = payments_stream.payment_stream(spark, _table_path(tables_dir, "payment"))
    return payments_stream.dedup_stream(stream, f"{run}/sink", f"{run}/checkpoint")


def payment_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments recorded more than seven days after the end of their payment day."""
    return payments_stream.late_arrivals(read_table(spark, tables_dir, "payment"))


def payment_daily_revenue_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily payment windows over the payment stream with seven days of lateness."""
    run = storage.new_run_dir(spark, "daily-revenue-stream")
    stream = payments_stream.payment_stream(spark, _table_path(tables_dir, "payment"))
    return payments_stream.daily_revenue_stream(stream, f"{run}/store", f"{run}/checkpoint")


def payment_stream_monthly_finance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly finance report kept current over the payment stream."""
    run = storage.new_run_dir(spark, "monthly-finance-stream")
    stream = payments_stream.payment_stream(spark, _table_path(tables_dir, "payment"))
    return payments_stream.monthly_finance_stream(stream, _db(spark, tables_dir), f"{run}/store", f"{run}/checkpoint")


def service_call_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls per hour and call type over the call stream, dropping calls over an hour behind."""
    run = storage.new_run_dir(spark, "hourly-calls-stream")
    stream = calls_stream.call_stream(spark, _table_path(tables_dir, "service_call"))
    return calls_stream.hourly_counts_stream(stream, f"{run}/store", f"{run}/checkpoint")


def service_call_stream_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the call stream batch by batch; return one outcome per call."""
    run = storage.new_run_dir(spark, "call-replay-stream")
    stream = calls_stream.call_stream(spark, _table_path(tables_dir, "service_call"))
    db = _db(spark, tables_dir)
    return calls_stream.replay_stream(stream, db, f"{run}/store", f"{run}/checkpoint")["outcomes"]


#: Payments recorded before this day form the initial load of the incremental totals.
INCREMENTAL_START = "2023-07-01"


def monthly_finance_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load monthly payment totals, then merge one batch per later day of ``recorded_at``."""
    payments = read_table(spark, tables_dir, "payment")
    totals = incremental.MonthlyPaymentTotals(spark, storage.new_run_dir(spark, "monthly-totals"))
    start = F.lit(INCREMENTAL_START).cast("timestamp_ntz")
    totals.merge(payments.where(F.col("recorded_at") < start), F.lit("initial load"))
    return totals.merge(payments.where(F.col("recorded_at") >= start), F.to_date("recorded_at"))


def approx_unique_customers_by_city_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_unique_customers_by_city_plan(_db(spark, tables_dir))


def days_to_connect_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.days_to_connect_quantiles(_db(spark, tables_dir))


def duplicate_subscriber_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.duplicate_subscriber_groups(read_table(spark, tables_dir, "subscriber"))


def resent_call_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching.resent_calls(read_table(spark, tables_dir, "service_call"))


def disconnection_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.disconnection_risk(_db(spark, tables_dir))


def nightly_report_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all twenty-one reports for the default reporting date; return their row counts."""
    return nightly.refresh_reports(spark, _db(spark, tables_dir), storage.new_run_dir(spark, "nightly-reports"))


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct payments and amounts per month and normalised payment method."""
    return trends.payment_method_mix(_db(spark, tables_dir))


def connection_cohort_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections per start month and how many ended within 30, 90 and 180 days."""
    return trends.connection_cohort_churn(_db(spark, tables_dir))


def plan_switches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose latest application names another plan than the one before."""
    return service_history.plan_switches(_db(spark, tables_dir))


def equipment_idle_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which an item lay unused after a connection ended."""
    return service_history.equipment_idle_time(_db(spark, tables_dir))


def disconnection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connections that customers asked to end, per stated reason."""
    return service_history.disconnection_reasons(_db(spark, tables_dir))


def recurring_revenue_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly change of recurring revenue by new, returning, growing, shrinking and lost customers."""
    return service_history.recurring_revenue_movement(_db(spark, tables_dir))


def account_settlement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly charges of each application and what its payments settled of them."""
    return service_history.account_settlement(_db(spark, tables_dir))


def revenue_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments, customers and revenue per month, city and plan, with all subtotals."""
    return revenue.revenue_breakdown(_db(spark, tables_dir))


def payment_amount_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments far from what the same application usually pays."""
    return revenue.payment_amount_outliers(_db(spark, tables_dir))


def city_peak_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day of each month on which a city's connections had the highest total speed."""
    return revenue.city_peak_demand(_db(spark, tables_dir))
