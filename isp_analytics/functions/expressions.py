"""Column expressions shared by the reports.

Every helper returns a ``pyspark.sql.Column`` built from built-in functions, so
all of it stays inside whole-stage code generation; nothing here runs Python per
row.

Money and percentages are exact decimals.  Spark's ``round`` on a decimal rounds
half away from zero, which is the rounding the reports promise, and dividing a
decimal keeps at least six fractional digits before that rounding, so the
result is exact for every count and amount the tables can hold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Result type of every rounded ratio, percentage and mean.
MONEY = "decimal(20,2)"

#: Application status codes.
APP_NEW, APP_IN_PROGRESS, APP_APPROVED, APP_REJECTED = 1, 2, 3, 4
VALID_APPLICATION_STATUSES = (1, 2, 3, 4)

#: Connection status codes.
CONN_ACTIVE, CONN_DISCONNECTED, CONN_PENDING = 1, 2, 3
VALID_CONNECTION_STATUSES = (1, 2, 3)

#: Display names of connection status codes, as the back office labels them:
#: 1 active, 2 disconnected, 3 pending.
CONNECTION_STATUS_NAMES = {1: "Активно", 2: "Отключено", 3: "В ожидании"}

#: Equipment usage labels: in use, never used, available, needs checking.
LABEL_IN_USE = "В использовании"
LABEL_NEVER_USED = "Не использовалось"
LABEL_AVAILABLE = "Доступно"
LABEL_NEEDS_CHECK = "Требует проверки"

#: Payment urgency labels: critical (over 60 days), high (over 30), medium.
URGENCY_CRITICAL = "Критическая"
URGENCY_HIGH = "Высокая"
URGENCY_MEDIUM = "Средняя"


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as ``decimal(20,2)``, rounded half away from zero.

    NULL when the denominator is zero or NULL, as with ``NULLIF(d, 0)``.  The
    numerator is taken as ``decimal(20,2)`` so that Spark keeps twenty
    fractional digits in the quotient and the final rounding is exact.
    """
    quotient = F.try_divide(numerator.cast("decimal(20,2)"), denominator.cast("decimal(20,0)"))
    return F.round(quotient, 2).cast(MONEY)


def pct(numerator: Column, denominator: Column) -> Column:
    """``100 * numerator / denominator``, rounded like :func:`ratio`."""
    return ratio(numerator.cast("decimal(20,2)") * F.lit(100), denominator)


def mean_of(total: Column, count: Column) -> Column:
    """Mean from a decimal ``total`` and the ``count`` of non-null values.

    Dividing the exact sum avoids Spark's ``avg`` on decimals, which keeps six
    places first and would round twice.
    """
    return ratio(total, count)


def names(values: Column) -> Column:
    """Distinct non-null strings joined by ``', '`` in code-point order; NULL if none.

    ``collect_set`` is merged map-side, so a group only ever holds its distinct
    values, never its rows.
    """
    distinct = F.array_sort(F.collect_set(values))
    return F.when(F.size(distinct) > 0, F.array_join(distinct, ", "))


def person_name(first: Column, last: Column) -> Column:
    """First name, a space and last name; NULL when either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def month_label(month: Column) -> Column:
    """English month name padded to nine characters, a space, the year: ``'May       2023'``."""
    return F.concat(F.rpad(F.date_format(month, "MMMM"), 9, " "), F.lit(" "), F.date_format(month, "yyyy"))


def day_label(day: Column) -> Column:
    """A date as ``'DD.MM.YYYY'``."""
    return F.date_format(day, "dd.MM.yyyy")


def quarter_label(day: Column) -> Column:
    """A date's quarter as ``'YYYY-QN'``."""
    return F.concat(F.date_format(day, "yyyy"), F.lit("-Q"), F.quarter(day).cast("string"))


def connection_status_name(code: Column) -> Column:
    """Display name of a connection status code; NULL for unknown codes."""
    expr = None
    for value, label in CONNECTION_STATUS_NAMES.items():
        expr = (F.when(code == value, F.lit(label)) if expr is None else expr.when(code == value, F.lit(label)))
    return expr


def count_if(condition: Column) -> Column:
    """Number of rows where ``condition`` is true (NULL counts as false)."""
    return F.count(F.when(condition, F.lit(1)))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum of ``value`` over rows where ``condition`` is true."""
    return F.sum(F.when(condition, value))


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, as an int; NULL if either is NULL."""
    return F.datediff(later, earlier).cast("int")


def start_of_hour(time: Column) -> Column:
    """The hour that a timestamp without time zone lies in, whatever the session's time zone."""
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))


def wall_clock_micros(time: Column) -> Column:
    """Microseconds since 1970 of a timestamp without time zone, whatever the session's time zone."""
    minutes = (F.unix_date(F.to_date(time)).cast("bigint") * 24 + F.hour(time)) * 60 + F.minute(time)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("bigint")
