"""Sale dates stored as yyyyMMdd integers, and timestamps against them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")

# The same reading of a yyyyMMdd integer in DuckDB SQL, for reference queries.
SALE_DATE_SQL = ("CASE WHEN {c} BETWEEN 10000101 AND 99991231 THEN "
                 "CAST(try_strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE) END")


def sale_date(day: Column) -> Column:
    """The calendar date of a yyyyMMdd integer; null when missing or impossible.

    Only eight-digit values are read, so 0 or seven-digit values are null, and
    so are 20230229 or 20221331. The date is counted on from the first of its month,
    without a text in between: a day that the month lacks ends up in another one.
    """
    digits = F.when(day.between(10000101, 99991231), day)
    year = (digits / 10000).cast("int")
    month = (digits / 100).cast("int") % 100
    first = F.make_date(year, F.when(month.between(1, 12), month), F.lit(1))
    date = F.date_add(first, (digits % 100).cast("int") - 1)
    return F.when(F.month(date) == month, date)


def weekday_number(date: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return (F.weekday(date) + 1).cast("int")


def weekday_name(date: Column) -> Column:
    """Full English weekday name (Monday .. Sunday)."""
    return numbered_weekday(weekday_number(date))


def numbered_weekday(number: Column) -> Column:
    """The name of weekday 1 (Monday) to 7 (Sunday); null for a null number."""
    return F.get(F.array(*[F.lit(name) for name in WEEKDAYS]), number - 1)


def micros_after_day_start(ts: Column, date: Column) -> Column:
    """Microseconds from midnight UTC of ``date`` to the instant ``ts``.

    Uses epoch arithmetic, so the result does not depend on the session time
    zone.
    """
    return F.unix_micros(ts) - F.unix_date(date).cast("long") * MICROS_PER_DAY


def whole_days_between(date: Column, ts: Column) -> Column:
    """Whole days from ``date`` to the UTC calendar date of ``ts``."""
    return (F.floor(F.unix_micros(ts) / MICROS_PER_DAY) - F.unix_date(date)).cast("int")
