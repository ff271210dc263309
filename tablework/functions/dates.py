"""Helpers for dates and timezone-naive timestamps. All are independent of the session time zone."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring_index

ONE_DAY = timedelta(days=1)


def date_range(start: date, end: date) -> list[date]:
    """Return the dates from `start` (inclusive) to `end` (exclusive)."""
    return [start + timedelta(days=offset) for offset in range((end - start).days)]


def timestamp_literal(value: date) -> str:
    """Format a datetime, or a date at midnight, as a SQL TIMESTAMP_NTZ literal."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return f"TIMESTAMP_NTZ'{value.isoformat(' ')}'"


def time_range_predicate(
    column: str, start: date | None = None, end: date | None = None
) -> str:
    """Build the SQL predicate `start <= column < end`. An omitted bound leaves that side unbounded.

    The column is compared directly with literals to allow predicate pushdown.
    """
    bounds = [(">=", start), ("<", end)]
    predicates = [
        f"{column} {op} {timestamp_literal(bound)}" for op, bound in bounds if bound
    ]
    return " AND ".join(predicates) or "true"


def date_in_predicate(column: str, dates: Sequence[date]) -> str:
    """Build a SQL predicate that checks whether a date column is in `dates`."""
    literals = ", ".join(f"DATE'{day}'" for day in dates)
    return f"{column} IN ({literals})" if dates else "false"


def days_since(as_of_date: date, timestamp_expr: str) -> Column:
    """Count the calendar days from the SQL expression `timestamp_expr` to `as_of_date`, ignoring time of day."""
    return expr(f"datediff(DATE'{as_of_date}', to_date({timestamp_expr}))")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`.

    Avoids `date_format`, which converts through the session time zone and shifts timestamps in a DST gap.
    """
    return substring_index(timestamp.cast("string"), ".", 1)


def truncate_to_seconds(timestamp: Column) -> Column:
    """Drop the fractional seconds from a timestamp."""
    return format_timestamp(timestamp).cast("timestamp_ntz")
