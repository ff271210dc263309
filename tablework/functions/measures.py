"""Count and sum aggregations for reports, returning 0 instead of null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, raise_error, when

MONEY_TOTAL_TYPE = "decimal(28,2)"


def money_total(name: str, amount: str | None = None, where: str = "true") -> Column:
    """Sum the SQL expression `amount` (by default the column `name`) over rows matching `where`."""
    sum_expr = f"coalesce(sum(if({where}, {amount or name}, NULL)), 0)"
    return expr(f"CAST({sum_expr} AS {MONEY_TOTAL_TYPE}) AS {name}")


def unit_total(name: str, units: str | None = None) -> Column:
    """Sum the integer SQL expression `units` (by default the column `name`)."""
    return expr(f"coalesce(sum({units or name}), 0) AS {name}")


def row_count(name: str, where: str = "true") -> Column:
    """Count the rows matching the SQL predicate `where`."""
    return expr(f"count_if({where}) AS {name}")


def build_sum_query(
    keys: Sequence[str], units: Sequence[str], money_columns: Sequence[str] = ()
) -> str:
    """Build the merge query that sums a table's `changes` by key."""
    sum_exprs = [f"coalesce(sum({name}), 0) AS {name}" for name in units]
    sum_exprs += [
        f"CAST(coalesce(sum({name}), 0) AS {MONEY_TOTAL_TYPE}) AS {name}"
        for name in money_columns
    ]
    return f"SELECT {', '.join([*keys, *sum_exprs])} FROM changes GROUP BY {', '.join(keys)}"


def overflows(value: Column, precision: int, scale: int) -> Column:
    """Check whether `value` overflows `decimal(precision, scale)`. Returns false for null."""
    return value.isNotNull() & value.try_cast(f"decimal({precision},{scale})").isNull()


def cast_decimal_strict(value: Column, precision: int, scale: int) -> Column:
    """Cast to a narrower decimal, failing the job on overflow regardless of the session's ANSI mode."""
    target_type = f"decimal({precision},{scale})"
    overflow_error = raise_error(
        concat(value.cast("string"), lit(f" does not fit {target_type}"))
    )
    return when(overflows(value, precision, scale), overflow_error).otherwise(
        value.try_cast(target_type)
    )


def cast_decimal_clamped(value: Column, precision: int, scale: int) -> Column:
    """Cast to a narrower decimal, clamping out-of-range values to its bounds. Nulls are preserved."""
    target_type = f"decimal({precision},{scale})"
    bound = lit("9" * (precision - scale) + "." + "9" * scale).cast(target_type)
    return (
        when(value > bound, bound)
        .when(value < -bound, -bound)
        .otherwise(value)
        .cast(target_type)
    )
