"""Format column values as MySQL literals for generated scripts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_extract,
    replace,
    rpad,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tablework.functions.dates import format_timestamp

# Characters that need escaping in a single-line MySQL string. Backslash comes first to avoid double escaping.
_ESCAPES = {"\\": "\\\\", "'": "''", "\n": "\\n", "\r": "\\r", "\0": "\\0"}


def _wrap_in_quotes(text: Column, opening: str = "'") -> Column:
    return concat(lit(opening), text, lit("'"))


def sql_literal(
    value: Column, data_type: DataType, pad_microseconds: bool = False
) -> Column:
    """Format `value` as a MySQL literal of type `data_type`. Nulls become `NULL`.

    Timestamps keep their fractional seconds, padded to six digits if `pad_microseconds` is set.
    """
    match data_type:
        case StringType():
            for character, escape in _ESCAPES.items():
                value = replace(value, lit(character), lit(escape))
            literal = _wrap_in_quotes(value)
        case TimestampNTZType() | TimestampType() if pad_microseconds:
            microseconds = rpad(
                regexp_extract(value.cast("string"), r"\.(\d+)", 1), 6, "0"
            )
            literal = _wrap_in_quotes(
                concat(format_timestamp(value), lit("."), microseconds)
            )
        case TimestampNTZType() | TimestampType() | DateType():
            literal = _wrap_in_quotes(value.cast("string"))
        case BinaryType():
            literal = _wrap_in_quotes(F.hex(value), opening="X'")
        case FloatType() | DoubleType():
            non_finite_error = raise_error("NaN and infinity have no SQL literal")
            literal = when(F.abs(value) >= float("inf"), non_finite_error).otherwise(
                value.cast("string")
            )
        case NumericType() | BooleanType() | NullType():
            literal = value.try_cast("string")
        case _:
            raise TypeError(f"{data_type.simpleString()} has no SQL literal")
    return coalesce(literal, lit("NULL"))
