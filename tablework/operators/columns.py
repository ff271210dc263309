"""Helpers for validating DataFrame columns and conforming them to a target schema."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import (
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablework.errors import SchemaMismatchError
from tablework.functions.names import column, quoted

_INTEGER_BITS = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}


def require_columns(
    available_cols: Iterable[str], required_cols: Iterable[str], table_label: str
) -> None:
    """Raise `SchemaMismatchError` listing any `required_cols` that are missing from `available_cols`."""
    missing_cols = sorted(set(required_cols) - set(available_cols))
    if missing_cols:
        raise SchemaMismatchError(
            f"{table_label} has no column {', '.join(missing_cols)}"
        )


def _fits_type(value: object, data_type: DataType) -> bool:
    match value, data_type:
        case None, _:
            return True
        case bool(), _:
            return isinstance(data_type, BooleanType)
        case datetime(), _:
            return isinstance(data_type, (TimestampNTZType, TimestampType))
        case int(), IntegralType():
            bound = 1 << (_INTEGER_BITS[type(data_type)] - 1)
            return -bound <= value < bound
        case int() | Decimal(), DecimalType(precision=precision, scale=scale):
            numerator, denominator = value.as_integer_ratio()
            unscaled_value, remainder = divmod(abs(numerator) * 10**scale, denominator)
            return remainder == 0 and unscaled_value < 10**precision
        case int() | float(), FloatType() | DoubleType():
            return True
        case (str(), StringType()) | (date(), DateType()):
            return True
    return False


def typed_literal(field: StructField, value: object) -> Column:
    """Return `value` as a literal with the name and type of `field`. Raise if the type cannot represent it."""
    if not _fits_type(value, field.dataType):
        raise SchemaMismatchError(
            f"{value!r} does not fit {field.name} {field.dataType.simpleString()}"
        )
    return (
        lit(None if value is None else str(value))
        .cast(field.dataType)
        .alias(field.name)
    )


def set_constants(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Overwrite existing columns with constant values or None, preserving their data types."""
    require_columns(df.columns, constants, "the table")
    return df.withColumns(
        {
            name: typed_literal(df.schema[name], value)
            for name, value in constants.items()
        }
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Reorder and cast columns by name to match `schema`. Missing columns get their default; extra columns raise."""
    defaults, source_cols = defaults or {}, df.columns
    require_columns(schema.names, [*source_cols, *defaults], "the target")

    def conform_column(field: StructField) -> Column:
        if field.name not in source_cols:
            return typed_literal(field, defaults.get(field.name))
        if df.schema[field.name].dataType == field.dataType:
            return column(field.name)
        return column(field.name).cast(field.dataType)

    return df.select(*map(conform_column, schema))


def fill_numeric_nulls(
    df: DataFrame, value: int = 0, keep: Mapping[str, str] | None = None
) -> DataFrame:
    """Replace nulls in all numeric columns, preserving their data types.

    `keep` maps a column to an output column that retains its original, unfilled values. Map a
    column to its own name to exclude it from filling.
    """
    fill_exprs = {
        field.name: expr(f"coalesce({quoted(field.name)}, {value:d})").cast(
            field.dataType
        )
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    }
    return df.withColumns(
        fill_exprs
        | {output_name: column(name) for name, output_name in (keep or {}).items()}
    )


def rename_columns(df: DataFrame, new_names: Sequence[str]) -> DataFrame:
    """Rename all columns by position."""
    if len(new_names) != len(df.columns):
        raise SchemaMismatchError(
            f"{len(new_names)} labels were given for {len(df.columns)} columns"
        )
    return df.toDF(*new_names)


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the schema of `df`, which may be a streaming DataFrame."""
    return df.sparkSession.read.schema(df.schema).parquet()


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is nothing to stack")
    if len(dfs) == 1:
        return dfs[0]
    # A balanced union tree keeps plan analysis fast when a database has hundreds of tables.
    middle = len(dfs) // 2
    return union_by_name(dfs[:middle]).unionByName(
        union_by_name(dfs[middle:]), allowMissingColumns=True
    )
