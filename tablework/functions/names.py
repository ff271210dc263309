"""Helpers for column names that may contain dots, spaces or non-ASCII characters."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

Names = str | Sequence[str]


def as_list(names: Names) -> list[str]:
    """Convert a single name or a sequence of names to a list."""
    return [names] if isinstance(names, str) else list(names)


def quoted(name: str) -> str:
    """Quote `name` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column named exactly `name`, without parsing dots as nested fields."""
    return col(quoted(name))


def text_literal(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
