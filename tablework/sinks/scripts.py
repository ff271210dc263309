"""Generate DML scripts for MySQL databases that Spark cannot reach or that sit behind a sharding proxy."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    first,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from tablework.errors import SchemaMismatchError
from tablework.functions.literals import sql_literal
from tablework.functions.names import Names, as_list, column, quoted
from tablework.operators.columns import require_columns
from tablework.operators.ordering import with_offsets
from tablework.sinks.versions import new_export
from tablework.workspace import stage

STATEMENT_COLUMN = "execute_sql"
ROWS_PER_STATEMENT = 10_000


def _format_identifier(name: str) -> str:
    return name if name.isidentifier() else quoted(name)


def _column_literal(rows: DataFrame, name: str) -> Column:
    return sql_literal(column(name), rows.schema[name].dataType)


def export_script(statements: DataFrame, folder: str) -> str:
    """Write the `execute_sql` column as UTF-8 text, one statement per line. Nulls are skipped."""
    require_columns(statements.columns, [STATEMENT_COLUMN], "the query result")
    with new_export(statements.sparkSession, folder) as path:
        statements.select(STATEMENT_COLUMN).dropna().write.text(path)
    return path


def build_update_statement(
    rows: DataFrame, table: str, keys: Names, assignments: Mapping[str, str]
) -> Column:
    """Build one `UPDATE` per row. `assignments` maps target columns to source columns in `rows`."""

    def key_predicate(key: str) -> Column:
        value = _column_literal(rows, key)
        if isinstance(rows.schema[key].dataType, IntegralType):
            value = coalesce(concat(lit('"'), column(key), lit('"')), value)
        return concat(lit(f"{_format_identifier(key)}="), value)

    set_exprs = [
        concat(lit(f"{_format_identifier(target)}="), _column_literal(rows, source))
        for target, source in assignments.items()
    ]
    return concat(
        lit(f"UPDATE {_format_identifier(table)} SET "),
        concat_ws(", ", *set_exprs),
        lit(" WHERE "),
        concat_ws(" AND ", *map(key_predicate, as_list(keys))),
        lit(";"),
    ).alias(STATEMENT_COLUMN)


def build_overwrite_clause(update_columns: Sequence[str]) -> str:
    """Build the upsert assignments that overwrite `update_columns` with the incoming row's values."""
    if not update_columns:
        raise ValueError("an upsert statement needs at least one column to overwrite")
    return ",".join(
        f"{name}=VALUES({name})" for name in map(_format_identifier, update_columns)
    )


def export_upsert_script(
    rows: DataFrame,
    folder: str,
    table: str,
    order_by: Names,
    on_duplicate: str,
    placeholders: Mapping[str, str] | None = None,
    rows_per_statement: int = ROWS_PER_STATEMENT,
) -> DataFrame:
    """Write `rows` as multi-row `INSERT ... ON DUPLICATE KEY UPDATE <on_duplicate>` statements.

    Statements cover consecutive ranges of `order_by`, since index inserts are fastest in key order.
    `placeholders` adds columns with a constant SQL literal. Returns the rows with their `value_text`
    and `statement_no`.
    """
    if rows_per_statement < 1:
        raise ValueError("a statement holds at least one row")
    placeholders = placeholders or {}
    literals = [_column_literal(rows, name) for name in rows.columns] + [
        lit(text) for text in placeholders.values()
    ]
    rendered_df = with_offsets(rows, as_list(order_by), "_offset").withColumns(
        {
            "value_text": concat(lit("("), concat_ws(", ", *literals), lit(")")),
            "statement_no": expr(f"_offset div {rows_per_statement} + 1"),
        }
    )
    column_list = ", ".join(map(_format_identifier, [*rows.columns, *placeholders]))
    statement = concat(
        lit(f"INSERT INTO {_format_identifier(table)}({column_list}) VALUES "),
        expr(
            "array_join(sort_array(collect_list(struct(_offset, value_text))).value_text, ',')"
        ),
        lit(f" ON DUPLICATE KEY UPDATE {on_duplicate};"),
    )
    export_script(
        rendered_df.groupBy("statement_no").agg(statement.alias(STATEMENT_COLUMN)),
        folder,
    )
    return rendered_df.drop("_offset")


def _deduplicate_with_counts(rows: DataFrame, key: str, alias: str) -> DataFrame:
    """Return one row per key, as `alias`, with the key's row count. `_key` is a struct so that null keys join."""
    row_struct = struct(*map(column, rows.columns))
    return rows.groupBy(struct(column(key)).alias("_key")).agg(
        first(row_struct).alias(alias), count("*").alias(f"{alias}_rows")
    )


def export_repair_script(
    source_df: DataFrame, target_df: DataFrame, key: str, table: str, folder: str
) -> DataFrame:
    """Write the statements that sync `table`, read as `target_df`, with `source_df`, where `key` must be unique.

    Keys duplicated in the target are deleted and then reinserted. Other mismatches produce a delete,
    an insert or an update of only the changed columns. Returns `key`, `action` and `execute_sql`.
    """
    if source_df.dtypes != target_df.dtypes:
        raise SchemaMismatchError("the table and its copy differ in their columns")
    require_columns(source_df.columns, [key], "the table")
    joined_df = _deduplicate_with_counts(source_df, key, "wanted").join(
        _deduplicate_with_counts(target_df, key, "found"), "_key", "full"
    )
    duplicate_key_error = "raise_error('the table repeats the key ' || to_json(_key))"
    diff_df = stage(
        joined_df.filter(
            f"if(wanted_rows > 1, {duplicate_key_error}, found_rows > 1 OR NOT wanted <=> found)"
        )
    )

    source_row = col("wanted")
    target_row = col("found")
    key_value = col("_key")[key]
    literals = {
        field.name: sql_literal(source_row[field.name], field.dataType, True)
        for field in source_df.schema
    }
    set_exprs = [
        when(
            ~source_row[name].eqNullSafe(target_row[name]),
            concat(lit(f"{_format_identifier(name)}="), literal),
        )
        for name, literal in literals.items()
    ]
    key_equality = concat(
        lit("="), sql_literal(key_value, source_df.schema[key].dataType, True)
    )
    where_clause = concat(
        lit(f" WHERE {_format_identifier(key)}"),
        when(key_value.isNull(), " IS NULL").otherwise(key_equality),
    )
    name = _format_identifier(table)
    is_duplicate = col("found_rows") > 1
    action_rules = {
        "delete": (
            source_row.isNull() | is_duplicate,
            [lit(f"DELETE FROM {name}"), where_clause],
        ),
        "insert": (
            source_row.isNotNull() & (target_row.isNull() | is_duplicate),
            [
                lit(f"INSERT INTO {name} VALUES ("),
                concat_ws(", ", *literals.values()),
                lit(")"),
            ],
        ),
        "update": (
            source_row.isNotNull() & ~is_duplicate,
            [lit(f"UPDATE {name} SET "), concat_ws(", ", *set_exprs), where_clause],
        ),
    }
    statement_exprs = [
        when(
            condition,
            struct(
                lit(action).alias("action"),
                concat(*parts, lit(";")).alias(STATEMENT_COLUMN),
            ),
        )
        for action, (condition, parts) in action_rules.items()
    ]
    statements = diff_df.select(
        key_value.alias(key), inline(array_compact(array(*statement_exprs)))
    )
    export_script(statements, folder)
    return statements
