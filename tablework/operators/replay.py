"""Replay SQL change scripts against tables using joins instead of running each statement.

Change scripts consist of a large number of statements in a few forms, with literal values only:

    UPDATE t SET a = 1, b = NULL [WHERE key = 7]
    DELETE FROM t [WHERE key = 7]
    INSERT INTO t(a, b) VALUES (1, 'x'), (2, 'y')

A row is retained unless a delete matches it after its insert. Each column takes its value from the
latest matching update after the insert. Tables have no unique indexes here, so inserts never conflict.
`CREATE VIEW v AS <query>` and `INSERT INTO t[(a, b)] <query>` are only recognised: their queries are
delegated to Spark SQL. Table names may be qualified as `database.table`.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    expr,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    repeat,
    replace,
    right,
    substr,
    transform,
    upper,
    when,
)
from pyspark.sql.types import StructField, StructType

from tablework.functions.names import quoted, text_literal
from tablework.operators.columns import union_by_name
from tablework.operators.joins import join_lookup

_IDENTIFIER_PATTERN = r"`?\w+`?"
_TABLE_PATTERN = rf"(?:{_IDENTIFIER_PATTERN}\.)?{_IDENTIFIER_PATTERN}"
_LITERAL_PATTERN = (
    r"""(?:'(?:[^'\\]++|''|\\.)*+'|"(?:[^"\\]++|""|\\.)*+"|[+-]?\d+(?:\.\d+)?|NULL)"""
)
_ASSIGNMENT_PATTERN = rf"{_IDENTIFIER_PATTERN}\s*=\s*{_LITERAL_PATTERN}"
_TUPLE_PATTERN = rf"\(\s*{_LITERAL_PATTERN}(?:\s*,\s*{_LITERAL_PATTERN})*+\s*\)"
_WHERE_PATTERN = rf"(?:\s+WHERE\s+({_ASSIGNMENT_PATTERN}))?"
# Each pattern captures the target and two clauses, either of which may be empty.
_STATEMENT_PATTERNS = {
    "update": rf"UPDATE\s+({_TABLE_PATTERN})\s+SET\s+({_ASSIGNMENT_PATTERN}(?:\s*,\s*{_ASSIGNMENT_PATTERN})*+){_WHERE_PATTERN}",
    "delete": rf"DELETE\s+FROM\s+({_TABLE_PATTERN})(){_WHERE_PATTERN}",
    "insert": rf"INSERT\s+INTO\s+({_TABLE_PATTERN})\s*\(([\w`,\s]+)\)\s*VALUES\s*({_TUPLE_PATTERN}(?:\s*,\s*{_TUPLE_PATTERN})*+)",
    "insert_query": rf"INSERT\s+INTO\s+({_TABLE_PATTERN})\s*(?:\(([\w`,\s]+)\))?\s*(\bSELECT\s.*?)",
    "create_view": rf"CREATE\s+VIEW\s+({_TABLE_PATTERN})()\s+AS\s+(SELECT\s.*?)",
}
_ESCAPE_SEQUENCES = {r"\n": "\n", r"\r": "\r", r"\t": "\t", r"\0": "\0"}


def _anchor_pattern(pattern: str) -> str:
    return rf"(?is)\A\s*{pattern}\s*(?:;\s*(?:COMMIT\s*;?\s*)?)?\z"


def _find_all(text: Column, pattern: str, group: int = 0) -> Column:
    return regexp_extract_all(text, lit(f"(?is){pattern}"), group)


def _parse_literal(literal: Column) -> Column:
    quote = left(literal, lit(1))
    unquoted = substr(literal, lit(2), length(literal) - 2)
    escape_map = create_map(
        *(lit(text) for pair in _ESCAPE_SEQUENCES.items() for text in pair)
    )

    def unescape(token: Column) -> Column:
        character = coalesce(escape_map[token], right(token, lit(1)))
        return when(token.startswith("\\"), character).otherwise(
            replace(token, repeat(quote, 2), quote)
        )

    text = array_join(transform(_find_all(unquoted, r"\\.|[^\\]+"), unescape), "")
    return when(quote.isin("'", '"'), text).when(upper(literal) != "NULL", literal)


def parse_statements(statements_df: DataFrame) -> DataFrame:
    """Replace each statement's `text` with its parsed `action` (null if unrecognised), `target` and payload.

    The payload is the column `names` plus either a `query` or `tuples` of values. If `is_keyed`,
    the last name and value come from the WHERE clause.
    """
    text = col("text")
    action = coalesce(
        *(
            when(text.rlike(_anchor_pattern(pattern)), name)
            for name, pattern in _STATEMENT_PATTERNS.items()
        )
    )

    def extract_group(group: int) -> Column:
        cases = (
            when(
                col("action") == name,
                regexp_extract(text, _anchor_pattern(pattern), group),
            )
            for name, pattern in _STATEMENT_PATTERNS.items()
        )
        return coalesce(*cases)

    main_clause = col("main")
    second_clause = col("second")
    is_insert = col("action") == "insert"
    assignments = concat_ws(",", main_clause, second_clause)
    assignment_pattern = rf"`?(\w+)`?\s*=\s*({_LITERAL_PATTERN})"
    has_query = col("action").isin("insert_query", "create_view")
    column_names = when(
        is_insert | has_query, _find_all(main_clause, r"\w+")
    ).otherwise(_find_all(assignments, assignment_pattern, 1))
    insert_tuples = transform(
        _find_all(second_clause, _TUPLE_PATTERN),
        lambda values: _find_all(values, _LITERAL_PATTERN),
    )
    literals = when(is_insert, insert_tuples).otherwise(
        array(_find_all(assignments, assignment_pattern, 2))
    )
    clauses_df = statements_df.withColumn("action", action).withColumns(
        {
            "target": extract_group(1),
            "main": extract_group(2),
            "second": extract_group(3),
        }
    )
    return clauses_df.withColumns(
        {
            "target": expr("lower(replace(target, '`'))"),
            "query": when(has_query, second_clause),
            "names": transform(column_names, lambda name: lower(name)),
            "tuples": when(
                ~has_query,
                transform(literals, lambda values: transform(values, _parse_literal)),
            ),
            "is_keyed": ~is_insert & ~has_query & (second_clause != ""),
        }
    ).drop("text", "main", "second")


def _raw_value_expr(field: StructField) -> str:
    return f"get(tuple, int(array_position(names, {text_literal(field.name.lower())})) - 1)"


def _cast_value_expr(field: StructField) -> str:
    return f"try_cast({_raw_value_expr(field)} AS {field.dataType.simpleString()})"


def dml_validation_error(schemas: Mapping[str, StructType]) -> Column:
    """Return the validation error for a parsed update, delete or insert, or null if it is valid.

    Each table's first column is treated as its key.
    """
    cases = []
    for table, schema in schemas.items():
        known_columns = [text_literal(name.lower()) for name in schema.names]
        has_cast_error = " OR ".join(
            f"{_raw_value_expr(field)} IS NOT NULL AND {_cast_value_expr(field)} IS NULL"
            for field in schema
        )
        cases.append(
            f"""WHEN {text_literal(table.lower())} THEN CASE
            WHEN size(array_except(names, array({", ".join(known_columns)}))) > 0 THEN 'unknown column'
            WHEN is_keyed AND array_position(names, {known_columns[0]}) != size(names)
                THEN 'rows must be picked by their key, and keep it'
            WHEN size(array_distinct(names)) < size(names) THEN 'a column is named twice'
            WHEN exists(tuples, tuple -> size(tuple) != size(names)) THEN 'wrong number of values'
            WHEN exists(tuples, tuple -> {has_cast_error}) THEN 'a value does not fit its column' END"""
        )
    return expr(f"CASE target {' '.join(cases)} ELSE 'unknown table' END")


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply validated `changes` to `table` in `turn` order. Updates must not modify the key."""
    key_field, *value_fields = table.schema
    fields_sql = ", ".join(
        f"{_cast_value_expr(field)} AS {quoted(field.name)}" for field in table.schema
    )
    typed_df = changes.withColumn("tuple", explode("tuples")).selectExpr(
        "turn", "action", "is_keyed", "names", f"struct({fields_sql}) AS row"
    )

    last_updates = [
        f"max(struct(turn, row.{quoted(field.name)} AS value))"
        f" FILTER (WHERE array_contains(names, {text_literal(field.name.lower())})) AS {quoted(field.name)}"
        for field in value_fields
    ]
    last_delete = "max(turn) FILTER (WHERE action = 'delete') AS _deleted"
    net_changes = expr(f"struct({', '.join([last_delete, *last_updates])})")
    keyed_changes_df = (
        typed_df.filter("is_keyed")
        .groupBy(col("row")[key_field.name].alias(key_field.name))
        .agg(net_changes.alias("_own"))
    )
    global_changes = (
        typed_df.filter("NOT is_keyed AND action != 'insert'").agg(net_changes).scalar()
    )

    combined_df = union_by_name(
        [
            table,
            typed_df.filter("action = 'insert'").selectExpr(
                "row.*", "turn AS _inserted"
            ),
        ]
    )
    joined_df = join_lookup(combined_df, keyed_changes_df, key_field.name).withColumn(
        "_all", global_changes
    )

    def after_insert_expr(sequence_expr: str) -> str:
        return f"coalesce({sequence_expr} > _inserted, {sequence_expr} IS NOT NULL)"

    def final_value_expr(name: str) -> str:
        last_update = f"greatest(_own.{name}, _all.{name})"
        return f"if({after_insert_expr(f'{last_update}.turn')}, {last_update}.value, {name}) AS {name}"

    retained_df = joined_df.filter(
        f"NOT {after_insert_expr('greatest(_own._deleted, _all._deleted)')}"
    )
    return retained_df.selectExpr(
        quoted(key_field.name),
        *(final_value_expr(quoted(field.name)) for field in value_fields),
    )
