"""Spark SQL over named DataFrames."""

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tablework.functions.names import quoted

_STRING_LITERAL = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_FROM_TABLE = re.compile(r"(?i)FROM\s++([\w`.]++)(?!\s*[(.])")
# Matches the end of a select list. After an operator, Spark would parse FROM as a column name or part of the operator.
_SELECT_LIST_END = re.compile(
    r"(?i)(?:[)`]|(?:[,.]|\bSELECT) ?\*|\b(?!(?:SELECT|DISTINCT|AS|AND|OR|NOT|DIV|LIKE)\b)\w+)\Z"
)


def words_of(query: str) -> set[str]:
    """Return the query's lowercase word tokens, which include the names of the tables it reads."""
    return set(re.findall(r"\w+", query.lower()))


def extract_source_table(query: str) -> str | None:
    """Return the source table name verbatim from a query with one SELECT and one FROM, or None if ambiguous."""
    masked_query = re.sub(_STRING_LITERAL, "0", query)
    unquoted_text = re.sub(r"`\w+`", "", masked_query)
    keyword_offsets = [
        match.start() for match in re.finditer(r"(?i)\b(?:SELECT|FROM)\b", masked_query)
    ]
    if len(keyword_offsets) != 2 or any(
        token in unquoted_text for token in ("'", '"', "`", ";", "--", "/*")
    ):
        return None
    select_clause = masked_query[: keyword_offsets[1]]
    if not _SELECT_LIST_END.search(" ".join(select_clause.split()[-2:])):
        return None
    match = _FROM_TABLE.match(masked_query, keyword_offsets[1])
    return (
        match[1]
        if match
        and all(
            text.count("(") == text.count(")") for text in (select_clause, masked_query)
        )
        else None
    )


def get_used_parameters(
    query: str, parameters: Mapping[str, object] | None
) -> dict[str, object]:
    """Return the `parameters` that `query` references with a `:name` marker outside string literals."""
    markers = set(re.findall(rf"{_STRING_LITERAL}|(?<!:):(\w+)", query))
    return {
        name: value for name, value in (parameters or {}).items() if name in markers
    }


def _quote_qualified_names(query: str, names: set[str]) -> str:
    """Quote each `database.table` reference listed in `names` as a single identifier."""

    def quote_match(match: re.Match) -> str:
        name = match[0].replace("`", "")
        return quoted(name) if name.lower() in names else match[0]

    return re.sub(rf"{_STRING_LITERAL}|`?\w+`?\.`?\w+`?", quote_match, query)


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run `query` against the named `tables` without affecting the session's existing views.

    `:name` markers are bound to `parameters` as values, which prevents SQL injection, and an
    unbound marker is an error. Tables that the query never mentions are not loaded. Table names
    may be qualified as `database.table`.
    """
    tokens = words_of(query)
    views = {
        name: f"source_{uuid.uuid4().hex}"
        for name in tables
        if words_of(name) <= tokens
    }
    if views:
        query = _quote_qualified_names(query, {name.lower() for name in views})
        ctes = ", ".join(
            f"{quoted(name)} AS (TABLE {view})" for name, view in views.items()
        )
        query = f"WITH {ctes}\n({query.strip().rstrip(';')}\n)"
    try:
        for name, view in views.items():
            tables[name].createTempView(view)
        return spark.sql(query, args=dict(parameters or {}))
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def register_view(rows: DataFrame, name: str) -> DataFrame:
    """Register `rows` as the temporary view `name` and return a DataFrame that reads it."""
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.table(name)
