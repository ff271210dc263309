"""Replay SQL scripts against a set of tables, logging failed statements and continuing."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Executor, ThreadPoolExecutor
from contextlib import contextmanager
from copy import copy
from itertools import batched

import pyarrow as pa
from pyspark.errors import (
    AnalysisException,
    ArithmeticException,
    DateTimeException,
    NumberFormatException,
    SparkRuntimeException,
)
from pyspark.logger import PySparkLogger
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    create_map,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    struct,
    when,
)

from tablework.errors import SchemaMismatchError
from tablework.operators.columns import conform_to_schema, empty_like, rename_columns
from tablework.operators.replay import (
    apply_changes,
    dml_validation_error,
    parse_statements,
)
from tablework.operators.sql import extract_source_table, run_sql, words_of
from tablework.plans.loads.scripts import read_uploaded_statements, strip_comment_lines
from tablework.sinks.tables import create_work_table
from tablework.sources.databases import FolderDatabase, Tables
from tablework.workspace import stage, work_folder

VIEWS, LOG = "script_views", "script_log"

_ERROR_SCHEMA = pa.schema(
    {"file_id": pa.int64(), "statement_no": pa.int64(), "fault": pa.string()}
)
_ERRORS_PER_WRITE = 100_000
_INSERTS_PER_PLAN = 100
_VIEWS_PER_STEP = 2000
_VIEWS_PER_PLAN = 50
# Parsed SQL is far larger than its text, so these two limits bound memory use during view validation.
_CHARACTERS_PER_PLAN = 1 << 15
_MAX_CONCURRENT_CHECKS = 4

# Errors caused by the statement itself. Cluster failures are not caught and abort the replay.
_STATEMENT_EXCEPTIONS = (
    AnalysisException,
    ArithmeticException,
    DateTimeException,
    NumberFormatException,
    SparkRuntimeException,
    SchemaMismatchError,
)


def _compare_position(operator: str, turn: tuple[int, int]) -> Column:
    return expr(
        f"turn {operator} struct({turn[0]}L AS file_id, {turn[1]}L AS statement_no)"
    )


def _capture_error(action: Callable, *args) -> str | None:
    """Call `action` and return the message of any statement error, or None on success."""
    try:
        action(*args)
    except _STATEMENT_EXCEPTIONS as error:
        return str(error).strip().splitlines()[0].partition(" SQLSTATE")[0]
    return None


def _batch_queries(queries: Iterable[str], max_batch_size: int) -> Iterator[list[str]]:
    """Yield batches of up to `max_batch_size` queries, splitting early at the character limit."""
    batch, char_count = [], 0
    for sql in queries:
        if batch and (
            len(batch) == max_batch_size or char_count + len(sql) > _CHARACTERS_PER_PLAN
        ):
            yield batch
            batch, char_count = [], 0
        batch.append(sql)
        char_count += len(sql)
    if batch:
        yield batch


def _unqualified_name(name: str) -> str:
    return name.lower().rpartition(".")[2]


class ScriptScope(Mapping[str, DataFrame]):
    """Catalog of the tables and views visible to a statement, keyed by lowercase name.

    `changes` holds DML with literal values. These are deferred until their table is read, when all changes
    before position `turn` are applied in one join. A table that is never read or modified is not materialized.
    """

    def __init__(
        self,
        tables: Tables,
        views: Mapping[str, str] | None = None,
        database: str | None = None,
        changes: DataFrame | None = None,
    ):
        self.tables = {name.lower(): df for name, df in tables.items()}
        self.views: dict[str, str] = {}
        self.turn: tuple[int, int] | None = None
        self._prefix = f"{database.lower()}." if database else ""
        self._waiting = {
            name: changes.filter(col("target") == name)
            for name in self.tables
            if changes is not None
        }
        self._inserts = Counter()
        self._spark = next(iter(self.tables.values())).sparkSession
        # View lookup index: unqualified name -> {view name: position in definition order}.
        self._places: dict[str, dict[str, int]] = {}
        self._visible_views = math.inf
        for name, sql in (views or {}).items():
            self._add_view(name, sql)

    def query(self, sql: str) -> DataFrame:
        """Run Spark SQL against the tables and views. Names in the default database may be unqualified."""
        return run_sql(
            self._spark, sql, {name: self[name] for name in self._named_in(sql)}
        )

    def define(
        self, views: Sequence[tuple[str, str]], thread_pool: Executor
    ) -> list[str | None]:
        """Register each (name, query) with an unused name and a valid query. Return an error or None per view.

        Views are validated concurrently, so they must not depend on each other. Validation does not
        apply pending changes.
        """
        validation_scope = copy(self)
        validation_scope._waiting = {}
        queries_by_table = defaultdict(list)
        for name, sql in views:
            if not self._is_taken(name):
                table = extract_source_table(sql)
                queries_by_table[
                    (
                        table
                        if table and not self._is_taken(self._name_of(table))
                        else None
                    )
                ].append(sql)
        futures = [
            thread_pool.submit(validation_scope._check, batch, table)
            for table, queries in queries_by_table.items()
            for batch in _batch_queries(queries, _VIEWS_PER_PLAN if table else 1)
        ]
        errors_by_query = {
            sql: error for future in futures for sql, error in future.result().items()
        }
        errors = []
        for name, sql in views:
            errors.append(
                "the name is taken" if self._is_taken(name) else errors_by_query[sql]
            )
            if errors[-1] is None:
                self._add_view(name, sql)
        return errors

    def _check(
        self, queries: Sequence[str], table: str | None
    ) -> dict[str, str | None]:
        """Validate the queries and map each to its error message, or None if it is valid.

        With multiple queries, `table` must be the first source table of each and missing from the scope.
        Spark checks syntax and function names before resolving tables, so if the union fails only because
        that table is missing, every query has the same error. Otherwise the batch is bisected recursively.
        """
        if len(queries) == 1:
            return {queries[0]: _capture_error(self.query, queries[0])}
        error = (
            _capture_error(
                self.query, " UNION ALL ".join(f"({sql})" for sql in queries)
            )
            or ""
        )
        quoted_table = ".".join(
            f"`{part}`" for part in table.replace("`", "").split(".")
        )
        if (
            error.startswith("[TABLE_OR_VIEW_NOT_FOUND]")
            and f" {quoted_table} " in error
        ):
            return dict.fromkeys(queries, error)
        midpoint = len(queries) // 2
        return self._check(queries[:midpoint], table) | self._check(
            queries[midpoint:], table
        )

    def _name_of(self, identifier: str) -> str:
        return identifier.replace("`", "").lower().removeprefix(self._prefix)

    def _is_taken(self, name: str) -> bool:
        return name in self.tables or name in self.views

    def _add_view(self, name: str, sql: str) -> None:
        self._places.setdefault(_unqualified_name(name), {})[name] = len(self.views)
        self.views[name] = sql

    def _views_called(self, token: str) -> dict[str, int]:
        return {
            name: index
            for name, index in self._places.get(token, {}).items()
            if index < self._visible_views
        }

    def _names_with(self, view_tokens: Iterable[str]) -> list[str]:
        names = [
            *self.tables,
            *(name for token in view_tokens for name in self._views_called(token)),
        ]
        return list(
            dict.fromkeys(
                names + [self._prefix + name for name in names if "." not in name]
            )
        )

    def _named_in(self, sql: str) -> list[str]:
        """Return the table and view names that a query might reference, without scanning all views."""
        tokens = words_of(sql)
        names = self._names_with(
            sorted(token for token in tokens if token in self._places)
        )
        return [name for name in names if words_of(name) <= tokens]

    def insert(self, name: str, rows: DataFrame) -> None:
        """Append rows to a table, materializing them eagerly so that any error is attributed to this statement."""
        combined = self[name].union(stage(rows))
        self._inserts[name] += 1
        self.tables[name] = (
            combined if self._inserts[name] % _INSERTS_PER_PLAN else stage(combined)
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self._names_with(self._places))

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def __getitem__(self, name: str) -> DataFrame:
        name = name.removeprefix(self._prefix)
        if (
            view_index := self._views_called(_unqualified_name(name)).get(name)
        ) is not None:
            view_scope = copy(self)
            view_scope._visible_views = view_index
            return view_scope.query(self.views[name])
        if name in self._waiting:
            is_prior = _compare_position("<", self.turn) if self.turn else lit(True)
            prior_changes = self._waiting[name].filter(is_prior)
            if not prior_changes.isEmpty():
                updated = apply_changes(self.tables[name], prior_changes)
                self.tables[name] = stage(updated) if self.turn else updated
                self._waiting[name] = self._waiting[name].filter(~is_prior)
        return self.tables[name]


def _run_bulk_statement(scope: ScriptScope, statement: Row) -> None:
    """Run an INSERT ... SELECT, or an UPDATE that sets the key column on every row."""
    name = statement.target
    schema = scope.tables[name].schema
    canonical_names = {column.lower(): column for column in schema.names}
    columns = [canonical_names[column] for column in statement.names] or schema.names
    if statement.action == "update":
        values = {
            column: lit(text).cast(schema[column].dataType)
            for column, text in zip(columns, statement.tuples[0])
        }
        scope.tables[name] = scope[name].withColumns(values)
    else:
        scope.insert(
            name,
            conform_to_schema(
                rename_columns(scope.query(statement.query), columns), schema
            ),
        )


@contextmanager
def _suppress_error_logging() -> Iterator[None]:
    """Suppress PySpark's stack traces for statement errors, which are recorded in the replay log instead."""
    logger = PySparkLogger.getLogger("SQLQueryContextLogger")
    was_disabled, logger.disabled = logger.disabled, True
    try:
        yield
    finally:
        logger.disabled = was_disabled


def _split_into_steps(statements: Iterable[Row]) -> Iterator[list[Row]]:
    """Batch consecutive, independent CREATE VIEW statements. Every other statement is its own step."""
    views, view_names = [], set()
    for statement in statements:
        is_view = statement.action == "create_view"
        if views and (
            not is_view
            or len(views) == _VIEWS_PER_STEP
            or view_names & words_of(statement.query)
        ):
            yield views
            views, view_names = [], set()
        if is_view:
            views.append(statement)
            view_names.add(_unqualified_name(statement.target))
        else:
            yield [statement]
    if views:
        yield views


def _iter_statement_errors(scope: ScriptScope, statements: DataFrame) -> Iterator[dict]:
    with ThreadPoolExecutor(_MAX_CONCURRENT_CHECKS) as thread_pool:
        for step in _split_into_steps(statements.orderBy("turn").toLocalIterator()):
            scope.turn = step[0].turn
            with _suppress_error_logging():
                if step[0].action == "create_view":
                    errors = scope.define(
                        [(view.target, view.query) for view in step], thread_pool
                    )
                else:
                    errors = [_capture_error(_run_bulk_statement, scope, step[0])]
            for statement, error in zip(step, errors, strict=True):
                if error is not None:
                    yield statement.turn.asDict() | {"fault": error}
    scope.turn = None


def replay_scripts(
    statements: DataFrame,
    source: Tables,
    target: FolderDatabase,
    database: str | None = None,
) -> DataFrame:
    """Apply the statements to the `source` tables, write the results to `target`, and return the log.

    `database` is the scripts' default database; tables in other databases are keyed as `database.table`
    in `source`. DML statements with literal values are batched into joins, so there can be any number of them.
    Bulk statements run sequentially, each as a Spark job. A view is validated against the tables and views
    that exist at its position, in a batch with adjacent independent views. Only valid views are registered
    and stored in `script_views`. The source is never modified, so reruns are idempotent.
    """
    text = strip_comment_lines(col("statement_text")).alias("text")
    parsed = parse_statements(
        statements.select(struct("file_id", "statement_no").alias("turn"), text)
    )
    if database:
        parsed = parsed.withColumn(
            "target", regexp_replace("target", rf"(?i)\A\Q{database}.\E", "")
        )
    schemas = {name.lower(): df.schema for name, df in source.items()}
    validation_error = when(isnull("action"), "not understood").when(
        col("action") != "create_view", dml_validation_error(schemas)
    )
    key_by_table = create_map(
        *(
            lit(text)
            for name, schema in schemas.items()
            for text in (name, schema.names[0].lower())
        )
    )
    sets_key = expr("action = 'update' AND NOT is_keyed") & array_contains(
        "names", key_by_table[col("target")]
    )
    validated = stage(
        parsed.withColumns(
            {"problem": validation_error, "is_whole": isnotnull("query") | sets_key}
        )
    )

    valid_statements = validated.filter("problem IS NULL")
    scope = ScriptScope(
        source, database=database, changes=valid_statements.filter("NOT is_whole")
    )
    error_table = create_work_table(target.spark, "faults").create_empty(
        target.spark.createDataFrame(_ERROR_SCHEMA.empty_table()).schema
    )
    for error_batch in batched(
        _iter_statement_errors(scope, valid_statements.filter("is_whole")),
        _ERRORS_PER_WRITE,
    ):
        error_table.append(
            target.spark.createDataFrame(
                pa.Table.from_pylist(list(error_batch), _ERROR_SCHEMA)
            )
        )
    for name in source:
        target.table(name).replace(scope[name.lower()])

    validation_results = validated.select(
        "turn.*", "action", "target", "query", "problem"
    )
    outcomes = validation_results.join(
        error_table.read(), ["file_id", "statement_no"], "left"
    )
    outcomes = outcomes.withColumn("reason", coalesce("problem", "fault"))
    views = outcomes.filter("action = 'create_view' AND reason IS NULL")
    target.table(VIEWS).replace(
        views.selectExpr("file_id", "statement_no", "target AS name", "query")
    )
    log = outcomes.selectExpr(
        "file_id",
        "statement_no",
        "action",
        "target",
        "reason",
        "reason IS NULL AS succeeded",
    )
    return target.table(LOG).replace(log)


def query_replayed_tables(
    sql: str, replayed_db: FolderDatabase, database: str | None = None
) -> DataFrame:
    """Run Spark SQL against the tables and views produced by a replay."""
    views = {
        view.name: view.query
        for view in replayed_db[VIEWS]
        .orderBy("file_id", "statement_no")
        .toLocalIterator()
    }
    return ScriptScope(replayed_db, views, database).query(sql)


def sql_script_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all uploaded scripts in order against `goods` and `goods_log`, and log each statement."""
    tables = FolderDatabase(spark, data_dir)
    source = {name: tables[name] for name in ("goods", "goods_log")}
    target = FolderDatabase(spark, work_folder(spark, "replayed"))
    return replay_scripts(
        read_uploaded_statements(tables["upload_files"]), source, target
    )


def replay_maintenance(tables: Tables, target: FolderDatabase) -> DataFrame:
    """Run the maintenance scripts against the `shop` database and an initially empty `archive` database."""
    shop = {name: tables[name] for name in ("goods", "goods_log")}
    archive = {f"archive.{name}": empty_like(df) for name, df in shop.items()}
    scripts = tables["admin_scripts"].selectExpr(
        "*", "'sql' AS file_type", "',' AS sep", "binary(NULL) AS workbook"
    )
    return replay_scripts(
        read_uploaded_statements(scripts), shop | archive, target, database="shop"
    )


def admin_script_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the maintenance scripts (full-table copies, resets and view definitions), and log each statement."""
    return replay_maintenance(
        FolderDatabase(spark, data_dir),
        FolderDatabase(spark, work_folder(spark, "maintained")),
    )
