"""Tests for SQL script replay, checked against sequential execution in DuckDB."""

import re
from unittest.mock import patch

import duckdb
import pytest
from pyspark.errors import AnalysisException

from tablework.operators import sql as sql_module
from tablework.plans.loads import replay as replay_module
from tablework.plans.loads.replay import (
    query_replayed_tables,
    replay_maintenance,
    replay_scripts,
    sql_script_replay,
)
from tablework.plans.loads.scripts import read_uploaded_statements
from tablework.sources.databases import FolderDatabase
from tests.support import assert_rows_equal, data_dir, connect_duckdb


@pytest.fixture
def replay(spark, frame, tmp_path):
    """Replay statements on two small tables and return the target database and each statement's failure reason."""

    def run(*sql_texts):
        rows = [(i // 4, i % 4, sql) for i, sql in enumerate(sql_texts)]
        statements_df = frame(
            "file_id bigint, statement_no bigint, statement_text string", rows
        )
        schema = "id int, note string, n int"
        source = {
            "t": frame(schema, [(1, "a", 1), (2, "b", 2), (None, "c", 3)]),
            "copy": frame(schema, []),
        }
        target = FolderDatabase(spark, str(tmp_path))
        return target, [
            row.reason
            for row in sorted(replay_scripts(statements_df, source, target).collect())
        ]

    return run


def test_statements_are_applied_in_order(as_if_large, replay):
    target, reasons = replay(
        "UPDATE t SET n = 5, note = 'x' WHERE id = 1;",
        "-- all rows; even those without a key\nupdate `T` set `n`=NULL;",
        'UPDATE t SET n = 6 WHERE id = "3";',
        "DELETE FROM t WHERE id = 2; COMMIT;",
        r"""INSERT INTO t(note, id) VALUES ('it''s; (1, \'2\')\n', 2), ("NULL", 3), ('', 4);""",
        "UPDATE t SET note = 'n = 1 WHERE id = 1', n = -7 WHERE id = 4",
    )
    assert reasons == [None] * 6
    assert_rows_equal(
        target["t"],
        [
            (1, "x", None),
            (None, "c", None),
            (2, "it's; (1, '2')\n", None),
            (3, "NULL", None),
            (4, "n = 1 WHERE id = 1", -7),
        ],
    )


def test_failed_statements_leave_table_unchanged(replay):
    # The invalid statements are synthetic test data.
    expected_errors = {
        "UPDATE t SET n =": "not understood",
        "UPDATE t SET n = n + 1;": "not understood",
        "DELETE FROM gone;": "unknown table",
        "UPDATE t SET other = 1;": "unknown column",
        "DELETE FROM t WHERE n = 1;": "rows must be picked by their key, and keep it",
        "UPDATE t SET id = 9 WHERE id = 1;": "rows must be picked by their key, and keep it",
        "INSERT INTO t(id, n) VALUES (8, 1), (9);": "wrong number of values",
        "INSERT INTO t(id, n) VALUES (8, 1), (9, 'x');": "a value does not fit its column",
        "CREATE VIEW t AS SELECT 1;": "the name is taken",
    }
    target, reasons = replay(*expected_errors)
    assert reasons == list(expected_errors.values())
    assert_rows_equal(target["t"], [(1, "a", 1), (2, "b", 2), (None, "c", 3)])


def test_views_and_queries_read_table_state_at_execution_time(replay):
    target, reasons = replay(
        "INSERT INTO copy SELECT * FROM big;",
        "CREATE VIEW big AS SELECT * FROM t WHERE n > 2;",
        "CREATE VIEW big AS SELECT * FROM t;",
        "UPDATE t SET n = 9 WHERE id = 1;",
        "INSERT INTO copy SELECT * FROM big;",
        "UPDATE t SET n = 0 WHERE id = 1;",
        "UPDATE copy SET note = 'copied';",
    )
    assert "TABLE_OR_VIEW_NOT_FOUND" in reasons[0] and reasons[1:] == [
        None,
        "the name is taken",
        *[None] * 4,
    ]
    assert_rows_equal(target["copy"], [(1, "copied", 9), (None, "copied", 3)])
    assert_rows_equal(query_replayed_tables("SELECT n FROM big", target), [(3,)])


def test_invalid_view_fails_without_reserving_its_name(replay):
    # The invalid statements are synthetic test data.
    target, reasons = replay(
        "CREATE VIEW v AS SELECT nonsense FROM FROM nowhere;",
        "CREATE VIEW v AS SELECT missing FROM t;",
        "CREATE VIEW v AS SELECT n AS v FROM t;",
        "UPDATE t SET id = 1, note = NULL;",
        "UPDATE t SET n = 4 WHERE id = 1;",
    )
    assert [reason is None for reason in reasons] == [False, False, True, True, True]
    assert_rows_equal(target["t"], [(1, None, 4)] * 3)
    assert_rows_equal(query_replayed_tables("TABLE v", target), [(4,)] * 3)


def test_table_is_staged_only_when_read_after_change(replay):
    with patch.object(
        replay_module, "apply_changes", wraps=replay_module.apply_changes
    ) as mock_apply_changes:
        replay(
            "UPDATE t SET n = 0;",
            *["INSERT INTO copy(id) SELECT 1;", "UPDATE t SET n = 1;"] * 3,
        )
    assert mock_apply_changes.call_count == 1


def test_views_on_missing_table_are_validated_in_batches(replay):
    # The invalid statements are synthetic test data.
    views = [f"CREATE VIEW v{i} AS SELECT n + {i} AS m FROM gone;" for i in range(200)]
    with patch.object(
        replay_module, "run_sql", wraps=sql_module.run_sql
    ) as mock_run_sql:
        _, reasons = replay(*views)
    assert len(reasons) == 200 and all(
        "`gone` cannot be found" in reason for reason in reasons
    )
    assert mock_run_sql.call_count <= 10


def test_batched_view_validation_limits_query_length(replay):
    # The invalid statements are synthetic test data.
    views = [
        f"CREATE VIEW v{i} AS SELECT '{'x' * 10_000}' AS m{i} FROM gone;"
        for i in range(12)
    ]
    with patch.object(
        replay_module, "run_sql", wraps=sql_module.run_sql
    ) as mock_run_sql:
        _, reasons = replay(*views)
    assert len(reasons) == 12 and all(
        "`gone` cannot be found" in reason for reason in reasons
    )
    assert max(len(call.args[1]) for call in mock_run_sql.call_args_list) < 40_000


def test_batched_view_validation_reports_errors_per_view(spark, frame, replay):
    # The invalid statements are synthetic test data.
    queries = [
        "SELECT a FROM gone",
        "SELECT b, 'FROM t' FROM gone JOIN t",
        "SELECT a b c FROM gone",
        "SELECT no_such_function(a) FROM gone",
        "SELECT a, FROM gone",
        "SELECT a * FROM gone",
        "SELECT a FROM gone WHERE a IN (1",
        "SELECT a FROM gone)",
        "SELECT a FROM Gone",
        "SELECT a FROM old.`gone`",
        "SELECT b FROM old.`gone`",
        "SELECT 1 AS a /* FROM gone */",
        "SELECT 1 AS gone, 2 IS DISTINCT FROM gone",
        "SELECT current_date AS gone, extract(YEAR FROM gone)",
        "SELECT * FROM VALUES 1",
        "SELECT * FROM VALUES 2",
        "SELECT id FROM range(3)",
        "SELECT n FROM t",
    ]

    def get_standalone_error(query):
        try:
            sql_module.run_sql(
                spark, query, {"t": frame("id int, note string, n int", [])}
            )
        except AnalysisException as exc:
            return str(exc).strip().splitlines()[0].partition(" SQLSTATE")[0]
        return None

    _, reasons = replay(
        *(f"CREATE VIEW v{i} AS {query};" for i, query in enumerate(queries))
    )
    assert reasons == list(map(get_standalone_error, queries))


def test_consecutive_views_resolve_only_earlier_definitions(replay):
    target, reasons = replay(
        "CREATE VIEW b AS SELECT n FROM a;",
        "CREATE VIEW c AS SELECT id FROM a;",
        "CREATE VIEW a AS SELECT * FROM t WHERE n > 1;",
        "CREATE VIEW a AS SELECT * FROM gone;",
        "CREATE VIEW b AS SELECT n FROM a;",
        "CREATE VIEW c AS SELECT n + 1 FROM B;",
    )
    assert all("`a` cannot be found" in reason for reason in reasons[:2])
    assert reasons[2:] == [None, "the name is taken", None, None]
    assert_rows_equal(query_replayed_tables("TABLE c", target), [(3,), (4,)])


def test_query_does_not_parse_every_view(frame):
    views = {f"v{i}": f"SELECT n + {i} FROM t" for i in range(1000)}
    scope = replay_module.ScriptScope({"t": frame("n int", [(1,)])}, views)
    with (
        patch.object(
            sql_module, "words_of", wraps=sql_module.words_of
        ) as mock_words_of,
        patch.object(replay_module, "words_of", mock_words_of, create=True),
    ):
        assert_rows_equal(scope.query("TABLE v700"), [(701,)])
    assert mock_words_of.call_count < 20


def execute_sequentially(input_dir, statements_df):
    """Run the statements in order in DuckDB, starting from a populated `shop` schema and an empty `archive`.

    Return the connection and the (file_id, statement_no) of each failed statement.
    """
    conn, failed = connect_duckdb(input_dir), []
    conn.execute("CREATE SCHEMA shop; CREATE SCHEMA archive")
    for name in ("goods", "goods_log"):
        conn.execute(
            f"CREATE TABLE shop.{name} AS FROM {name}; CREATE TABLE archive.{name} AS FROM {name} LIMIT 0"
        )
    conn.execute("USE shop")
    for file_id, statement_no, sql, *_ in sorted(statements_df.collect()):
        try:
            conn.execute(re.sub(r'"(\d+)"| COMMIT;', r"\1", sql))
        except duckdb.Error:
            failed.append((file_id, statement_no))
    return conn, failed


def test_uploaded_script_replay_matches_sequential_execution(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    tables = FolderDatabase(spark, input_dir)
    target = FolderDatabase(spark, str(tmp_path))
    statements_df = read_uploaded_statements(tables["upload_files"])
    log_df = replay_scripts(
        statements_df, {name: tables[name] for name in ("goods", "goods_log")}, target
    )

    conn, failed = execute_sequentially(input_dir, statements_df)
    assert_rows_equal(
        log_df.filter("NOT succeeded").select("file_id", "statement_no"), failed
    )
    assert not log_df.filter("action = 'create_view' AND NOT succeeded").isEmpty()
    for name in ("goods", "goods_log"):
        assert_rows_equal(target[name], conn.execute(f"FROM {name}").fetchall())
    assert_rows_equal(sql_script_replay(spark, input_dir), log_df)


def test_maintenance_script_replay_matches_sequential_execution(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    tables = FolderDatabase(spark, input_dir)
    target = FolderDatabase(spark, str(tmp_path))
    with patch.object(
        replay_module, "replay_scripts", wraps=replay_scripts
    ) as mock_replay_scripts:
        log_df = replay_maintenance(tables, target)

    conn, failed = execute_sequentially(
        input_dir, mock_replay_scripts.call_args.args[0]
    )
    assert_rows_equal(
        log_df.filter("NOT succeeded").select("file_id", "statement_no"), failed
    )
    for name in ("goods", "goods_log", "archive.goods", "archive.goods_log"):
        assert_rows_equal(target[name], conn.execute(f"FROM {name}").fetchall())
    for view in target["script_views"].collect():
        assert_rows_equal(
            query_replayed_tables(f"TABLE {view.name}", target, "shop"),
            conn.execute(f"FROM {view.name}").fetchall(),
        )
