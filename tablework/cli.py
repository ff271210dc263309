"""Command-line interface for the generic jobs and named queries. Run `python -m tablework --help`."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablework.functions.text import fold_key
from tablework.plans.audits.columns import export_length_report
from tablework.plans.audits.migration import check_row_counts
from tablework.plans.catalog import get_all_queries
from tablework.plans.history.rollup import backfill, roll_up_day
from tablework.plans.loads.replay import replay_scripts
from tablework.plans.loads.scripts import read_folder_statements
from tablework.session import start_session
from tablework.sinks.cohorts import export_listed_rows
from tablework.sinks.copies import copy_into, update_table
from tablework.sinks.delimited import export_csv
from tablework.sinks.jdbc import JdbcTable, deliver, deliver_updates
from tablework.sinks.loader import FILE_TYPES, FileLoader
from tablework.sinks.scripts import (
    export_repair_script,
    export_script,
    export_upsert_script,
    build_overwrite_clause,
)
from tablework.sinks.tables import Table
from tablework.sinks.versions import get_current_export_path
from tablework.sinks.workbooks import export_workbooks
from tablework.sources.databases import (
    CatalogDatabase,
    Database,
    FolderDatabase,
    NamedQuery,
    run_federated_query,
)
from tablework.sources.extraction import extract_new_rows
from tablework.sources.jdbc import JdbcDatabase
from tablework.streaming.files import read_line_stream, start_load_stream

_DATABASE_HELP = "a folder of tables, catalog:<namespace> or a JDBC URL"
_EXPORTERS = {"csv": export_csv, "excel": export_workbooks, "script": export_script}


def open_database(spark: SparkSession, location: str) -> Database:
    """Open the database at `location`. JDBC credentials come from TABLEWORK_JDBC_USER and TABLEWORK_JDBC_PASSWORD."""
    if location.startswith("jdbc:"):
        auth = {
            key: value
            for key in ("user", "password")
            if (value := os.getenv(f"TABLEWORK_JDBC_{key.upper()}"))
        }
        return JdbcDatabase(spark, location, **auth)
    if location.startswith("catalog:"):
        return CatalogDatabase(spark, location.removeprefix("catalog:"))
    return FolderDatabase(spark, location)


def open_table(
    spark: SparkSession,
    location: str,
    table_name: str | None,
    partition_by: str | None = None,
) -> Table | JdbcTable:
    """Open the table stored in the folder `location`, or `table_name` if `location` is a JDBC URL."""
    if not location.startswith("jdbc:"):
        return Table(spark, location)
    if not table_name:
        raise ValueError("name the database's table with --into")
    return JdbcTable(open_database(spark, location), table_name, partition_by)


def _execute_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    database = open_database(spark, args.source)
    parameters = dict(args.param)
    if args.split_by:
        if parameters or args.named or not isinstance(database, JdbcDatabase):
            raise ValueError("--split-by is for a single JDBC query without parameters")
        return database.native_query(args.sql, args.split_by)
    if not args.named:
        return database.query(args.sql, parameters)
    return run_federated_query(
        spark,
        [NamedQuery(name, database, sql) for name, sql in args.named],
        args.sql,
        parameters,
    )


def _run_named_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of tables, and show or export its result."""
    query = get_all_queries().get(args.query)
    if query is None:
        raise ValueError(f"there is no query {args.query}; see the command 'list'")
    result_df = query(spark, args.data_dir)
    if args.export_to:
        print(_EXPORTERS[args.format](result_df, args.export_to))
    else:
        result_df.show()


def _rollup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll up one day of merchant history, overwriting any existing rows for that day."""
    history = open_table(spark, args.history, args.into, "report_day")
    written_df = roll_up_day(open_database(spark, args.source), history, args.day)
    print(f"{written_df.count()} rows")


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the missing days of merchant history in a date range."""
    source = open_database(spark, args.source)
    history = open_table(spark, args.history, args.into, "report_day")
    written_df = backfill(source, history, args.first, args.end, args.rebuild)
    print(f"{written_df.count()} rows")


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load new CSV files or workbooks from a folder into a table."""
    schema = args.schema and StructType.fromDDL(args.schema)
    loader = FileLoader(
        open_table(spark, args.target, args.into), schema, log_folder=args.log
    )
    if args.watch:
        if args.type != "csv" or args.line_sep != "\n":
            raise ValueError("--watch is for CSV files with ordinary line ends")
        start_load_stream(
            read_line_stream(spark, args.folder, args.sep), loader, args.watch
        ).awaitTermination()
        return
    loader.load_folder(args.folder, args.type, args.sep, args.line_sep)
    files_by_status = loader.manifest.read().groupBy("verdict")
    files_by_status.agg(
        {"file": "count", "loaded_rows": "sum", "rejected_rows": "sum"}
    ).show()


def _copy(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a query result into a table using insert-ignore, upsert or plain insert."""
    source_df = _execute_query(spark, args)
    if args.target.startswith("jdbc:"):
        if args.ignore_case:
            raise ValueError("a database compares keys by its own collation")
        deliver(
            open_database(spark, args.target),
            args.table,
            source_df,
            args.keys,
            args.update,
            args.ignore,
            args.order_by,
        )
        return
    table = FolderDatabase(spark, args.target).writable(
        args.table, source_df.drop(*args.order_by).schema
    )
    if args.keys or args.update or args.ignore:
        collation = fold_key if args.ignore_case else None
        outcomes_df = copy_into(
            table,
            source_df,
            args.keys,
            args.update,
            args.ignore,
            args.order_by,
            collation=collation,
        )
        outcomes_df.groupBy("outcome").count().show()
    else:
        table.append(source_df)


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a table's columns from a query result with one row per key. No rows are inserted."""
    updates_df = _execute_query(spark, args)
    if args.target.startswith("jdbc:"):
        deliver_updates(
            open_database(spark, args.target), args.table, updates_df, args.keys
        )
    else:
        table = FolderDatabase(spark, args.target).writable(args.table)
        update_table(table, updates_df, args.keys).groupBy("outcome").count().show()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a query result as CSV, Excel workbooks, or a SQL script built from its execute_sql column."""
    print(_EXPORTERS[args.format](_execute_query(spark, args), args.output))


def _export_lists(spark: SparkSession, args: argparse.Namespace) -> None:
    """For each key file not yet exported, write the matching query rows to workbooks named after the file."""
    export_listed_rows(
        _execute_query(spark, args), args.key, args.folder, args.output
    ).show(truncate=False)


def _dump(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a query result as multi-row upsert statements for MySQL."""
    result_df = _execute_query(spark, args)
    export_upsert_script(
        result_df,
        args.output,
        args.table,
        args.keys,
        build_overwrite_clause(args.update),
    )
    print(get_current_export_path(spark, args.output))


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay a folder of change scripts against copies of the tables, in file name order."""
    source = open_database(spark, args.source)
    tables = {name: source[name] for name in args.tables}
    statements = read_folder_statements(spark, args.folder)
    target = FolderDatabase(spark, args.output)
    log_df = replay_scripts(statements, tables, target, args.database)
    log_df.groupBy("action", "succeeded").count().show()


def _extract_new(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally extract a database table, appending the rows added since the last run."""
    new_rows_df = extract_new_rows(
        open_database(spark, args.source),
        args.table,
        args.key,
        args.arrival,
        Table(spark, args.target),
    )
    print(f"{new_rows_df.count()} rows")


def _repair_script(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a SQL script that syncs the target table with the source table."""
    source_df, target_df = (
        open_database(spark, location)[args.table]
        for location in (args.source, args.target)
    )
    export_repair_script(source_df, target_df, args.key, args.table, args.output)
    print(get_current_export_path(spark, args.output))


def _check_counts(spark: SparkSession, args: argparse.Namespace) -> int:
    """Compare the row counts of two databases. The exit status is 1 if any differ."""
    databases = {
        "source": open_database(spark, args.source),
        "target": open_database(spark, args.target),
    }
    failures_df = check_row_counts(databases, args.output, args.exclude).filter(
        "verdict = 'fail'"
    )
    failures_df.show(truncate=False)
    return 0 if failures_df.isEmpty() else 1


def _column_lengths(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a workbook that compares each varchar column's declared length with its longest value."""
    database = open_database(spark, args.source)
    export_length_report(database, database.declared_widths(), args.output)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _required_option(help_text: str, **kwargs) -> dict:
    return {"required": True, "help": help_text} | kwargs


def _list_option(help_text: str) -> dict:
    return {"nargs": "+", "default": [], "help": help_text}


def _key_value_option(metavar: str, help_text: str) -> dict:
    return {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": metavar,
        "help": help_text,
    }


_ARGUMENTS = {
    "query": {"help": "a name that the command 'list' shows"},
    "data_dir": {"help": "a folder of tables"},
    "folder": {"help": "the folder with the files"},
    "--source": _required_option(_DATABASE_HELP),
    "--target": _required_option("where the tables are written, or the copy to check"),
    "--table": _required_option("the name of the table"),
    "--tables": _required_option("the tables that the scripts may change", nargs="+"),
    "--history": _required_option("the folder of the history table, or a JDBC URL"),
    "--into": {"help": "the table to write to behind a JDBC URL"},
    "--log": {
        "help": "the folder for the manifest and quarantine of a load into a database"
    },
    "--database": {"help": "the name that the scripts use for the source"},
    "--arrival": _required_option("the column that tells when a row arrived"),
    "--ignore-case": {
        "action": "store_true",
        "help": "compare text keys without ASCII case and trailing spaces",
    },
    "--output": _required_option("the folder to write to"),
    "--export-to": {"help": "a folder to export the result to, instead of showing it"},
    "--format": {"choices": _EXPORTERS, "default": "csv"},
    "--sql": _required_option(
        "Spark SQL, or without --param a JDBC source's own dialect"
    ),
    "--param": _key_value_option("NAME=VALUE", "a value for :NAME"),
    "--named": _key_value_option(
        "NAME=SQL", "a query whose result --sql reads under that name"
    ),
    "--split-by": {
        "help": "a whole-number result column by which to read a JDBC query in parallel"
    },
    "--key": _required_option("the key column, or the one whose values the files list"),
    "--keys": _list_option("the key columns"),
    "--update": _list_option("the columns to overwrite on a clash"),
    "--ignore": {"action": "store_true", "help": "keep the existing row on a clash"},
    "--order-by": _list_option("the order of source rows with the same key"),
    "--exclude": _list_option("tables to leave out"),
    "--day": {"type": date.fromisoformat, "help": "by default yesterday"},
    "--first": _required_option("the first day", type=date.fromisoformat),
    "--end": _required_option(
        "the first day that is left out", type=date.fromisoformat
    ),
    "--rebuild": {
        "metavar": "NAME",
        "help": "write existing days anew; the same name resumes",
    },
    "--type": _required_option("the type of all the files", choices=FILE_TYPES),
    "--schema": {
        "help": "'name type, ...' for a new table; inferred from the files if not given"
    },
    "--sep": {"default": ",", "help": "what separates fields"},
    "--line-sep": {"default": "\n", "help": "what ends records"},
    "--watch": {
        "metavar": "INTERVAL",
        "help": "keep looking for new files, for example every '1 minute'",
    },
}
_QUERY_OPTIONS = "--source --sql --param --named --split-by"
_COMMANDS = {
    "run": (_run_named_query, "query data_dir --export-to --format"),
    "rollup": (_rollup, "--source --history --into --day"),
    "backfill": (_backfill, "--source --history --into --first --end --rebuild"),
    "load": (
        _load,
        "folder --type --target --into --log --schema --sep --line-sep --watch",
    ),
    "copy": (
        _copy,
        f"{_QUERY_OPTIONS} --target --table --keys --update --ignore --order-by --ignore-case",
    ),
    "update": (_update, f"{_QUERY_OPTIONS} --target --table --keys"),
    "export": (_export, f"{_QUERY_OPTIONS} --output --format"),
    "export-lists": (_export_lists, f"folder {_QUERY_OPTIONS} --key --output"),
    "dump": (_dump, f"{_QUERY_OPTIONS} --table --keys --update --output"),
    "replay": (_replay, "folder --source --tables --database --output"),
    "extract-new": (_extract_new, "--source --table --key --arrival --target"),
    "repair-script": (_repair_script, "--source --target --table --key --output"),
    "check-counts": (_check_counts, "--source --target --exclude --output"),
    "column-lengths": (_column_lengths, "--source --output"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablework", description="Load, merge, audit, report on and export tables."
    )
    parser.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of where spark-submit points",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:28}{query.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tablework").setLevel(logging.INFO)
    return args.action(start_session(args.local_cores), args) or 0
