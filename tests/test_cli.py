"""End-to-end CLI tests, from input files to database tables and exports."""

from pathlib import Path

import pytest

from tablework.cli import main
from tests.plain_readers import read_sheet_records
from tests.support import assert_rows_equal, data_dir


@pytest.fixture
def run(spark):
    """Return a helper that runs a CLI command, passing keyword arguments as options."""

    def run_command(*args, **options):
        flags = [
            arg
            for name, value in options.items()
            for arg in (f"--{name.replace('_', '-')}", value)
        ]
        return main([str(arg) for arg in (*args, *flags)])

    return run_command


def test_list_prints_query_names_and_descriptions(run, capsys):
    run("list")
    assert any(
        line.startswith("shop_scorecard") and "View of each shop" in line
        for line in capsys.readouterr().out.splitlines()
    )


def test_named_query_and_history_commands(run, table, tmp_path):
    run(
        "run",
        "price_ranges",
        data_dir("sf0.001"),
        export_to=tmp_path / "out",
        format="excel",
    )
    assert len(list(tmp_path.rglob("*.xlsx"))) == 1
    run("rollup", source=data_dir("sf0.001"), history=table().path, day="2018-06-02")
    run(
        "backfill",
        source=data_dir("sf0.001"),
        history=table().path,
        first="2018-06-01",
        end="2018-06-04",
    )
    assert table().partitions() == {"2018-06-01", "2018-06-02", "2018-06-03"}


def test_export_lists_and_dump_commands(run, table, tmp_path, capsys):
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists" / "first two").write_text("1\n02\n2\nunknown\n")
    (tmp_path / "lists" / "_third+").write_text("3")
    (tmp_path / "lists" / "empty").touch()
    query_options = {
        "source": data_dir("sf0.001"),
        "sql": "SELECT code, kind FROM lookups",
    }
    run(
        "export-lists",
        tmp_path / "lists",
        key="code",
        output=tmp_path / "books",
        **query_options,
    )
    sheets = [
        read_sheet_records(path.read_bytes())
        for path in tmp_path.rglob("first_two.*.xlsx")
    ]
    assert sorted(
        cells["A"]
        for sheet in sheets
        for row_number, cells in sheet.items()
        if row_number > 1
    ) == [1, 2]
    manifest = table("books/_manifest").read().select("_list_name", "row_count")
    assert_rows_equal(manifest, [("first two", 2), ("_third+", 1), ("empty", 0)])

    capsys.readouterr()
    run(
        "dump",
        table="lookups",
        keys="code",
        update="kind",
        output=tmp_path / "dump",
        **query_options,
    )
    script = "".join(
        part_file.read_text()
        for part_file in Path(capsys.readouterr().out.strip()).glob("part-*")
    )
    assert script.startswith("INSERT INTO lookups(code, kind) VALUES (1, ")
