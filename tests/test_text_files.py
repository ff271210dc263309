"""Tests for parsing statements and delimited records. The malformed input files are synthetic."""

import csv
import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql.types import StructType

from tablework.operators.ordering import BLOCK_COLUMN
from tablework.session import settings
from tablework.sources.text import LINES_PER_BLOCK, read_lines, split_statements
from tests.support import assert_rows_equal

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": 257,
    "spark.sql.files.openCostInBytes": 0,
}
SCHEMA = "id bigint, name string, price decimal(6,2), at timestamp_ntz"


@pytest.fixture
def drop(tmp_path):
    """Return a function that writes text files to a landing folder and returns the folder's path."""
    folder = tmp_path / "drop"
    folder.mkdir()

    def write_files(**files):
        for name, text in files.items():
            (folder / name).write_bytes(text.encode())
        return str(folder)

    return write_files


def select_with_file_name(df, *columns):
    return df.selectExpr("substring_index(file, '/', -1)", *columns)


@pytest.mark.parametrize(
    "text, terminator, expected",
    [
        ("a.\nb,\nc-\nd", ",", [(1, "a.\nb,", 2, True), (2, "c-\nd", 2, False)]),
        (
            "a;b\r\n \r\n c;\t\r\nd\re",
            ";",
            [(1, "a;b\n c;\t", 2, True), (2, "d\re", 1, False)],
        ),
        ("a\n\nb\n", "\n", [(1, "a", 1, True), (2, "b", 1, True)]),
        ("x $\ny $$\n", "$$", [(1, "x $\ny $$", 2, True)]),
        (" \n\t\n", ";", []),
    ],
)
def test_statements_split_on_terminator_at_end_of_line(
    spark, drop, text, terminator, expected
):
    assert_rows_equal(
        split_statements(read_lines(spark, drop(script=text)), terminator).drop("file"),
        expected,
    )


def test_statements_can_span_input_splits(spark, as_if_large, drop):
    statements = [
        "\n".join(f"第{number}条 line {line}" for line in range(number % 5 * 9 + 1))
        + ";"
        for number in range(15)
    ]
    with settings(spark, SMALL_SPLIT_CONF):
        lines = read_lines(spark, drop(script="\n\n".join(statements)))
        assert lines.select(BLOCK_COLUMN).distinct().count() > 10
        assert_rows_equal(
            split_statements(lines).select("statement_no", "statement_text"),
            enumerate(statements, 1),
        )


def test_compressed_file_is_split_into_blocks(spark, tmp_path):
    statements = [f"a\nb\n{number};" for number in range(LINES_PER_BLOCK)]
    (tmp_path / "script.gz").write_bytes(gzip.compress("\n".join(statements).encode()))
    lines = read_lines(spark, str(tmp_path))
    assert lines.select(BLOCK_COLUMN).distinct().count() == 3
    assert_rows_equal(
        split_statements(lines).select("statement_no", "statement_text"),
        enumerate(statements, 1),
    )
