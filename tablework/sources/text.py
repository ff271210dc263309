"""Read text files as ordered lines or multi-line statements. Large files are split across tasks."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    rtrim,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from tablework.operators.ordering import BLOCK_COLUMN, ROW_BITS, running_sums
from tablework.session import settings
from tablework.sources.files import list_files, read_files
from tablework.workspace import stage

BYTE_ORDER_MARK = "\ufeff"
LINES_PER_BLOCK = 8192

# Input files are often tiny, and Spark's default 4 MB open cost packs only 32 of them into a task.
_OPEN_COST = "spark.sql.files.openCostInBytes"
_SMALL_FILE_COST = "128k"
_WHITE_SPACE = " \t\n\r\f\v"


def scan_lines(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    line_sep: str = "\n",
) -> DataFrame:
    """Read the `file`, block and `text` of every line under `paths`, without a leading byte order mark.

    A block is the input split (byte range) read by one task. A trailing CR is kept in the text.
    """
    lines = reader.text(paths, lineSep=line_sep, recursiveFileLookup=True)
    return lines.selectExpr(
        "_metadata.file_path AS file",
        f"_metadata.file_block_start AS {BLOCK_COLUMN}",
        "value AS text",
    )


def add_line_order(lines: DataFrame) -> DataFrame:
    """Add `line_order`, which increases monotonically within a block. Must be called before any shuffle.

    Blocks are also capped at a fixed number of lines to parallelize work on non-splittable files,
    such as compressed ones. The lines are staged because a second scan may split the files
    differently if the cluster has gained or lost executors.
    """
    ordered_df = lines.withColumn(
        "line_order", monotonically_increasing_id() % (1 << ROW_BITS)
    )
    spark = lines.sparkSession
    with settings(spark, {_OPEN_COST: spark.conf.get(_OPEN_COST, _SMALL_FILE_COST)}):
        return stage(
            ordered_df.withColumn(
                BLOCK_COLUMN, expr(f"{BLOCK_COLUMN} + line_order div {LINES_PER_BLOCK}")
            )
        )


def read_file_lines(files: DataFrame, line_sep: str = "\n") -> DataFrame:
    """Read the lines of the listed files. Block and `line_order` define the order within each file."""
    return add_line_order(
        read_files(
            files, partial(scan_lines, files.sparkSession.read, line_sep=line_sep)
        )
    )


def read_lines(spark: SparkSession, folder: str, line_sep: str = "\n") -> DataFrame:
    """Read the lines of all files under `folder`, with their ordering columns."""
    return read_file_lines(list_files(spark, folder), line_sep)


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing CR left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_statements(lines: DataFrame, terminator: str = ";") -> DataFrame:
    """Group non-blank lines into statements, splitting after each line that ends with `terminator`.

    Whitespace after the terminator is ignored. Quotes and comments are not parsed. Any remaining
    lines at the end of a file form an unterminated statement. If the terminator is a newline, every
    line is a statement.

    Returns `file`, `statement_no` (1-based), `statement_text`, `line_count` and `is_closed`.
    """
    suffix = terminator.rstrip(_WHITE_SPACE)
    if not suffix and not terminator.endswith("\n"):
        raise ValueError("the terminator must be visible text or a newline")
    trimmed_text = rtrim("text", lit(_WHITE_SPACE))
    non_blank_df = lines.filter(trimmed_text != "").withColumns(
        {
            "closes": trimmed_text.endswith(suffix),
            "text": strip_carriage_return(col("text")),
        }
    )
    numbered_df = running_sums(non_blank_df, "file", "line_order", closed="int(closes)")
    ordered_lines = (
        f"sort_array(collect_list(struct({BLOCK_COLUMN}, line_order, text))).text"
    )
    return numbered_df.groupBy("file", expr("closed_before + 1 AS statement_no")).agg(
        array_join(expr(ordered_lines), "\n").alias("statement_text"),
        expr("count(*) AS line_count"),
        expr("bool_or(closes) AS is_closed"),
    )


def list_entries(lines: DataFrame) -> DataFrame:
    """Return the distinct, trimmed, non-empty lines of each `file` as `entry`."""
    entry = btrim("text", lit(" \t\r")).alias("entry")
    return lines.select("file", entry).filter("entry != ''").distinct()
