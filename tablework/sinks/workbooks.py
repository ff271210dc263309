"""Spreadsheet exports. Spark renders the cell XML, and each task writes its partition to zipped workbooks."""

import logging
import math
import re
from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substring,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablework import folders
from tablework.errors import IncompleteExportError
from tablework.functions.names import column
from tablework.functions.parsing import SECONDS_PER_DAY, SERIAL_EPOCH, from_serial
from tablework.functions.text import exceeds_utf16_units
from tablework.operators.columns import get_string_columns
from tablework.session import get_shuffle_partitions
from tablework.sinks.tables import Table
from tablework.sinks.versions import new_export
from tablework.sources.workbooks import read_sheet_records
from tablework.tasks.sheet_reader import TEXT
from tablework.tasks.sheet_writer import (
    DATE_STYLE,
    ROW_NUMBER_PLACEHOLDER,
    TIME_STYLE,
    write_sheets,
)
from tablework.workspace import stage_with_metrics

logger = logging.getLogger(__name__)

# XLSX format limits. One row per sheet is reserved for the header.
MAX_DATA_ROWS = 1_048_575
MAX_CELL_UNITS = 32_767
MAX_NUMBER_DIGITS = 15

# Results up to this size are written to a single workbook.
MIN_ROWS_PER_TASK = 10_000

BOOK, _POSITION = "_book", "_position"

_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
# Readers decode _xHHHH_ as a character, so literal occurrences need their leading underscore escaped.
_LOOKS_ESCAPED = "_(?=x[0-9A-Fa-f]{4})"
_UNDERSCORE = "_x005F_"
_TEXT_START = ' t="inlineStr"><is><t xml:space="preserve">'
_TEXT_END = "</t></is></c>"
_TIME_TYPES = (DateType, TimestampNTZType, TimestampType)


def _cell_start(index: int) -> str:
    letters, column_number = "", index + 1
    while column_number:
        column_number, letter_offset = divmod(column_number - 1, 26)
        letters = chr(ord("A") + letter_offset) + letters
    return f'<c r="{letters}{ROW_NUMBER_PLACEHOLDER}"'


def _escape_text(text: Column) -> Column:
    for character, escape in _XML_ESCAPES.items():
        text = replace(text, lit(character), lit(escape))
    return regexp_replace(text, _LOOKS_ESCAPED, _UNDERSCORE)


def _text_cell(tag_prefix: str, escaped_text: Column) -> Column:
    return concat(lit(tag_prefix + _TEXT_START), escaped_text, lit(_TEXT_END))


def _number_cell(tag_prefix: str, number: Column) -> Column:
    return concat(lit(f"{tag_prefix}><v>"), number, lit("</v></c>"))


def _render_cell(index: int, value: Column, data_type: DataType) -> Column:
    """Render one cell as XML. Values that a spreadsheet would round or shift are stored as text."""
    tag_prefix = _cell_start(index)
    text = value.try_cast("string")
    if isinstance(data_type, NumericType):
        is_lossless = text.rlike(rf"\A-?(\.?\d){{1,{MAX_NUMBER_DIGITS}}}(E-?\d+)?\z")
        cell = when(is_lossless, _number_cell(tag_prefix, text)).otherwise(
            _text_cell(tag_prefix, text)
        )
    elif isinstance(data_type, _TIME_TYPES):
        style = DATE_STYLE if isinstance(data_type, DateType) else TIME_STYLE
        serial = (value.cast("timestamp_ntz") - expr(SERIAL_EPOCH)).cast(
            "bigint"
        ) / SECONDS_PER_DAY
        is_lossless = (text >= "1900-03") & ~text.contains(".")
        cell = when(
            is_lossless, _number_cell(f'{tag_prefix} s="{style}"', serial)
        ).otherwise(_text_cell(tag_prefix, text))
    elif isinstance(data_type, BooleanType):
        cell = _number_cell(f'{tag_prefix} t="b"', value.cast("int"))
    elif isinstance(data_type, (StringType, NullType)):
        cell = _text_cell(tag_prefix, _escape_text(text))
    else:
        raise TypeError(f"a cell cannot hold {data_type.simpleString()}")
    return coalesce(cell, lit(f"{tag_prefix}/>"))


def _header_cell(index: int, label: str) -> str:
    escaped_text = re.sub(
        _LOOKS_ESCAPED, _UNDERSCORE, label.translate(str.maketrans(_XML_ESCAPES))
    )
    return _cell_start(index) + _TEXT_START + escaped_text + _TEXT_END


def _write_workbook_files(
    rendered_df: DataFrame, folder: str, labels: Sequence[str], row_limit: int
) -> DataFrame:
    header = "".join(_header_cell(index, label) for index, label in enumerate(labels))
    write_partition = partial(
        write_sheets,
        folders.qualify_path(rendered_df.sparkSession, folder),
        header,
        row_limit,
    )
    return rendered_df.mapInArrow(write_partition, "book string, row_count bigint")


def has_oversized_text(rows: DataFrame) -> Column:
    """Build a predicate that matches rows with a string exceeding the cell length limit."""
    return reduce(
        or_,
        (
            exceeds_utf16_units(column(name), MAX_CELL_UNITS)
            for name in get_string_columns(rows)
        ),
        lit(False),
    )


def _compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Derive the task count from the row count, since data size greatly underestimates rendering cost."""
    target_tasks = min(
        math.ceil(row_count / MIN_ROWS_PER_TASK), get_shuffle_partitions(spark)
    )
    return max(1, target_tasks, math.ceil(row_count / MAX_DATA_ROWS))


def write_workbooks(
    rows: DataFrame,
    folder: str,
    order_by: Sequence[str],
    row_limit: int = MAX_DATA_ROWS,
) -> DataFrame:
    """Lazily write rows to workbooks, using the `BOOK` column as the file name prefix. All strings must fit in a cell.

    Large `BOOK` groups are split across tasks and workbooks. `order_by` must give distinct rows a
    total order, so that task retries write identical files. Files are only written when an action
    runs on the result, which has a `book` and `row_count` per workbook.
    """
    if not 1 <= row_limit <= MAX_DATA_ROWS:
        raise ValueError(f"a sheet holds 1 to {MAX_DATA_ROWS} rows under its header")
    fields = [field for field in rows.schema if field.name not in (BOOK, _POSITION)]
    sort_columns = [column(name) for name in [BOOK, *order_by]]
    cells = concat(
        *(
            _render_cell(index, column(field.name), field.dataType)
            for index, field in enumerate(fields)
        )
    )
    num_tasks = _compute_task_count(rows.sparkSession, rows.count())
    rendered_df = (
        rows.repartitionByRange(num_tasks, *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select(BOOK, cells.alias("cells"))
    )
    return _write_workbook_files(
        rendered_df, folder, [field.name for field in fields], row_limit
    )


def stage_valid_rows(rows: DataFrame, rejects: Table | None = None) -> DataFrame:
    """Stage the rows within the cell length limit. Oversized rows go to `rejects`, or raise an error if it is unset."""
    staged_df, metrics = stage_with_metrics(
        rows.withColumn("_oversized", has_oversized_text(rows)),
        unfit="count_if(_oversized)",
    )
    if rejects is not None:
        rejects.replace(staged_df.filter("_oversized").drop(_POSITION, "_oversized"))
    if metrics["unfit"]:
        message = f"{metrics['unfit']} rows hold a text longer than the {MAX_CELL_UNITS} characters of a cell"
        if rejects is None:
            raise IncompleteExportError(message)
        logger.warning("%s; see %s", message, rejects.path)
    return staged_df.filter("NOT _oversized").drop("_oversized")


def export_sorted(
    valid_df: DataFrame,
    folder: str,
    order_by: Sequence[str],
    row_limit: int = MAX_DATA_ROWS,
) -> str:
    """Export the output of `stage_valid_rows` and return the new folder. `order_by` must define a total order."""
    with new_export(valid_df.sparkSession, folder) as path:
        if not write_workbooks(
            valid_df.withColumn(BOOK, lit("part")), path, order_by, row_limit
        ).count():
            header_only_df = valid_df.sparkSession.sql("SELECT 'part', string(NULL)")
            _write_workbook_files(
                header_only_df, path, valid_df.drop(_POSITION).columns, row_limit
            ).count()
    return path


def export_workbooks(
    rows: DataFrame,
    folder: str,
    row_limit: int = MAX_DATA_ROWS,
    rejects: Table | None = None,
) -> str:
    """Write `rows` to workbooks of at most `row_limit` rows, preserving order. Returns the timestamped folder.

    Values are never truncated. Rows that exceed the cell length limit go to `rejects`, or fail the
    export if no rejects table is given.
    """
    indexed_df = rows.withColumn(_POSITION, monotonically_increasing_id())
    return export_sorted(
        stage_valid_rows(indexed_df, rejects), folder, [_POSITION], row_limit
    )


def read_workbooks(
    spark: SparkSession, folder: str | list[str], schema: StructType
) -> DataFrame:
    """Read exported workbooks, casting the cells back to their original `schema`."""

    def parse_field(index: int, field: StructField) -> Column:
        text = get("fields", index)
        value = text.cast(field.dataType)
        if isinstance(field.dataType, _TIME_TYPES):
            is_serial = substring("kinds", index + 1, 1) != TEXT
            value = when(is_serial, from_serial(text).cast(field.dataType)).otherwise(
                value
            )
        return value.alias(field.name)

    records = read_sheet_records(spark, folder)
    rows = records.filter(
        "if(damage IS NULL, position > 1, raise_error(file || ': ' || damage))"
    )
    return rows.select(
        *(parse_field(index, field) for index, field in enumerate(schema))
    )
