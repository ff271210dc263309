"""CSV exports that round-trip losslessly.

Null is written as an empty field and the empty string as `""`, so no string is reserved as a null marker.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tablework.functions.names import quoted
from tablework.sinks.versions import get_current_export_path, new_export

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The default is NUL, which would make the reader drop NUL characters that precede a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
# Limit file size because most readers cannot split CSV files with quoted line breaks.
ROWS_PER_FILE = 2_000_000


def _is_single_non_string_column(schema: StructType) -> bool:
    """Check for a single non-string column. Its nulls are written as `""` because readers skip blank lines."""
    return len(schema) == 1 and not isinstance(schema[0].dataType, StringType)


def export_csv(rows: DataFrame, folder: str, sep: str = ",") -> str:
    """Write `rows` as CSV files, each with a header, and return the timestamped output folder."""
    null_value = '""' if _is_single_non_string_column(rows.schema) else ""
    if len(rows.columns) == 1 and not null_value:
        error_sql = "raise_error('a null in a single text column would be a blank line, which CSV readers skip')"
        rows = rows.filter(f"if({quoted(rows.columns[0])} IS NULL, {error_sql}, true)")
    with new_export(rows.sparkSession, folder) as path:
        rows.write.options(
            **_CSV_OPTIONS,
            sep=sep,
            nullValue=null_value,
            maxRecordsPerFile=ROWS_PER_FILE,
        ).csv(path)
    return path


def read_csv_export(
    spark: SparkSession, folder: str, schema: StructType, sep: str = ","
) -> DataFrame:
    """Read the latest completed export in `folder`."""
    # Spark reads both unquoted empty fields and fields equal to `nullValue` (the empty string by
    # default) as null. A random sentinel that appears in no file preserves `""` as an empty string.
    null_value = "" if _is_single_non_string_column(schema) else uuid.uuid4().hex
    reader = spark.read.options(
        **_CSV_OPTIONS, sep=sep, multiLine=True, mode="FAILFAST", nullValue=null_value
    )
    return reader.schema(schema).csv(get_current_export_path(spark, folder))
