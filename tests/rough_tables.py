"""Dirty copies of the sample tables with injected hot keys, nulls, negative amounts and fractional seconds."""

from pathlib import Path

from tablework.plans.retail import BUSINESS_TABLES
from tests.support import connect_duckdb

TABLES = (*BUSINESS_TABLES, "upload_files", "lookups", "trades_copy", "goods_log")
NON_NULLABLE_COLUMNS = {
    "goods_bak.goods_id",
    "settlements.kind",
    "upload_files.file_name",
    "lookups.kind",
}
HOT_KEYS = {
    "merchants.referrer_id",
    "members.merchant_id",
    "members.guide_no",
    "goods.sharding_key",
    "goods_skus.goods_id",
    "goods_bak.goods_id",
    "trades.merchant_id",
    "trades.member_id",
    "trade_lines.goods_id",
    "trade_lines.trade_id",
    "refunds.line_id",
    "settlements.merchant_id",
}


def _build_dirty_column_sql(table: str, column: str, dtype: str, row_id: str) -> str:
    """Build SQL that injects dirty values into a column, hashing the row ID so duplicate rows stay identical."""
    hash_expr = f"hash({row_id}::VARCHAR || '{column}')"
    value_expr = column
    if f"{table}.{column}" in HOT_KEYS:
        value_expr = f"if({hash_expr} % 3 = 0, (SELECT quantile_disc({column}, 0.5) FROM {table}), {column})"
    elif dtype.startswith("DECIMAL"):
        value_expr = f"if({hash_expr} % 23 = 0, -{column}, {column})"
    elif dtype == "TIMESTAMP":
        value_expr = f"{column} + to_microseconds(({hash_expr} % 2 * 654321)::BIGINT)"
    if column == row_id or f"{table}.{column}" in NON_NULLABLE_COLUMNS:
        return f"{value_expr} AS {column}"
    return f"if({hash_expr} % 29 = 0, NULL, {value_expr}) AS {column}"


def write_dirty_copy(source_dir: str, output_dir: Path) -> str:
    """Write a copy of each table with dirty values injected. IDs remain unique and non-null."""
    with connect_duckdb(source_dir) as connection:
        for table in TABLES:
            columns = connection.execute(f"DESCRIBE {table}").fetchall()
            row_id = "(goods_id, spec)" if table == "goods_skus" else columns[0][0]
            select_list = ", ".join(
                _build_dirty_column_sql(table, name, dtype, row_id)
                for name, dtype, *_ in columns
            )
            connection.execute(
                f"COPY (SELECT {select_list} FROM {table}) TO '{output_dir}/{table}.parquet'"
            )
    return str(output_dir)


def write_empty_copy(source_dir: str, output_dir: Path) -> str:
    """Write an empty copy of each table, preserving its schema."""
    with connect_duckdb(source_dir) as connection:
        for table in TABLES:
            connection.execute(
                f"COPY (FROM {table} LIMIT 0) TO '{output_dir}/{table}.parquet'"
            )
    return str(output_dir)
