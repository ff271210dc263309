"""Restore backup product versions into the product master, using different key conflict policies."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablework.errors import SchemaMismatchError
from tablework.functions.measures import row_count
from tablework.functions.text import fold_key
from tablework.operators.columns import union_by_name
from tablework.operators.joins import join_lookup
from tablework.operators.merge import OUTCOME
from tablework.operators.unique_keys import check_insert_conflicts
from tablework.plans.goods.master import create_working_copy
from tablework.plans.retail import GOODS_COLUMNS
from tablework.sinks.copies import copy_into
from tablework.sinks.tables import Batch, Table, create_work_table
from tablework.sources.databases import FolderDatabase
from tablework.workspace import stage

logger = logging.getLogger(__name__)

_OUTPUT_COLUMNS = [*GOODS_COLUMNS, "real_sales_num", OUTCOME]


def table_copy_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the backup rows, sending those with an existing or duplicate id to an error table."""
    tables = FolderDatabase(spark, data_dir)
    error_table = create_work_table(spark, "goods_clashes")
    backup = tables["goods_bak"].drop("seq_no")
    result = copy_into(
        create_working_copy(tables["goods"]),
        backup,
        "goods_id",
        errors=error_table,
        batch=Batch("backup", 0),
    )
    return result.select(*_OUTPUT_COLUMNS)


def table_copy_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first version of each new id. `ignore=True` takes precedence over `update_columns`."""
    tables = FolderDatabase(spark, data_dir)
    target = create_working_copy(tables["goods"])
    result = copy_into(
        target,
        tables["goods_bak"],
        "goods_id",
        update_columns="new_time",
        ignore=True,
        order_by="seq_no",
    )
    return result.select(*_OUTPUT_COLUMNS)


def table_copy_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backup: insert new ids and set each id's listing time from its latest backup version."""
    tables = FolderDatabase(spark, data_dir)
    backup = tables.query(f"SELECT seq_no, {', '.join(GOODS_COLUMNS)} FROM goods_bak")
    result = copy_into(
        create_working_copy(tables["goods"]),
        backup,
        "goods_id",
        update_columns="new_time",
        order_by="seq_no",
    )
    return result.select(*_OUTPUT_COLUMNS)


def collated_key_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert current products and then the backup, keyed on article number ignoring case and trailing spaces."""
    tables = FolderDatabase(spark, data_dir)
    incoming = union_by_name(
        tables[name].selectExpr(
            *GOODS_COLUMNS, f"{source_index} AS part", f"{order_column} AS turn"
        )
        for source_index, (name, order_column) in enumerate(
            {"goods": "goods_id", "goods_bak": "seq_no"}.items()
        )
    ).withColumn("folded", fold_key(col("article_no")))
    key_counts = incoming.groupBy("folded").agg(row_count("source_rows"))
    with_counts = join_lookup(incoming, key_counts, "folded").fillna(1, "source_rows")

    columns = [
        "article_no",
        "goods_id",
        "goods_name",
        "supplier_price",
        "new_time",
        "source_rows",
    ]
    target = create_work_table(spark, "articles").create_empty(
        with_counts.select(*columns).schema
    )
    source = stage(with_counts.drop("folded"))
    update_columns = ["supplier_price", "new_time"]
    copy_into(
        target,
        source,
        "article_no",
        update_columns,
        order_by=["part", "turn"],
        collation=fold_key,
    )
    return target.read()


def restore_unique_goods(target: Table, backup: DataFrame) -> DataFrame:
    """Append versions with no id or article number conflict, checked in `seq_no` order, and return all outcomes.

    Idempotent: a rerun inserts nothing, because every version then conflicts on one of its keys.
    """
    versions = stage(backup.distinct())
    checked = stage(
        check_insert_conflicts(
            target.read(), versions, ["goods_id", "article_no"], "seq_no"
        )
    )
    target.append(checked.filter("blocked_by IS NULL").drop("seq_no", "blocked_by"))
    outcome_expr = "nvl2(blocked_by, if(blocked_by = 'goods_id', 'id_taken', 'article_taken'), 'inserted')"
    return checked.selectExpr(
        "seq_no", "goods_id", "article_no", f"{outcome_expr} AS {OUTCOME}"
    )


def copy_ignore_two_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert-ignore the backup into a product master where id and article number are separate unique keys."""
    tables = FolderDatabase(spark, data_dir)
    return restore_unique_goods(
        create_working_copy(tables["goods"]), tables["goods_bak"]
    )


def table_append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append current and backup prices to one table, whose schema is defined by the first input.

    Later inputs may have a subset of the columns, in any order. Inputs with extra columns are logged and skipped.
    """
    tables = FolderDatabase(spark, data_dir)
    backup = tables["goods_bak"]
    target = create_work_table(spark, "all_goods_versions")
    inputs = [
        tables["goods"].select(*GOODS_COLUMNS),
        backup.select("new_time", "supplier_price", "goods_id"),
        backup,
    ]
    for df in inputs:
        try:
            target.append(df)
        except SchemaMismatchError as error:
            logger.warning("input refused: %s", error)
    return target.read()
