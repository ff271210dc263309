"""Cross-table consistency checks for foreign keys, order totals and the cost ledger."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from tablework.functions.measures import money_total, row_count, unit_total
from tablework.functions.names import column
from tablework.operators.columns import union_by_name
from tablework.operators.joins import join_totals
from tablework.plans.retail import CONFIRMED_REFUND, NOT_DELETED, VALID_SALE
from tablework.sinks.tables import Table, create_work_table
from tablework.sources.databases import FolderDatabase, Tables
from tablework.workspace import stage

# Maps each foreign key column to its parent table, whose first column is the referenced key.
FOREIGN_KEYS = {
    "trades.merchant_id": "merchants",
    "trades.member_id": "members",
    "trades.guide_id": "guides",
    "trade_lines.trade_id": "trades",
    "trade_lines.goods_id": "goods",
    "refunds.trade_id": "trades",
    "refunds.line_id": "trade_lines",
    "settlements.trade_id": "trades",
    "goods_skus.goods_id": "goods",
}
MISMATCH_RULES = {
    "no_lines": "line_count = 0",
    "lines_differ": "line_count > 0 AND line_total != coalesce(order_amount, 0)",
    "refunds_differ": "refund_total != coalesce(total_back_money, 0)",
    "over_refunded": "refund_total > greatest(order_amount, 0)",
}


def audit_foreign_keys(
    tables: Tables, foreign_keys: Mapping[str, str], orphan_table: Table
) -> DataFrame:
    """Count null and orphaned values for each foreign key, and write the orphaned keys to `orphan_table`.

    Child rows are pre-aggregated by key, so each join has one row per key on both sides.
    """
    table_dfs = {
        name: tables[name]
        for name in {
            *foreign_keys.values(),
            *(path.split(".")[0] for path in foreign_keys),
        }
    }

    def count_references(path: str, parent_df: DataFrame) -> DataFrame:
        child_table, key_col = path.split(".", 1)
        child_counts_df = (
            table_dfs[child_table].groupBy(column(key_col).alias("key")).count()
        )
        parent_keys_df = parent_df.select(
            column(parent_df.columns[0]).alias("key"), expr("true AS is_known")
        )
        classified_df = child_counts_df.join(parent_keys_df, "key", "left").selectExpr(
            "key IS NULL AS is_null", "if(is_known, NULL, key) AS orphan_key", "count"
        )
        return classified_df.withColumn("child_column", lit(path))

    references_df = union_by_name(
        count_references(path, table_dfs[parent])
        for path, parent in foreign_keys.items()
    )
    counts_df = stage(
        references_df.groupBy("child_column", "is_null", "orphan_key").agg(
            unit_total("row_count", "count")
        )
    )
    orphan_table.replace(counts_df.filter("orphan_key IS NOT NULL").drop("is_null"))

    foreign_keys_df = orphan_table.spark.range(1).select(
        explode(lit(list(foreign_keys))).alias("child_column")
    )
    return (
        union_by_name([counts_df, foreign_keys_df])
        .groupBy("child_column")
        .agg(
            unit_total("child_rows", "row_count"),
            unit_total("null_rows", "if(is_null, row_count, 0)"),
            unit_total("orphan_rows", "nvl2(orphan_key, row_count, 0)"),
            expr("count(orphan_key) AS orphan_keys"),
        )
    )


def find_mismatched_trades(tables: Tables) -> DataFrame:
    """Return non-deleted trades whose header does not match their line items or confirmed refunds."""
    line_totals_df = (
        tables["trade_lines"]
        .groupBy("trade_id")
        .agg(row_count("line_count"), money_total("line_total", "line_fee"))
    )
    confirmed_refunds_df = tables["refunds"].filter(CONFIRMED_REFUND)
    refund_totals_df = confirmed_refunds_df.groupBy("trade_id").agg(
        money_total("refund_total", "back_money")
    )
    flagged_df = join_totals(
        tables["trades"].filter(NOT_DELETED),
        [line_totals_df, refund_totals_df],
        "trade_id",
    ).selectExpr(
        "trade_id",
        "order_amount",
        "line_count",
        "line_total",
        "refund_total",
        *(f"{condition} AS {name}" for name, condition in MISMATCH_RULES.items()),
    )
    return flagged_df.filter(" OR ".join(MISMATCH_RULES))


def find_cost_ledger_gaps(trades_df: DataFrame, settlements_df: DataFrame) -> DataFrame:
    """Find sales with missing or multiple cost entries, and entries without a valid sale.

    Entries are deduplicated before counting.
    """
    costs_df = settlements_df.filter(
        f"kind = 'cost' AND {NOT_DELETED} AND trade_id IS NOT NULL"
    )
    entries_df = costs_df.select("entry_id", "trade_id", "amount").distinct()
    ledger_totals_df = entries_df.groupBy("trade_id").agg(
        row_count("entry_count"), money_total("booked_amount", "amount")
    )
    orders_df = trades_df.selectExpr(
        "trade_id", "merchant_id", f"{VALID_SALE} AS is_due"
    )
    findings_df = orders_df.join(ledger_totals_df, "trade_id", "full").selectExpr(
        "trade_id",
        """CASE WHEN is_due IS NOT TRUE THEN if(entry_count > 0, 'unexpected', NULL)
                WHEN entry_count IS NULL THEN 'missing'
                WHEN entry_count > 1 THEN 'double' END AS finding""",
        "merchant_id",
        "coalesce(entry_count, 0) AS entry_count",
        "coalesce(booked_amount, 0) AS booked_amount",
    )
    return findings_df.filter("finding IS NOT NULL")


def orphan_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity, which a sharded database cannot enforce."""
    return audit_foreign_keys(
        FolderDatabase(spark, data_dir),
        FOREIGN_KEYS,
        create_work_table(spark, "orphan_keys"),
    )


def trade_amount_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders whose header does not match their line items or confirmed refunds."""
    return find_mismatched_trades(FolderDatabase(spark, data_dir))


def settlement_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paid orders with missing or multiple cost ledger entries, and entries without a paid order."""
    tables = FolderDatabase(spark, data_dir)
    return find_cost_ledger_gaps(tables["trades"], tables["settlements"])
