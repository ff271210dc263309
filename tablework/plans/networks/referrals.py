"""Multi-level merchant referral hierarchy. Chains may have arbitrary depth and contain cycles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablework.functions.measures import MONEY_TOTAL_TYPE, money_total, row_count
from tablework.operators.hierarchy import (
    descendant_totals,
    get_lineage,
    build_hierarchy,
)
from tablework.operators.joins import join_totals
from tablework.plans.retail import VALID_SALE
from tablework.sources.databases import FolderDatabase


def _referral_edges(merchants: DataFrame) -> DataFrame:
    return merchants.selectExpr("merchant_id AS node", "referrer_id AS parent")


def aggregate_downline_sales(merchants: DataFrame, trades: DataFrame) -> DataFrame:
    """Return each merchant's own sales, plus the count, depth and total sales of its descendants."""
    edges = _referral_edges(merchants)
    sales = (
        trades.filter(VALID_SALE)
        .groupBy(expr("merchant_id AS node"))
        .agg(money_total("value", "order_amount"))
    )
    referrers = edges.filter("parent != node").selectExpr("parent AS node")
    referral_counts = referrers.groupBy("node").agg(row_count("direct_count"))
    node_totals = join_totals(edges.select("node"), [sales, referral_counts], "node")
    return descendant_totals(build_hierarchy(edges), node_totals).selectExpr(
        "node AS merchant_id",
        "direct_count",
        "descendants AS downline_count",
        "int(descendant_depth) AS downline_depth",
        "value AS own_amount",
        f"CAST(descendant_total AS {MONEY_TOTAL_TYPE}) AS downline_amount",
    )


def referral_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each merchant's referral chain to its root, and flag cycles."""
    lineage = get_lineage(
        build_hierarchy(_referral_edges(FolderDatabase(spark, data_dir)["merchants"]))
    )
    return lineage.selectExpr(
        "node AS merchant_id", "root AS root_id", "int(depth) AS depth", "chain_state"
    )


def referral_downline_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, depth and total sales of each merchant's entire downline."""
    tables = FolderDatabase(spark, data_dir)
    return aggregate_downline_sales(tables["merchants"], tables["trades"])
