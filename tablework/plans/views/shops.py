"""Shop scorecard: labels, sales by channel, and member, product and guide counts per merchant."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tablework.functions.dates import format_timestamp
from tablework.functions.measures import money_total, row_count
from tablework.operators.joins import JoinStep, join_totals, join_chain
from tablework.operators.sql import register_view
from tablework.plans.retail import CHANNEL_PAID, NOT_DELETED, ON_SALE
from tablework.sinks.tables import Table, create_work_table
from tablework.sources.databases import FolderDatabase, Tables

logger = logging.getLogger(__name__)

CHANNELS = ("mall", "agency", "store")


def get_category_labels(lookups: DataFrame) -> DataFrame:
    """Return each category key's label, taken from the row with the lowest code, and its definition count."""
    categories = lookups.filter(
        "kind = 'category' AND item_type IS NOT NULL AND sub_type IS NOT NULL"
    )
    return categories.groupBy("item_type", "sub_type").agg(
        expr("min_by(main_name || '--' || sub_name, code) AS category_label"),
        row_count("definitions"),
    )


def report_ambiguous_categories(lookups: DataFrame, audit_table: Table) -> None:
    """Write category keys with multiple lookup rows to `audit_table`, and log a warning if there are any."""
    if ambiguous_count := audit_table.replace(
        get_category_labels(lookups).filter("definitions > 1")
    ).count():
        logger.warning(
            "%d category keys have several definitions; see %s",
            ambiguous_count,
            audit_table.path,
        )


def get_area_names(lookups: DataFrame, level: str) -> DataFrame:
    """Return the area lookup table with columns `<level>_code` and `<level>_name`."""
    return lookups.filter("kind = 'area'").selectExpr(
        f"code AS {level}_code", f"main_name AS {level}_name"
    )


def _aggregate_shop_totals(tables: Tables) -> list[DataFrame]:
    channel_aggs = []
    for channel in CHANNELS:
        channel_predicate = f"channel = '{channel}'"
        channel_aggs.append(row_count(f"{channel}_orders", channel_predicate))
        channel_aggs.append(
            money_total(f"{channel}_fee", "order_amount", channel_predicate)
        )
    member_aggs = row_count("member_count"), row_count(
        "grouped_members", "group_code > 0"
    )
    return [
        tables["trades"].filter(CHANNEL_PAID).groupBy("merchant_id").agg(*channel_aggs),
        tables["members"].groupBy("merchant_id").agg(*member_aggs),
        tables["goods"]
        .filter(ON_SALE)
        .groupBy(expr("supplier_id AS merchant_id"))
        .agg(row_count("live_goods")),
        tables["guides"]
        .filter(NOT_DELETED)
        .groupBy("merchant_id")
        .agg(row_count("live_guides")),
    ]


def score_shops(tables: Tables) -> DataFrame:
    """Build one scorecard row per merchant. Each child table is scanned and aggregated once, before any join."""
    lookups = tables["lookups"]
    totals = _aggregate_shop_totals(tables)
    label_joins = [
        JoinStep(get_category_labels(lookups), ["item_type", "sub_type"], "left"),
        JoinStep(get_area_names(lookups, "province"), "province_code", "left"),
        JoinStep(get_area_names(lookups, "city"), "city_code", "left"),
    ]
    return join_totals(
        join_chain(tables["merchants"], label_joins, "merchant_id"),
        totals,
        "merchant_id",
    ).select(
        "merchant_id",
        "merchant_name",
        "category_label",
        expr("province_name || '--' || city_name AS location_label"),
        *(name for df in totals for name in df.columns[1:]),
        format_timestamp(col("expired_time")).alias("expired_at"),
    )


def shop_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """View of each shop's labels, sales and holdings. Ambiguous category keys are reported."""
    tables = FolderDatabase(spark, data_dir)
    report_ambiguous_categories(
        tables["lookups"], create_work_table(spark, "ambiguous_categories")
    )
    return register_view(score_shops(tables), "shop_scorecard")
