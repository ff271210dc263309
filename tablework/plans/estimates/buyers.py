"""Estimate distinct buyers over any date range from daily sketches, without rescanning trades."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, hll_sketch_estimate, hll_union_agg, trunc

from tablework.functions.measures import row_count, unit_total
from tablework.operators.sketches import distinct_sketch_agg
from tablework.plans.retail import VALID_SALE
from tablework.sinks.tables import create_work_table
from tablework.sources.databases import FolderDatabase


def build_daily_buyer_sketches(trades: DataFrame) -> DataFrame:
    """Return the exact order count and an HLL sketch of buyers (at most 16 KB) per merchant and day."""
    sales = trades.filter(
        f"{VALID_SALE} AND merchant_id IS NOT NULL AND member_id IS NOT NULL"
    )
    by_day = sales.groupBy("merchant_id", expr("to_date(pay_time) AS sale_day"))
    return by_day.agg(
        row_count("order_count"),
        distinct_sketch_agg("member_id").alias("buyer_summary"),
    )


def estimate_monthly_buyers(daily_sketches: DataFrame) -> DataFrame:
    """Merge daily sketches per merchant and month. Rows with a null `merchant_id` are platform-wide totals."""
    with_month = daily_sketches.withColumn("sale_month", trunc("sale_day", "month"))
    by_month = with_month.groupingSets(
        [["merchant_id", "sale_month"], ["sale_month"]], "merchant_id", "sale_month"
    )
    return by_month.agg(
        unit_total("order_count"),
        hll_sketch_estimate(hll_union_agg("buyer_summary")).alias("buyers"),
    )


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily buyer sketches and estimate monthly distinct buyers from the sketches alone."""
    sketch_table = create_work_table(spark, "daily_buyers")
    return estimate_monthly_buyers(
        sketch_table.replace(
            build_daily_buyer_sketches(FolderDatabase(spark, data_dir)["trades"])
        )
    )
