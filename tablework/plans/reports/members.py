"""Member reports: latest order, RFM scores and signup cohort retention."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from tablework.functions.dates import days_since
from tablework.functions.measures import money_total, row_count
from tablework.operators.ordering import assign_blocks, latest_per_key, running_sums
from tablework.plans.retail import CLOSING_DAY, NOT_DELETED, VALID_SALE, STORE_ORDER
from tablework.sources.databases import FolderDatabase
from tablework.workspace import stage


def aggregate_buyer_totals(
    orders: DataFrame, date_column: str, as_of_date: date
) -> DataFrame:
    """Aggregate `orders` per buyer into `idle_days` (days since the latest order), `order_num` and `spend`."""
    valid_orders = orders.filter(f"member_id IS NOT NULL AND {date_column} IS NOT NULL")
    return valid_orders.groupBy("member_id").agg(
        days_since(as_of_date, f"max({date_column})").alias("idle_days"),
        row_count("order_num"),
        money_total("spend", "order_amount"),
    )


def add_quantile_scores(
    df: DataFrame, metrics: Mapping[str, str], num_quantiles: int = 5
) -> DataFrame:
    """Score each row from 1 to `num_quantiles` by the exact fraction of rows with a lower metric value.

    `metrics` maps each score column to a SQL expression with at most two decimal places. Only distinct
    values are ranked, and only the lower bound of each quantile is collected to the driver.
    """
    df = stage(df)
    values_sql = ", ".join(
        f"CAST({metric} AS decimal(38,2))" for metric in metrics.values()
    )
    unpivoted = df.selectExpr(f"posexplode(array({values_sql})) AS (score_no, value)")
    histogram = unpivoted.groupBy("score_no", "value").count()
    ranked = running_sums(
        assign_blocks(histogram, "score_no", "value"), "score_no", "value", rows="count"
    )
    quantile = expr(f"{num_quantiles} * rows_before div rows_overall AS level")
    bounds = (
        ranked.groupBy("score_no", quantile)
        .agg(expr("min(value) AS value"))
        .orderBy(desc("level"))
        .collect()
    )

    def build_score_sql(score_no: int, metric: str) -> str:
        cases = [
            f"WHEN {metric} >= {bound.value:f} THEN {bound.level + 1}"
            for bound in bounds
            if bound.score_no == score_no
        ]
        return f"CASE {' '.join(cases)} END" if cases else "1"

    return df.withColumns(
        {
            name: expr(build_score_sql(index, metric))
            for index, (name, metric) in enumerate(metrics.items())
        }
    )


def compute_signup_retention(members: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute buyer count, sales amount and retention rate by signup cohort and months since signup."""
    valid_members = members.filter(f"{NOT_DELETED} AND creation_time IS NOT NULL")
    cohorts = valid_members.selectExpr(
        "member_id", "trunc(to_date(creation_time), 'month') AS signup_month"
    )
    monthly_sales = trades.filter(VALID_SALE).groupBy(
        "member_id", expr("trunc(to_date(pay_time), 'month') AS sale_month")
    )
    monthly_sales = monthly_sales.agg(money_total("amount", "order_amount")).join(
        cohorts, "member_id"
    )
    offset_sql = "12 * (year(sale_month) - year(signup_month)) + month(sale_month) - month(signup_month) AS month_offset"
    cohort_activity = monthly_sales.filter("sale_month >= signup_month").groupBy(
        "signup_month", expr(offset_sql)
    )
    cohort_activity = cohort_activity.agg(row_count("buyers"), money_total("amount"))
    cohort_sizes = cohorts.groupBy("signup_month").agg(row_count("cohort_size"))
    return cohort_activity.join(cohort_sizes, "signup_month").selectExpr(
        "signup_month",
        "month_offset",
        "cohort_size",
        "buyers",
        "amount",
        "buyers / cohort_size AS retention",
    )


def latest_trade_per_member(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest paid store order record for each buyer."""
    orders = FolderDatabase(spark, data_dir)["trades"].filter(
        f"{STORE_ORDER} AND member_id IS NOT NULL"
    )
    projected = orders.select(
        "member_id",
        "trade_id",
        "trade_no",
        "merchant_id",
        "guide_id",
        "order_amount",
        "creation_time",
    )
    return latest_per_key(projected, "member_id", ["creation_time", "trade_id"])


def member_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each store buyer from 1 to 5 on recency, frequency and spend, relative to all store buyers."""
    buyers = aggregate_buyer_totals(
        FolderDatabase(spark, data_dir)["trades"].filter(STORE_ORDER),
        "creation_time",
        CLOSING_DAY,
    )
    return add_quantile_scores(
        buyers, {"r_score": "-idle_days", "f_score": "order_num", "m_score": "spend"}
    )


def member_signup_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for each member signup cohort."""
    tables = FolderDatabase(spark, data_dir)
    return compute_signup_retention(tables["members"], tables["trades"])
