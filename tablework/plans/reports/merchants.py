"""Merchant reports: sales by period and area, inactivity and settlement aging."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit, to_date

from tablework.functions.dates import days_since, time_range_predicate
from tablework.functions.measures import money_total, row_count, unit_total
from tablework.operators.calendar import by_day, fill_days, running_balance
from tablework.operators.columns import union_by_name
from tablework.operators.joins import join_lookup
from tablework.plans.retail import (
    CLOSING_DAY,
    NOT_DELETED,
    UNSETTLED,
    PAYABLE,
    VALID_SALE,
)
from tablework.plans.views.shops import get_area_names
from tablework.sources.databases import FolderDatabase, Tables

AGING_BUCKETS = {
    "up_to_7": "age <= 7",
    "up_to_30": "age BETWEEN 8 AND 30",
    "up_to_90": "age BETWEEN 31 AND 90",
    "over_90": "age > 90",
}


def aggregate_sales_by_area(tables: Tables) -> DataFrame:
    """Aggregate monthly orders, amount, sellers and buyers at the 'city', 'province' and 'all' grains.

    Each merchant belongs to one city, so orders, amounts and sellers roll up from per-merchant totals.
    Only buyers need a distinct count at each grain.
    """
    sales = (
        tables["trades"]
        .filter(VALID_SALE)
        .withColumn("sale_month", expr("trunc(to_date(pay_time), 'month')"))
    )
    locations = tables["merchants"].select("merchant_id", "province_code", "city_code")
    group_keys = ["sale_month", "province_code", "city_code"]
    grouping_sets = [group_keys, group_keys[:2], group_keys[:1]]
    grain = expr(
        "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'all' END AS grain"
    )

    merchant_totals = sales.groupBy("sale_month", "merchant_id").agg(
        row_count("order_count"), money_total("amount", "order_amount")
    )
    totals = merchant_totals.join(locations, "merchant_id", "left").groupingSets(
        grouping_sets, *group_keys
    )
    totals = totals.agg(
        grain,
        unit_total("order_count"),
        money_total("amount"),
        expr("count(merchant_id) AS sellers"),
    )
    purchases = sales.select("sale_month", "merchant_id", "member_id").filter(
        "member_id IS NOT NULL"
    )
    buyer_counts = join_lookup(purchases, locations, "merchant_id").groupingSets(
        grouping_sets, *group_keys
    )
    buyer_counts = buyer_counts.agg(grain, expr("count(DISTINCT member_id) AS buyers"))

    metrics = union_by_name([totals, buyer_counts]).groupBy("grain", *group_keys)
    metrics = metrics.agg(
        unit_total("order_count"),
        money_total("amount"),
        unit_total("sellers"),
        unit_total("buyers"),
    )
    area_metrics = metrics.withColumn(
        "area_code", expr("if(grain = 'city', city_code, province_code)")
    )
    return area_metrics.join(
        get_area_names(tables["lookups"], "area"), "area_code", "left"
    ).select(
        "sale_month",
        "grain",
        "province_code",
        "city_code",
        "area_name",
        "order_count",
        "amount",
        "sellers",
        "buyers",
    )


def _compute_buyer_deltas(sales: DataFrame) -> DataFrame:
    """Compute the change in the trailing 30-day distinct `buyers` count per merchant and day.

    Each purchase day contributes +1, offset by -1 after 30 days or on the buyer's next purchase day, if sooner.
    """
    purchase_days = sales.filter("member_id IS NOT NULL").groupBy(
        "merchant_id", "member_id"
    )
    purchase_days = purchase_days.agg(expr("sort_array(collect_set(day)) AS days"))
    intervals = purchase_days.selectExpr(
        "merchant_id", "days", "posexplode(days) AS (visit, enters)"
    )
    interval_end_sql = "least(enters + 30, get(days, visit + 1))"
    deltas = intervals.selectExpr(
        "merchant_id", f"stack(2, enters, 1, {interval_end_sql}, -1) AS (day, buyers)"
    )
    return deltas.groupBy("merchant_id", "day").agg(unit_total("buyers"))


def compute_trailing_sales(trades: DataFrame) -> DataFrame:
    """Compute trailing 1-, 7- and 30-day sales for each merchant and day with a sale in the last 30 days.

    To avoid exploding every sale into 30 rows, this emits deltas on the days when a daily total enters
    and leaves each window, then takes their cumulative sums.
    """
    sales = trades.filter(f"{VALID_SALE} AND merchant_id IS NOT NULL").withColumn(
        "day", to_date("pay_time")
    )
    totals = sales.groupBy("merchant_id", "day").agg(
        row_count("orders"), money_total("amount", "order_amount")
    )
    grouped = (
        union_by_name([totals, _compute_buyer_deltas(sales)])
        .repartition("merchant_id")
        .groupBy("merchant_id", "day")
    )
    deltas = grouped.agg(
        money_total("amount"), unit_total("orders"), unit_total("buyers")
    ).selectExpr(
        "merchant_id",
        """stack(4,
            day,      amount,  amount,  amount,  orders,  buyers,
            day + 1,  -amount, NULL,    NULL,    NULL,    NULL,
            day + 7,  NULL,    -amount, NULL,    NULL,    NULL,
            day + 30, NULL,    NULL,    -amount, -orders, NULL
        ) AS (day, amount_1d, amount_7d, amount_30d, orders_30d, buyers_30d)""",
    )
    amount_columns = ["amount_1d", "amount_7d", "amount_30d"]
    count_columns = ["orders_30d", "buyers_30d"]
    daily_deltas = deltas.groupBy("merchant_id", "day").agg(
        *map(money_total, amount_columns), *map(unit_total, count_columns)
    )
    running_totals = daily_deltas.withColumns(
        {name: running_balance(name, "merchant_id", "day") for name in amount_columns}
        | {
            name: F.sum(name).over(by_day("merchant_id", "day"))
            for name in count_columns
        }
    )
    filled_totals = fill_days(
        running_totals, "merchant_id", "day", "report_day"
    ).filter("orders_30d > 0")
    return filled_totals.select(
        "merchant_id", "report_day", *amount_columns, *count_columns
    )


def find_inactive_periods(
    trades: DataFrame, as_of_date: date, min_days: int = 14
) -> DataFrame:
    """Find payment gaps of at least `min_days` days after a merchant's first payment and before `as_of_date`."""
    paid_trades = trades.filter(
        f"{NOT_DELETED} AND merchant_id IS NOT NULL AND {time_range_predicate('pay_time', end=as_of_date)}"
    )
    active_days = paid_trades.selectExpr(
        "merchant_id", "to_date(pay_time) AS day"
    ).distinct()
    next_active_day = coalesce(
        lead("day").over(by_day("merchant_id", "day")), lit(as_of_date)
    )
    gaps = active_days.withColumn("resumed", next_active_day).selectExpr(
        "merchant_id",
        "day + 1 AS idle_from",
        "resumed - 1 AS idle_to",
        "datediff(resumed, day) - 1 AS idle_days",
        f"resumed = DATE'{as_of_date}' AS still_idle",
    )
    return gaps.filter(col("idle_days") >= min_days)


def compute_settlement_aging(settlements: DataFrame, as_of_date: date) -> DataFrame:
    """Sum outstanding payables per merchant and settlement kind into aging buckets. Duplicate entries count once."""
    outstanding = settlements.filter(
        f"{PAYABLE} AND {UNSETTLED} AND merchant_id IS NOT NULL AND {time_range_predicate('pay_time', end=as_of_date)}"
    )
    age = days_since(as_of_date, "pay_time").alias("age")
    entries = outstanding.select(
        "entry_id", "merchant_id", "kind", "amount", age
    ).distinct()
    return entries.groupBy("merchant_id", "kind").agg(
        row_count("open_count"),
        money_total("open_amount", "amount"),
        *(
            money_total(name, "amount", predicate)
            for name, predicate in AGING_BUCKETS.items()
        ),
        expr("max(age) AS oldest_days"),
    )


def area_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales by province and city, with subtotals."""
    return aggregate_sales_by_area(FolderDatabase(spark, data_dir))


def merchant_trailing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trailing sales and 30-day distinct buyers per merchant and day, including days without sales."""
    return compute_trailing_sales(FolderDatabase(spark, data_dir)["trades"])


def merchant_idle_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods of at least 14 days in which a previously active merchant received no payments."""
    return find_inactive_periods(FolderDatabase(spark, data_dir)["trades"], CLOSING_DAY)


def settlement_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outstanding cost, subsidy and profit payables per merchant, by aging bucket."""
    return compute_settlement_aging(
        FolderDatabase(spark, data_dir)["settlements"], CLOSING_DAY
    )
