"""Merchant overview report: joins four named source queries and exports the result as a workbook."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tablework.functions.dates import ONE_DAY
from tablework.operators.columns import rename_columns
from tablework.plans.retail import SALE_DAY
from tablework.sinks.workbooks import export_sorted, stage_valid_rows
from tablework.sources.databases import (
    Database,
    FolderDatabase,
    NamedQuery,
    run_federated_query,
)
from tablework.workspace import work_folder

SOURCE_QUERIES = {
    "profile": """
        WITH areas AS (SELECT code, main_name FROM lookups WHERE kind = 'area')
        SELECT merchant_id, account_no, promo_code, merchant_name, province.main_name AS province_name,
               city.main_name AS city_name, district.main_name AS district_name
        FROM merchants
        LEFT JOIN areas province ON province.code = province_code
        LEFT JOIN areas city ON city.code = city_code
        LEFT JOIN areas district ON district.code = district_code
    """,
    "recruited": """
        SELECT merchant_id, count(*) AS total_member_count,
               count_if(to_date(creation_time) = :today) AS today_member_count
        FROM members
        WHERE delete_flag = 0 AND creation_time < CAST(:today + 1 AS timestamp_ntz)
        GROUP BY merchant_id
    """,
    "referred": """
        SELECT referrer_id AS merchant_id, count(*) AS referred_count
        FROM merchants
        WHERE delete_flag = 0 AND creation_time < CAST(:today + 1 AS timestamp_ntz)
        GROUP BY referrer_id
    """,
    "traded": """
        SELECT merchant_id, min(pay_time) AS first_order_time,
               coalesce(sum(order_amount) FILTER (WHERE to_date(pay_time) = :today - 1), 0) AS yesterday_amount,
               coalesce(sum(order_amount) FILTER (WHERE to_date(pay_time) = :today), 0) AS today_amount,
               count_if(to_date(pay_time) = :today) AS today_order_count,
               coalesce(sum(order_amount), 0) AS order_amount, count(*) AS order_count
        FROM trades
        WHERE delete_flag = 0 AND pay_time < CAST(:today + 1 AS timestamp_ntz)
        GROUP BY merchant_id
    """,
}

# Maps each report column to its user-facing Chinese header.
REPORT_HEADERS = {
    "merchant_id": "商家编号",
    "account_no": "商家账号",
    "promo_code": "推广号",
    "merchant_name": "商家名称",
    "province_name": "省",
    "city_name": "市",
    "district_name": "区",
    "first_order_time": "第一次订单时间",
    "total_member_count": "用户数",
    "today_member_count": "今日用户数",
    "referred_count": "推广商家数",
    "yesterday_amount": "前一天交易金额",
    "today_amount": "今日交易金额",
    "today_order_count": "今日订单数",
    "order_amount": "交易总额",
    "order_count": "交易订单总数",
}

FINAL_QUERY = f"""
    SELECT {", ".join(REPORT_HEADERS)}
    FROM profile
    LEFT JOIN recruited USING (merchant_id)
    LEFT JOIN referred USING (merchant_id)
    LEFT JOIN traded USING (merchant_id)
"""


def export_overview(
    database: Database, folder: str, as_of_date: date | None = None
) -> DataFrame:
    """Export and return one row per merchant, covering activity through the end of `as_of_date`.

    Merchants without members, referrals or trades get empty cells for those metrics, not zeros.
    The export fails if a string exceeds the cell length limit.
    """
    sources = [NamedQuery(name, database, sql) for name, sql in SOURCE_QUERIES.items()]
    report = stage_valid_rows(
        run_federated_query(
            database.spark, sources, FINAL_QUERY, {"today": as_of_date or date.today()}
        )
    )
    export_sorted(
        rename_columns(report, list(REPORT_HEADERS.values())),
        folder,
        [REPORT_HEADERS["merchant_id"]],
    )
    return report


def merchant_overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each merchant's profile and member, referral and trade metrics as of the day after `SALE_DAY`."""
    return export_overview(
        FolderDatabase(spark, data_dir),
        work_folder(spark, "merchant_overview"),
        SALE_DAY + ONE_DAY,
    )
