"""Views of member accounts and purchase activity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablework.functions.measures import money_total, row_count
from tablework.operators.joins import join_many_to_many, anti_join
from tablework.operators.sql import register_view
from tablework.plans.retail import CLOSING_DAY, NEVER_ORDERED_DAYS, STORE_ORDER
from tablework.sources.databases import FolderDatabase, Tables


def prefer_app_accounts(members: DataFrame, null_aware: bool = True) -> DataFrame:
    """Return all app accounts, plus non-app accounts whose phone matches no app account.

    By default this follows SQL `NOT IN` semantics: an app account with a null phone excludes all
    non-app accounts. If `null_aware` is False, null phones never match.
    """
    app_accounts = members.filter("app_shop_no > 0")
    return app_accounts.union(
        anti_join(
            members.filter("app_shop_no = 0"),
            app_accounts,
            "phone",
            null_aware,
            "member_id",
        )
    )


def compute_rfm(tables: Tables, as_of_date: date | None = None) -> DataFrame:
    """Compute store order count, spend and recency, with one row per member and guide matched on `guide_no`.

    If `as_of_date` is omitted, days since the last order are counted to the current date at query time.
    """
    order_totals = tables["trades"].filter(STORE_ORDER).groupBy("member_id")
    order_totals = order_totals.agg(
        row_count("order_num"),
        money_total("spend", "order_amount"),
        expr("max(creation_time) AS latest"),
    )
    members = tables["members"].select("member_id", "guide_no", "vip_status")
    guides = tables["guides"].select("guide_no", "guide_id")
    as_of_sql = f"DATE'{as_of_date}'" if as_of_date else "current_date()"
    recency_sql = (
        f"coalesce(datediff({as_of_sql}, to_date(latest)), {NEVER_ORDERED_DAYS})"
    )
    member_totals = members.join(order_totals, "member_id", "left")
    return join_many_to_many(
        member_totals, guides, "guide_no", profile=members, row_id="member_id"
    ).selectExpr(
        "member_id",
        "guide_id",
        "vip_status",
        "coalesce(order_num, 0) AS order_num",
        "coalesce(spend, 0) AS spend",
        f"{recency_sql} AS no_order_days",
        f"{recency_sql} AS has_order_days",
    )


def preferred_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of all app accounts, plus non-app accounts whose phone matches no app account."""
    return register_view(
        prefer_app_accounts(FolderDatabase(spark, data_dir)["members"]),
        "preferred_accounts",
    )


def member_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a view of each member's guide, order count, spend and days since the last order."""
    return register_view(
        compute_rfm(FolderDatabase(spark, data_dir), CLOSING_DAY), "member_rfm"
    )
