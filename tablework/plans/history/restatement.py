"""Restate daily order metrics for trades that arrived after their reporting day closed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablework.functions.dates import ONE_DAY, date_in_predicate, time_range_predicate
from tablework.functions.measures import money_total, row_count
from tablework.plans.retail import NOT_DELETED
from tablework.sinks.tables import Table, create_work_table
from tablework.sources.databases import FolderDatabase
from tablework.workspace import stage

_ON_TIME = "delay <= 0"


def _select_paid_trades(trades: DataFrame) -> DataFrame:
    paid_trades = trades.filter(
        f"{NOT_DELETED} AND merchant_id IS NOT NULL AND pay_time IS NOT NULL"
    )
    delay_expr = "coalesce(datediff(to_date(sync_time), to_date(pay_time)), 0) AS delay"
    return paid_trades.selectExpr(
        "merchant_id", "to_date(pay_time) AS report_day", "order_amount", delay_expr
    )


def write_as_reported(trades: DataFrame, history: Table) -> None:
    """Write the order history as originally reported by the nightly runs, excluding late-arriving trades."""
    on_time = (
        _select_paid_trades(trades)
        .filter(_ON_TIME)
        .groupBy("merchant_id", "report_day")
    )
    history.replace_partitions(
        on_time.agg(row_count("order_num"), money_total("order_amount")), "report_day"
    )


def restate_history(
    trades: DataFrame, history: Table, arrived_since: date | None = None
) -> DataFrame:
    """Overwrite only the daily partitions of `history` that are stale because of late-arriving trades.

    Returns the reported and restated metrics for each merchant and day with a late trade.
    `arrived_since` limits the search to days with a late trade that arrived on or after that date.
    """
    late_trades = _select_paid_trades(
        trades.filter(time_range_predicate("sync_time", arrived_since))
    ).filter(f"NOT {_ON_TIME}")
    days = sorted(
        row.report_day for row in late_trades.select("report_day").distinct().collect()
    )
    end = days[-1] + ONE_DAY if days and days[-1] < date.max else None
    trades_in_range = trades.filter(
        time_range_predicate("pay_time", min(days, default=None), end)
    )
    affected = (
        _select_paid_trades(trades_in_range)
        .filter(date_in_predicate("report_day", days))
        .groupBy("merchant_id", "report_day")
    )
    metrics = stage(
        affected.agg(
            row_count("reported_num", _ON_TIME),
            money_total("reported_amount", "order_amount", _ON_TIME),
            row_count("restated_num"),
            money_total("restated_amount", "order_amount"),
            expr("max(delay) AS max_delay_days"),
        )
    )
    restated = metrics.selectExpr(
        "merchant_id",
        "report_day",
        "restated_num AS order_num",
        "restated_amount AS order_amount",
    )
    changed = restated.join(history.read(days), restated.columns, "left_anti")
    if stale_days := [
        row.report_day for row in changed.select("report_day").distinct().collect()
    ]:
        history.replace_partitions(
            restated.filter(date_in_predicate("report_day", stale_days)), "report_day"
        )
    return metrics.filter("max_delay_days > 0")


def late_arrival_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and restate the daily merchant metrics affected by late-arriving orders."""
    trades = FolderDatabase(spark, data_dir)["trades"]
    history = create_work_table(spark, "order_history")
    write_as_reported(trades, history)
    return restate_history(trades, history)
