"""Propensity models for member repurchase and order refund risk."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tablework.functions.dates import (
    ONE_DAY,
    days_since,
    timestamp_literal,
    time_range_predicate,
)
from tablework.functions.measures import money_total, row_count
from tablework.operators.joins import join_totals, join_lookup
from tablework.operators.learning import PropensityModel, evaluate_predictions
from tablework.plans.retail import CLOSING_DAY, MONTH_START, VALID_SALE
from tablework.sinks.versions import get_current_version, publish_version
from tablework.sources.databases import FolderDatabase
from tablework.workspace import stage, work_folder

logger = logging.getLogger(__name__)

# Normalize orders and spend by months of history, because training has a shorter history than scoring.
REPURCHASE_FEATURES = {
    "order_rate": "log1p(past_orders / history_months)",
    "recent_orders": "log1p(recent_orders)",
    "spend_rate": "log1p(greatest(past_spend, 0) / history_months)",
    "is_new": "int(member_days <= 30)",
    "has_app": "int(app_shop_no > 0 IS TRUE)",
}
REFUND_FEATURES = {
    "amount": "log1p(greatest(order_amount, 0))",
    "amount_unknown": "int(order_amount IS NULL)",
    "postage": "log1p(greatest(post_fee, 0))",
    "is_discounted": "int(discount > 0 IS TRUE)",
    "is_offline": "int(online_type <=> '0')",
}
CLAIM_WINDOW_DAYS = 14


def _score_with_stored_model(
    model: PropensityModel,
    scoring_df: DataFrame,
    output_columns: list[str],
    folder: str,
) -> DataFrame:
    """Save and reload the model, score `scoring_df`, and publish evaluation metrics.

    The last of `output_columns` is used as the label.
    """
    spark = scoring_df.sparkSession
    model.save(spark, f"{folder}/model")
    probability = PropensityModel.load(spark, f"{folder}/model").probability()
    predictions = stage(
        scoring_df.select(*output_columns, probability.alias("probability"))
    )
    metrics = evaluate_predictions(predictions, label=output_columns[-1])
    publish_version(
        spark,
        f"{folder}/quality",
        get_current_version(spark, f"{folder}/quality"),
        metrics,
    )
    logger.info("quality of the model in %s: %s", folder, metrics)
    return predictions


def build_repurchase_dataset(
    members: DataFrame, trades: DataFrame, cutoff: date, end: date
) -> DataFrame:
    """Build member features as of `cutoff`, with a `bought` label for purchases in [`cutoff`, `end`)."""
    sales = trades.filter(
        f"{VALID_SALE} AND {time_range_predicate('pay_time', end=end)}"
    )
    before_cutoff = time_range_predicate("pay_time", end=cutoff)
    totals = sales.groupBy("member_id").agg(
        row_count("past_orders", before_cutoff),
        row_count(
            "recent_orders",
            time_range_predicate("pay_time", cutoff - 30 * ONE_DAY, cutoff),
        ),
        money_total("past_spend", "order_amount", before_cutoff),
        row_count("later_orders", f"pay_time >= {timestamp_literal(cutoff)}"),
    )
    history_days = (
        sales.filter(before_cutoff)
        .select(days_since(cutoff, "min(pay_time)"))
        .first()[0]
        or 1
    )
    existing_members = members.filter(time_range_predicate("creation_time", end=cutoff))
    existing_members = existing_members.select(
        "member_id",
        "app_shop_no",
        days_since(cutoff, "creation_time").alias("member_days"),
    )
    return join_totals(existing_members, [totals], "member_id").withColumns(
        {"history_months": lit(history_days / 30), "bought": expr("later_orders > 0")}
    )


def score_repurchase(
    members: DataFrame, trades: DataFrame, start: date, end: date, folder: str
) -> DataFrame:
    """Predict each member's purchase probability for the month [`start`, `end`), training on the previous month."""
    training_df = build_repurchase_dataset(
        members, trades, (start - ONE_DAY).replace(day=1), start
    )
    model = PropensityModel.fit(training_df, REPURCHASE_FEATURES, "bought")
    scoring_df = build_repurchase_dataset(members, trades, start, end)
    return _score_with_stored_model(
        model, scoring_df, ["member_id", "past_orders", "bought"], folder
    )


def build_refund_dataset(
    trades: DataFrame, refunds: DataFrame, start: date | None, end: date
) -> DataFrame:
    """Return direct trades paid in [`start`, `end`), with a `claimed` label for requests in the claim window."""
    direct_trades = trades.filter(
        f"channel = 'direct' AND {time_range_predicate('pay_time', start, end)}"
    )
    requests = join_lookup(
        refunds.select("trade_id", "creation_time"),
        direct_trades.select("trade_id", "pay_time"),
        "trade_id",
        "inner",
    )
    requests_in_window = requests.filter(
        f"creation_time >= pay_time AND creation_time < pay_time + INTERVAL {CLAIM_WINDOW_DAYS} DAYS"
    )
    claim_counts = requests_in_window.groupBy("trade_id").agg(row_count("claims"))
    return join_totals(direct_trades, [claim_counts], "trade_id").withColumn(
        "claimed", expr("claims > 0")
    )


def score_refund_risk(
    trades: DataFrame, refunds: DataFrame, start: date, end: date, folder: str
) -> DataFrame:
    """Predict the probability of a refund claim for each direct trade paid in [`start`, `end`).

    The model is trained only on trades whose claim window had closed by `start`.
    """
    training_df = build_refund_dataset(
        trades, refunds, None, start - CLAIM_WINDOW_DAYS * ONE_DAY
    )
    model = PropensityModel.fit(training_df, REFUND_FEATURES, "claimed")
    return _score_with_stored_model(
        model,
        build_refund_dataset(trades, refunds, start, end),
        ["trade_id", "claimed"],
        folder,
    )


def member_repurchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score repurchase propensity for the reporting month, so sales guides can contact members at risk of churn."""
    tables = FolderDatabase(spark, data_dir)
    folder = work_folder(spark, "repurchase")
    return score_repurchase(
        tables["members"], tables["trades"], MONTH_START, CLOSING_DAY, folder
    )


def refund_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the refund risk of recent direct orders, so funds can be withheld for high-risk orders."""
    tables = FolderDatabase(spark, data_dir)
    folder = work_folder(spark, "refund_risk")
    return score_refund_risk(
        tables["trades"],
        tables["refunds"],
        date(2018, 5, 15),
        date(2018, 6, 15),
        folder,
    )
