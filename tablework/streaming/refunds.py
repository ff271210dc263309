"""Streaming reconciliation of confirmed refunds against payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablework.operators.columns import empty_like
from tablework.plans.retail import CONFIRMED_REFUND
from tablework.sinks.tables import Batch, Table, create_work_table
from tablework.sources.databases import FolderDatabase
from tablework.streaming.feeds import Feed, start_append_stream, replay
from tablework.streaming.joins import join_streams

TRADE_SCHEMA = "trade_id bigint, merchant_id bigint, pay_time timestamp_ntz"
REFUND_SCHEMA = "refund_id bigint, trade_id bigint, status int, back_money decimal(18,2), confirm_time timestamp_ntz"
MATCH_WINDOW_HOURS = 168

_REFUND_COLUMNS = ["refund_id", "trade_id", "back_money", "confirm_time"]


def _flag_matches(joined_df: DataFrame) -> DataFrame:
    within_window = f"confirm_time BETWEEN pay_time AND pay_time + INTERVAL {MATCH_WINDOW_HOURS} HOURS"
    return joined_df.selectExpr(
        "*", f"({within_window}) IS TRUE AS matched"
    ).selectExpr(
        *_REFUND_COLUMNS,
        "matched",
        "if(matched, merchant_id, NULL) AS merchant_id",
        "if(matched, pay_time, NULL) AS pay_time",
        "if(matched, bigint(confirm_time - pay_time), NULL) AS wait_seconds",
    )


def _select_confirmed_refunds(refunds_df: DataFrame) -> DataFrame:
    return refunds_df.filter(f"{CONFIRMED_REFUND} AND confirm_time IS NOT NULL").select(
        *_REFUND_COLUMNS
    )


def _given_up(matches_table: Table) -> Table:
    """Return the table of refunds that were finalised as unmatched because their trade had not arrived."""
    return Table(matches_table.spark, f"{matches_table.path}/_given_up")


def start_refund_match_stream(
    trade_feed: Feed,
    refund_feed: Feed,
    matches_table: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each confirmed refund and its `matched` flag to `matches_table` once its trade is available.

    A refund stays pending until its trade arrives or `finalise_refund_matches` marks it as unmatched.
    """
    confirmed_df = _select_confirmed_refunds(refund_feed.stream(REFUND_SCHEMA))
    flagged_df = _flag_matches(
        join_streams(
            confirmed_df,
            trade_feed.stream(TRADE_SCHEMA),
            "trade_id",
            row_id="refund_id",
        )
    )
    finalised_table = _given_up(matches_table)

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        matches_table.append(
            (
                batch_df.join(finalised_table.read(), "refund_id", "left_anti")
                if finalised_table.exists()
                else batch_df
            ),
            batch,
        )

    return start_append_stream(
        flagged_df,
        matches_table.create_empty(empty_like(flagged_df).schema),
        trigger_interval,
        append=append_batch,
    )


def finalise_refund_matches(
    trade_feed: Feed, refund_feed: Feed, matches_table: Table
) -> None:
    """Drain both feeds and append pending refunds as unmatched. Late-arriving trades do not update them."""
    confirmed_df = _select_confirmed_refunds(refund_feed.arrived(REFUND_SCHEMA))
    start_refund_match_stream(trade_feed, refund_feed, matches_table).awaitTermination()
    unmatched_df = _given_up(matches_table).append(
        confirmed_df.join(matches_table.read(), "refund_id", "left_anti")
    )
    null_trade_columns = (
        "bigint(NULL) AS merchant_id",
        "CAST(NULL AS timestamp_ntz) AS pay_time",
    )
    matches_table.append(
        _flag_matches(unmatched_df.selectExpr("*", *null_trade_columns))
    )


def stream_refund_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream trades and refunds, and flag confirmed refunds with no payment in the preceding week."""
    tables = FolderDatabase(spark, data_dir)
    matches_table = create_work_table(spark, "refund_matches")
    feeds = replay(tables["trades"], TRADE_SCHEMA), replay(
        tables["refunds"], REFUND_SCHEMA
    )
    finalise_refund_matches(*feeds, matches_table)
    return matches_table.read()
