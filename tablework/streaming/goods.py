"""Streaming jobs that update product tables from product versions, order lines and returns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablework.functions.measures import build_sum_query, unit_total
from tablework.operators.columns import empty_like, union_by_name
from tablework.operators.joins import join_lookup, filter_by_key_ranges
from tablework.plans.retail import COUNTS_AS_SOLD, GOODS_COLUMNS, GOODS_SCHEMA
from tablework.sinks.tables import Batch, Table, create_work_table
from tablework.sources.databases import FolderDatabase, Tables
from tablework.streaming.feeds import Feed, start_append_stream, replay
from tablework.streaming.joins import join_streams
from tablework.workspace import Scratch

VERSION_SCHEMA = f"seq_no bigint, {GOODS_SCHEMA}"
LINE_SCHEMA = "line_id bigint, trade_id bigint, goods_id bigint, num bigint"
RETURN_SCHEMA = "refund_id bigint, line_id bigint, back_num bigint"

_MERGE_VERSIONS_SQL = f"""
    SELECT {", ".join(GOODS_COLUMNS)}, first_seq, last_seq
    FROM (SELECT goods_id, oldest.*, newest.*
          FROM (SELECT goods_id,
                       min(struct(first_seq, goods_name, article_no)) AS oldest,
                       max(struct(last_seq, supplier_price, new_time)) AS newest
                FROM changes GROUP BY goods_id))
"""
_NET_UNITS_SQL = f"""
    SELECT *, sold_units - returned_units AS net_units
    FROM ({build_sum_query(["goods_id", "sharding_key"], ["sold_units", "returned_units"])})
"""


def start_goods_replica_stream(
    goods_df: DataFrame,
    version_feed: Feed,
    replica_table: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the price and listing time of incoming versions into a replica initialised from `goods_df`.

    Each row tracks the sequence numbers of its source versions, so conflicts are resolved by `seq_no`
    rather than arrival order. Initial rows have null sequence numbers, which sort before every version.
    """
    initial_df = goods_df.selectExpr(
        *GOODS_COLUMNS, "bigint(NULL) AS first_seq", "bigint(NULL) AS last_seq"
    )
    updates_df = version_feed.stream(VERSION_SCHEMA).selectExpr(
        *GOODS_COLUMNS, "seq_no AS first_seq", "seq_no AS last_seq"
    )
    return start_append_stream(
        updates_df,
        replica_table.create_merging(initial_df, _MERGE_VERSIONS_SQL),
        trigger_interval,
    )


def start_net_sales_stream(
    line_feed: Feed,
    return_feed: Feed,
    tables: Tables,
    counters_table: Table,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Aggregate units sold and returned per product. Returns are buffered until their order line arrives."""
    trades_df = tables["trades"].filter(COUNTS_AS_SOLD).select("trade_id")
    goods_df = tables["goods"].select("goods_id", "sharding_key")
    sales_df = line_feed.stream(LINE_SCHEMA).dropna(subset=["trade_id", "goods_id"])
    returns_df = join_streams(
        return_feed.stream(RETURN_SCHEMA),
        sales_df.drop("num"),
        "line_id",
        row_id="refund_id",
    )

    def append_batch(batch_df: DataFrame, batch: Batch) -> None:
        aggregations = [
            unit_total("sold_units", "num"),
            unit_total("returned_units", "back_num"),
        ]
        with Scratch(counters_table.spark) as scratch:
            deltas_df = scratch.stage(
                batch_df.groupBy("trade_id", "goods_id").agg(*aggregations)
            )
            valid_deltas_df = join_lookup(
                deltas_df,
                filter_by_key_ranges(trades_df, deltas_df, "trade_id"),
                "trade_id",
                "left_semi",
                row_id="goods_id",
            )
            product_totals_df = valid_deltas_df.groupBy("goods_id").agg(
                unit_total("sold_units"), unit_total("returned_units")
            )
            counters_table.append(product_totals_df.join(goods_df, "goods_id"), batch)

    counters_table.create_merging(
        empty_like(
            goods_df.selectExpr("*", "0L AS sold_units", "0L AS returned_units")
        ),
        _NET_UNITS_SQL,
    )
    return start_append_stream(
        union_by_name([sales_df, returns_df.drop("refund_id")]),
        counters_table,
        trigger_interval,
        append=append_batch,
    )


def stream_goods_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay out-of-order product versions from the backup table and upsert them into a replica."""
    tables = FolderDatabase(spark, data_dir)
    replica_table = create_work_table(spark, "goods_replica")
    start_goods_replica_stream(
        tables["goods"], replay(tables["goods_bak"], VERSION_SCHEMA), replica_table
    ).awaitTermination()
    return replica_table.read().drop("first_seq")


def stream_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order lines and returns to compute net units sold per product."""
    tables = FolderDatabase(spark, data_dir)
    counters_table = create_work_table(spark, "sales_counters")
    feeds = replay(tables["trade_lines"], LINE_SCHEMA), replay(
        tables["refunds"], RETURN_SCHEMA
    )
    start_net_sales_stream(*feeds, tables, counters_table).awaitTermination()
    return counters_table.read()
