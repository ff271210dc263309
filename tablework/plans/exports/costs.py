"""Publish paid orders and their booked costs to narrow decimal columns, rejecting ambiguous matches and overflows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tablework.errors import NumericOverflowError
from tablework.functions.measures import cast_decimal_strict, overflows
from tablework.operators.joins import join_scalar_lookup
from tablework.plans.retail import VALID_STATUS
from tablework.sinks.tables import Table, create_work_table
from tablework.sources.databases import FolderDatabase, Tables
from tablework.workspace import stage_with_metrics

# The precision and scale of the target's money columns.
TARGET_PRECISION_SCALE = (10, 2)


def publish_costs(
    tables: Tables, target: Table, error_table: Table | None = None
) -> None:
    """Overwrite `target` with the paid orders that have at most one cost entry and no decimal overflow.

    Rejected orders go to `error_table` with null amounts and a `verdict` of 'several_matches' or 'overflow'.
    Without an error table the job is strict: either problem raises before anything is written.
    """
    join_keys = ["trade_id", "merchant_id"]
    amount_columns = ["order_amount", "cost"]
    orders = tables["trades"].filter(VALID_STATUS).select(*join_keys, "order_amount")
    costs = (
        tables["settlements"]
        .filter("kind = 'cost'")
        .selectExpr("entry_id", *join_keys, "amount AS cost")
        .distinct()
    )
    matched = join_scalar_lookup(
        orders,
        costs.drop("entry_id"),
        join_keys,
        strict=error_table is None,
        row_id="trade_id",
    )

    has_overflow = overflows(col("order_amount"), *TARGET_PRECISION_SCALE) | overflows(
        col("cost"), *TARGET_PRECISION_SCALE
    )
    verdict = (
        when(col("match_count") > 1, "several_matches")
        .when(has_overflow, "overflow")
        .otherwise("ok")
    )
    cast_exprs = {
        name: cast_decimal_strict(
            when(col("verdict") == "ok", col(name)), *TARGET_PRECISION_SCALE
        )
        for name in amount_columns
    }
    validated, metrics = stage_with_metrics(
        matched.withColumn("verdict", verdict).withColumns(cast_exprs),
        overflows="count_if(verdict = 'overflow')",
    )
    if error_table is not None:
        error_table.replace(validated.filter("verdict != 'ok'"))
    elif metrics["overflows"]:
        raise NumericOverflowError(
            f"{metrics['overflows']} orders have an amount that does not fit decimal{TARGET_PRECISION_SCALE}"
        )
    target.replace(validated.filter("verdict = 'ok'"))


def strict_cost_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish paid orders with their costs, quarantine ambiguous or overflowing rows, and return both sets."""
    target = create_work_table(spark, "order_costs")
    error_table = create_work_table(spark, "order_cost_errors")
    publish_costs(FolderDatabase(spark, data_dir), target, error_table)
    return target.read().union(error_table.read())
