"""Identity resolution: group member accounts that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tablework.functions.measures import row_count
from tablework.operators.components import connected_components_by_key
from tablework.operators.joins import join_lookup
from tablework.sinks.tables import create_work_table
from tablework.sources.databases import FolderDatabase
from tablework.workspace import stage

PLACEHOLDER_PHONE = "00000000000"


def group_accounts(members: DataFrame) -> DataFrame:
    """Group accounts into connected components linked by shared phone numbers or login IDs.

    `group_id` is the lowest member ID in the group. `preferred_id` is the lowest member ID with an
    app account, falling back to `group_id`.
    """
    contacts_expr = f"posexplode(array(nullif(phone, '{PLACEHOLDER_PHONE}'), open_id)) AS (kind, contact)"
    member_contacts = members.selectExpr("member_id AS node", contacts_expr).filter(
        "contact != ''"
    )
    components = connected_components_by_key(
        member_contacts, ["kind", "contact"]
    ).withColumnRenamed("node", "member_id")
    labelled = members.join(components, "member_id", "left")
    labelled = stage(
        labelled.selectExpr(
            "member_id", "app_shop_no", "coalesce(label, member_id) AS label"
        )
    )
    groups = labelled.groupBy("label").agg(
        expr("min(member_id) AS group_id"),
        row_count("group_size"),
        expr(
            "coalesce(min(member_id) FILTER (WHERE app_shop_no > 0), min(member_id)) AS preferred_id"
        ),
    )
    return join_lookup(labelled, groups, "label").select(
        "member_id", "group_id", "group_size", "preferred_id"
    )


def member_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table that maps each member to its identity group and preferred account."""
    groups = group_accounts(FolderDatabase(spark, data_dir)["members"])
    return create_work_table(spark, "identity_groups").replace(groups)
