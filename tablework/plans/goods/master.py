"""The working copy of the product master that the queries write to."""

from pyspark.sql import DataFrame

from tablework.sinks.tables import Table, create_work_table


def create_working_copy(goods: DataFrame) -> Table:
    """Create a work table in the shared folder, populated with `goods`."""
    spark = goods.sparkSession
    return create_work_table(spark, "goods").create(goods)
