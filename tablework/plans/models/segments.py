"""Buyer segmentation by RFM (recency, frequency, monetary) clustering instead of manually defined rules."""

from pyspark.sql import DataFrame, SparkSession

from tablework.functions.dates import time_range_predicate
from tablework.operators.learning import SegmentationModel
from tablework.plans.reports.members import aggregate_buyer_totals
from tablework.plans.retail import CLOSING_DAY, VALID_SALE
from tablework.sources.databases import FolderDatabase
from tablework.workspace import stage, work_folder

NUM_SEGMENTS = 5
BUYER_FEATURES = {
    "recency": "log1p(idle_days)",
    "frequency": "log1p(order_num)",
    "money": "log1p(greatest(spend, 0))",
}


def assign_segments(buyers: DataFrame, model_folder: str) -> DataFrame:
    """Assign a `segment` to existing or new buyers using the saved model."""
    return buyers.withColumn(
        "segment", SegmentationModel.load(buyers.sparkSession, model_folder).segment()
    )


def member_rfm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a five-cluster segmentation model, and assign every buyer to a segment."""
    sales = FolderDatabase(spark, data_dir)["trades"].filter(
        f"{VALID_SALE} AND {time_range_predicate('pay_time', end=CLOSING_DAY)}"
    )
    buyers = stage(aggregate_buyer_totals(sales, "pay_time", CLOSING_DAY))
    folder = work_folder(spark, "buyer_segments")
    SegmentationModel.fit(buyers, BUYER_FEATURES, NUM_SEGMENTS).save(spark, folder)
    return assign_segments(buyers, folder)
