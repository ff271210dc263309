"""Pipeline that turns raw documents into training token files.

Filters out toxic documents, removes near duplicates and drops documents that contain benchmark
passages. The remaining documents are resampled to the target source weights and written as token ids.
"""

from pyspark.sql import DataFrame, SparkSession

from tablework.llm.decontamination import drop_contaminated
from tablework.llm.mixing import assign_cyclic_weights, mix_sources
from tablework.llm.near_duplicates import drop_near_duplicates
from tablework.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    train_chain_from_labels,
    export_tokens,
)
from tablework.llm.toxicity import drop_toxic
from tablework.sources.databases import FolderDatabase
from tablework.workspace import stage, work_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on `labels`.

    Texts with no words are kept. If there are no toxic labels, all rows are kept.
    """
    classifier_chain = train_chain_from_labels(
        docs, FolderDatabase(spark, sf_dir)["labels"]
    )
    return drop_toxic(docs, classifier_chain, ["toxic"], TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster.

    Identical rows count as duplicates, as do null and empty texts.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a passage from `benchmark`. Null and empty texts are kept."""
    return drop_contaminated(docs, FolderDatabase(spark, sf_dir)["benchmark"])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count.

    Null counts as a source. Upsampled rows keep their id.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to the shared folder and return a listing of the rows written.

    A null or empty text is encoded as a single end-of-text token.
    """
    return export_tokens(docs, work_folder(spark, "tokens"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, writing each result as Parquet for the next one to read.

    Every stage except the last preserves its input columns, regardless of their names. An empty
    input table produces an empty result.
    """
    docs = FolderDatabase(spark, sf_dir)["documents"]
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
