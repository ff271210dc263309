"""Named queries that run the operators with production settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2, size

from tablework.llm.decontamination import mark_contamination
from tablework.llm.documents import text_or_empty
from tablework.llm.language_model import score_documents, train_language_model
from tablework.llm.mixing import assign_cyclic_weights, plan_mix
from tablework.llm.near_duplicates import mark_near_duplicates
from tablework.llm.repeats import mark_repeats
from tablework.llm.token_counts import count_tokens
from tablework.llm.token_files import read_token_files, write_token_files
from tablework.llm.tokenizing import resolve_tokenizer_path
from tablework.llm.toxicity import ToxicityChain, score_toxicity, train_chain
from tablework.sources.databases import FolderDatabase
from tablework.workspace import work_folder

HOLDOUT_ONE_IN = 10
SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.5
COUNTING_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a Kneser-Ney model on the corpus with a 10% holdout, then score every document."""
    docs = FolderDatabase(spark, data_dir)["documents"]
    held_out = (crc32(col("doc_id").cast("string")) % HOLDOUT_ONE_IN).eqNullSafe(0)
    model = train_language_model(
        docs.filter(~held_out), work_folder(spark, "language-model")
    )
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.totals[0]["tokens"]).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, including copies, for a corpus-sized mix."""
    docs = FolderDatabase(spark, data_dir)["documents"]
    mix_plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def train_chain_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityChain:
    """Train a classifier chain on two labels: `junk` (low quality), then `toxic`."""
    return train_chain(
        docs,
        labels.selectExpr("doc_id", "1 - quality AS junk", "toxic"),
        ["junk", "toxic"],
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and return every document's toxicity probability and prediction."""
    tables = FolderDatabase(spark, data_dir)
    scored = score_toxicity(
        tables["documents"],
        train_chain_from_labels(tables["documents"], tables["labels"]),
    )
    is_toxic = (col("toxic_probability") >= TOXICITY_THRESHOLD).alias("is_toxic")
    return scored.select("doc_id", is_toxic, "toxic_probability", "junk_probability")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matching item ids."""
    tables = FolderDatabase(spark, data_dir)
    return mark_contamination(tables["documents"], tables["benchmark"]).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    token_counts = count_tokens(
        FolderDatabase(spark, data_dir)["documents"],
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    return token_counts.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def export_tokens(docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as training token files and return an index with a checksum per document."""
    write_token_files(
        docs, resolve_tokenizer_path(TRAINING_TOKENIZER), folder, END_OF_DOCUMENT_ID
    )
    exported_docs = read_token_files(docs.sparkSession, folder)
    return exported_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's position, length and checksum."""
    return export_tokens(
        FolderDatabase(spark, data_dir)["documents"], work_folder(spark, "tokens")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates, identified by its lowest `doc_id`."""
    marked = mark_near_duplicates(FolderDatabase(spark, data_dir)["documents"])
    return marked.select("doc_id", "group_id", "group_size", "is_duplicate")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many bytes of each document repeat earlier documents, and a digest of the remaining bytes."""
    return mark_repeats(FolderDatabase(spark, data_dir)["documents"]).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_removed",
        size("repeated_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
