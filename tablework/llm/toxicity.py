"""Toxicity classification using classifier chains (Read, Pfahringer, Holmes and Frank, 2009).

Linear models predict the categories in sequence, each using the probabilities of the preceding
categories as additional features. Training uses out-of-fold probabilities to prevent label
leakage, which would make later models rely too heavily on earlier predictions.

Spark counts features and performs feature selection on a bounded sample of labelled documents.
Only that sample, restricted to the selected features, is collected to the driver for fitting.
Scoring requires no shuffle.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    pmod,
    posexplode,
    row_number,
    xxhash64,
)

from tablework.functions.names import column
from tablework.llm.documents import (
    bounded_sample,
    doc_id,
    select_id_and_text,
    configure_arrow_batch_size,
    text_or_empty,
)
from tablework.llm.kernels.arrays import offsets_of
from tablework.llm.kernels.linear import (
    Examples,
    build_dense_features,
    vectorize_texts,
    fit_logistic,
    extract_text_features,
)
from tablework.llm.kernels.texts import row_slices, split_batches
from tablework.workspace import Scratch

MAX_EXAMPLES = 20_000
FEATURES_PER_CATEGORY = 512
NUM_FOLDS = 5
# L1 penalty for a feature whose z-score equals _CHANCE_SCORE. Higher-scoring features are penalised less.
L1_PENALTY = 1.5

# The highest z-score expected by chance among many uninformative features.
_CHANCE_SCORE = 4.0
_COUNTING_BLOCK_BYTES = 1 << 21
_EXAMPLE_SCHEMA = (
    "fold long, labels array<long>, content long, words long, columns array<int>"
)


@dataclass(frozen=True)
class ToxicityChain:
    """A classifier chain with one weight vector per category, over `vocabulary` and the preceding categories."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    weights: tuple[np.ndarray, ...]

    def _predict(self, texts: pa.Array) -> np.ndarray:
        examples, word_counts = vectorize_texts(texts, self.vocabulary)
        for weights in self.weights:
            examples = examples.with_input(
                examples.probabilities(weights) * (word_counts > 0)
            )
        return examples.dense[:, -len(self.weights) :].ravel()

    def probabilities(self, text: Column) -> Column:
        """Return an array of category probabilities in chain order. Texts with no words get all zeros."""

        @arrow_udf("array<double>")
        def toxicity(texts: pa.Array) -> pa.Array:
            values = np.concatenate(
                [self._predict(texts[row_slice]) for row_slice in row_slices(texts)]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1, dtype=np.int32) * len(self.weights), values
            )

        return toxicity(text)


def _sample_labelled_docs(
    docs_df: DataFrame,
    labels_df: DataFrame,
    categories: Sequence[str],
    limit: int,
    folds: int,
) -> DataFrame:
    """Sample up to `limit` distinct texts with their `fold` and `labels` array (1, 0, or -1 if missing)."""
    label_cols = [f"label_{index}" for index in range(len(categories))]
    max_label_exprs = [F.max(name).alias(name) for name in label_cols]
    label_exprs = [
        coalesce((column(name).cast("double") >= 0.5).cast("long"), lit(-1))
        for name in categories
    ]
    doc_labels_df = (
        labels_df.select(doc_id(), *label_exprs)
        .toDF("doc_id", *label_cols)
        .groupBy("doc_id")
        .agg(*max_label_exprs)
    )
    eligible_df = doc_labels_df.filter(array_max(array(*label_cols)) >= 0).join(
        docs_df.select(doc_id()).distinct(), "doc_id"
    )
    sample_df = bounded_sample(eligible_df, limit, "doc_id")
    labelled_df = select_id_and_text(docs_df).join(broadcast(sample_df), "doc_id")
    # Deduplicate by id to stay within the limit, then by text so that duplicates never span folds.
    texts_df = labelled_df.groupBy("doc_id", *label_cols).agg(
        F.min("text").alias("text")
    )
    fold = pmod(xxhash64("text"), lit(folds)).alias("fold")
    return (
        texts_df.groupBy("text")
        .agg(*max_label_exprs)
        .select("text", fold, array(*label_cols).alias("labels"))
    )


def _training_masks(folds: int, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return two boolean masks indexed by row and model: training examples and positive training examples.

    Model `category * (folds + 1) + f` holds out fold f. The last model of each category trains on all folds.
    """
    labels = np.array(batch["labels"].to_pylist())[:, :, None]
    in_training_fold = (batch["fold"].to_numpy()[:, None] != np.arange(folds + 1))[
        :, None, :
    ]
    return np.stack(
        [in_training_fold & (labels >= 0), in_training_fold & (labels == 1)]
    ).reshape(2, len(labels), -1)


def _count_features(
    folds: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the texts containing each feature per `kind`, a row's `_training_masks` encoded as a bit string."""
    for batch in split_batches(batches, _COUNTING_BLOCK_BYTES):
        row_indices, features = extract_text_features(batch["text"])
        masks, mask_ids = np.unique(
            np.hstack(_training_masks(folds, batch)), axis=0, return_inverse=True
        )
        pairs, counts = np.unique(
            features * len(masks) + mask_ids[row_indices], return_counts=True
        )
        bit_strings = pa.array(["".join(map(str, mask.astype(int))) for mask in masks])
        yield pa.record_batch(
            {
                "feature": pairs // len(masks),
                "kind": bit_strings.take(pairs % len(masks)),
                "count": counts,
            }
        )


def _select_top_features(
    sample_df: DataFrame, positive_rates: np.ndarray, folds: int, limit: int
) -> pa.Table:
    """Select the `limit` features most overrepresented in each model's positive examples, ranked by z-score."""
    counts_df = sample_df.mapInArrow(
        partial(_count_features, folds), "feature long, kind string, count long"
    )
    sum_exprs = [
        expr(f"sum(if(substr(kind, {index + 1}, 1) = '1', count, 0))")
        for index in range(2 * len(positive_rates))
    ]
    totals_df = counts_df.groupBy("feature").agg(
        array(*sum_exprs).alias("tally"), F.sum("count").alias("texts")
    )
    candidates_df = totals_df.filter("texts > 1").select(
        "*", posexplode(lit(positive_rates.tolist())).alias("model", "share")
    )
    total_sql = "tally[model]"
    positive_sql = f"tally[model + {len(positive_rates)}]"
    scored_df = candidates_df.filter(
        f"{positive_sql} > greatest(1, {total_sql} * share)"
    ).selectExpr(
        "model",
        "feature",
        f"({positive_sql} - {total_sql} * share) / sqrt({total_sql} * share * (1 - share)) AS score",
    )
    rank = row_number().over(
        Window.partitionBy("model").orderBy(desc("score"), "feature")
    )
    return (
        scored_df.withColumn("rank", rank)
        .filter(col("rank") <= limit)
        .drop("rank")
        .toArrow()
    )


def _vectorize_batches(
    vocabulary: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        examples, word_counts = vectorize_texts(batch["text"], vocabulary)
        offsets = offsets_of(
            np.bincount(examples.rows, minlength=len(word_counts))
        ).astype(np.int32)
        feature_indices = pa.ListArray.from_arrays(
            offsets, examples.columns.astype(np.int32)
        )
        yield batch.drop_columns("text").append_column(
            "words", pa.array(word_counts)
        ).append_column("columns", feature_indices)


def train_chain(
    docs_df: DataFrame,
    labels_df: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    features_per_category: int = FEATURES_PER_CATEGORY,
    folds: int = NUM_FOLDS,
    penalty: float = L1_PENALTY,
) -> ToxicityChain:
    """Train a classifier chain on up to `max_examples` labelled documents, sampled by a hash of their ids.

    `labels_df` has `doc_id` and a 0/1 column for each of `categories`, which are chained in that order.
    A null label excludes a document from training for that category only. For duplicate ids or texts,
    a positive label takes precedence. A category with no positive examples always gets probability 0.
    """
    if folds < 2 or not categories:
        raise ValueError("a chain needs a category and at least two folds")
    configure_arrow_batch_size(docs_df.sparkSession)
    with Scratch(docs_df.sparkSession) as scratch:
        sample_df = scratch.stage(
            _sample_labelled_docs(docs_df, labels_df, categories, max_examples, folds)
        )
        label_table = sample_df.drop("text").toArrow()
        if not len(label_table):
            fallback_weights = tuple(
                _zero_probability_weights(0, index) for index in range(len(categories))
            )
            return ToxicityChain(
                tuple(categories), np.zeros(0, np.int64), fallback_weights
            )
        training_counts, positive_counts = _training_masks(folds, label_table).sum(
            axis=1
        )
        top_features = _select_top_features(
            sample_df,
            positive_counts / np.maximum(training_counts, 1),
            folds,
            features_per_category,
        )
        model_ids, features, scores = (
            values.to_numpy() for values in top_features.columns
        )
        vocabulary = np.unique(features)
        encoded_df = sample_df.withColumn("content", xxhash64("text")).mapInArrow(
            partial(_vectorize_batches, vocabulary), _EXAMPLE_SCHEMA
        )
        table = encoded_df.toArrow().sort_by("content")

    feature_indices = table["columns"].combine_chunks()
    examples = Examples(
        feature_indices.value_parent_indices().to_numpy(),
        feature_indices.flatten().to_numpy(),
        len(vocabulary),
        build_dense_features(table["words"].to_numpy()),
    )
    training_mask, positive_mask = _training_masks(folds, table)
    fold_ids = table["fold"].to_numpy()
    chain_weights = []

    def fit_model(model_id: int) -> np.ndarray:
        if not positive_mask[:, model_id].any():
            return _zero_probability_weights(len(vocabulary), model_id // (folds + 1))
        feature_mask = model_ids == model_id
        penalties = np.full(len(vocabulary), np.inf)
        penalties[np.searchsorted(vocabulary, features[feature_mask])] = (
            penalty * (_CHANCE_SCORE / scores[feature_mask]) ** 3
        )
        return fit_logistic(
            examples, positive_mask[:, model_id], training_mask[:, model_id], penalties
        )

    for model_offset in range(0, training_mask.shape[1], folds + 1):
        chain_weights.append(fit_model(model_offset + folds))
        if len(chain_weights) < len(categories):
            out_of_fold_probs = sum(
                examples.probabilities(fit_model(model_offset + fold))
                * (fold_ids == fold)
                for fold in range(folds)
            )
            examples = examples.with_input(out_of_fold_probs)
    return ToxicityChain(tuple(categories), vocabulary, tuple(chain_weights))


def _zero_probability_weights(
    num_features: int, num_preceding_categories: int
) -> np.ndarray:
    """Return intercept-only weights that predict a probability of effectively 0."""
    return np.concatenate(
        [np.zeros(num_features), [-100, 0], np.zeros(num_preceding_categories)]
    )


def score_toxicity(docs_df: DataFrame, chain: ToxicityChain) -> DataFrame:
    """Add a `<category>_probability` column for each category. Null and empty texts score 0."""
    configure_arrow_batch_size(docs_df.sparkSession)
    probabilities = chain.probabilities(text_or_empty())
    return docs_df.withColumns(
        {
            f"{name}_probability": probabilities[index]
            for index, name in enumerate(chain.categories)
        }
    )


def drop_toxic(
    docs_df: DataFrame,
    chain: ToxicityChain,
    reject_categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Keep only the rows whose probability is below `threshold` for every category in `reject_categories`."""
    configure_arrow_batch_size(docs_df.sparkSession)
    probabilities = chain.probabilities(text_or_empty())
    max_probability = array_max(
        array(
            lit(0.0),
            *(
                probabilities[chain.categories.index(name)]
                for name in reject_categories
            ),
        )
    )
    return docs_df.filter(max_probability < threshold)
