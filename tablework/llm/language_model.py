"""An interpolated modified Kneser-Ney word model, trained in Spark and memory-mapped for scoring.

Tasks count the n-grams in their texts and shuffle the packed counts to shards. Each shard's task derives
the lower orders and writes a sorted hash array to the shared folder. A second, much smaller shuffle
aggregates the counts that span shards: unigrams, and contexts that end in a frequent word.
No n-grams are pruned. Scoring needs no shuffle, and the model is never collected on a single machine.
"""

import json
import math
import posixpath
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tablework import folders
from tablework.llm.documents import (
    group_round_robin,
    temp_column_name,
    configure_arrow_batch_size,
    text_or_empty,
)
from tablework.llm.kernels import ngrams
from tablework.llm.kernels.arrays import (
    group_indices_by_target,
    offsets_of,
    pack,
    argsort_high_bits,
    segment_sums,
    unpack,
)
from tablework.llm.kernels.hash_arrays import HashArrays, write_shard
from tablework.llm.kernels.ngrams import SLOTS, Sharding, token_windows
from tablework.llm.kernels.texts import row_slices, split_batches
from tablework.workspace import Scratch

ORDER = 3
# Counting a shard of this many tokens uses about 150 MB.
SHARD_TOKENS = 800_000
# Number of scans over the texts. Each counts a fraction of the shards and uses that fraction of the shuffle space.
SCANS = 3
BASELINE_SMOOTHING = 0.1

# The sample is only used to size and balance the shards.
_SAMPLE_FRACTION = 0.05
_BUFFER_NGRAMS = 1_000_000
_SCORING_BYTES = 5 << 20
_TOTAL_FIELDS = tuple(ngrams.tally(np.zeros(0), np.zeros(0)))
_PACKED_FIELDS = {"shard": pa.int32(), "hashes": pa.binary(), "counts": pa.binary()}
# A row holds either packed counts for a shard, or one shard's totals for n-grams of a given `length`.
_MESSAGE_SCHEMA = pa.schema(
    _PACKED_FIELDS | {name: pa.int64() for name in ("length", *_TOTAL_FIELDS)}
)
_MESSAGE_DDL = "shard int, hashes binary, counts binary, " + ", ".join(
    f"{name} long" for name in _MESSAGE_SCHEMA.names[3:]
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model's location, sharding and per-order totals, starting with unigrams."""

    url: str
    sharding: Sharding
    totals: list[dict[str, int]]

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LanguageModel":
        """Load a model written by a completed `train_language_model` run."""
        metadata = json.loads(folders.read_text(spark, f"{model_dir}/model.json"))
        sharding = Sharding(metadata["shards"], np.array(metadata["salts"], np.uint32))
        return cls(
            f"{folders.qualify_path(spark, model_dir)}/{metadata['arrays']}",
            sharding,
            metadata["totals"],
        )


def _pack_messages(
    shards: np.ndarray, get_payload: Callable[[np.ndarray], tuple]
) -> Iterator[pa.RecordBatch]:
    messages = [
        dict(zip(_PACKED_FIELDS, (shard, *map(pack, get_payload(rows)))))
        for shard, rows in group_indices_by_target(shards)
    ]
    yield pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)


def _unpack_messages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for hashes, counts in zip(
            batch["hashes"].drop_null(), batch["counts"].drop_null()
        ):
            yield unpack(hashes.as_py(), np.uint64), unpack(counts.as_py(), np.int64)


def _build_totals_batch(
    length: int, adjusted_counts: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [{"length": length} | ngrams.tally(adjusted_counts, counts)], _MESSAGE_SCHEMA
    )


def _count_slot_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    token_counts = np.zeros(SLOTS, np.int64)
    for batch in split_batches(batches):
        token_counts += np.bincount(
            ngrams.assign_slots(token_windows(batch["text"], 2)[0][0]), minlength=SLOTS
        )
    yield pa.record_batch(
        {"slot": np.flatnonzero(token_counts), "tokens": token_counts[token_counts > 0]}
    )


def _plan_shards(texts: DataFrame, shard_tokens: int) -> Sharding:
    """Estimate the shard count, and salt frequent words so that none fills more than half a shard."""
    slot_counts = texts.sample(_SAMPLE_FRACTION, seed=1).mapInArrow(
        _count_slot_tokens, "slot long, tokens long"
    )
    slots, sums = slot_counts.groupBy("slot").sum("tokens").toArrow().columns
    slot_loads = (
        np.bincount(slots.to_numpy(), sums.to_numpy(), SLOTS)
        / _SAMPLE_FRACTION
        / shard_tokens
    )
    return Sharding(
        max(1, math.ceil(slot_loads.sum())),
        np.ceil(2 * slot_loads).clip(min=1).astype(np.uint32),
    )


def _count_windows(
    order: int, sharding: Sharding, shards: range, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct token windows assigned to `shards`, with their counts."""
    buffer = []

    def flush() -> Iterator[pa.RecordBatch]:
        windows, counts = ngrams.merge_ngrams(buffer)

        def take_sorted_by_word(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            rows = rows[argsort_high_bits(windows[-2, rows])]
            return windows.take(rows, axis=1), counts[rows]

        return _pack_messages(sharding.of_ngrams(windows), take_sorted_by_word)

    for batch in split_batches(batches):
        windows, _ = token_windows(batch["text"], order)
        shard_ids = sharding.of_ngrams(windows)
        selected = np.flatnonzero(
            (shard_ids >= shards.start) & (shard_ids < shards.stop)
        )
        buffer.append((windows.take(selected, axis=1), np.ones(len(selected), np.int8)))
        if sum(len(counts) for _, counts in buffer) >= _BUFFER_NGRAMS:
            yield from flush()
    if buffer:
        yield from flush()


def _write_ngram_shard(
    url: str,
    order: int,
    sharding: Sharding,
    shard: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer = [(np.zeros((order, 0), np.uint64), np.zeros(0, np.int64))]
    parts = []
    num_unmerged = 0
    for hashes, counts in _unpack_messages(batches):
        buffer.append((hashes.reshape(order, -1), counts))
        num_unmerged += len(counts)
        if num_unmerged > _BUFFER_NGRAMS + len(buffer[0][1]):
            buffer = [ngrams.merge_ngrams(buffer)]
            num_unmerged = 0

    for windows, adjusted_counts, counts in ngrams.adjusted_counts(
        *ngrams.merge_ngrams(buffer)
    ):
        if len(windows) == 1:
            hashes, rows = windows[0], np.column_stack([adjusted_counts, counts])
            shard_ids = sharding.of_words(hashes)
        else:
            yield _build_totals_batch(len(windows), adjusted_counts, counts)
            hashes, rows, is_partial = ngrams.context_rows(
                windows, adjusted_counts, sharding.is_spread(windows[-2])
            )
            parts += [
                (ngrams.ngram_hashes(windows), adjusted_counts[:, None]),
                (hashes[~is_partial], rows[~is_partial]),
            ]
            hashes, rows = hashes[is_partial], rows[is_partial]
            shard_ids = sharding.of_spread_contexts(hashes)
        yield from _pack_messages(
            shard_ids, lambda indices: (hashes[indices], rows[indices])
        )
    write_shard(url, shard, parts)


def _write_summed_shard(
    url: str, sharding: Sharding, shard: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = []
    if messages := list(_unpack_messages(batches)):
        hashes, rows = map(np.concatenate, zip(*messages))
        unique_indices, rows, _ = ngrams.sum_by_hash(
            hashes, rows.reshape(len(hashes), -1)
        )
        parts.append((hashes[unique_indices], rows))
        if shard < 2 * sharding.size:
            yield _build_totals_batch(1, *rows.T)
    write_shard(url, shard, parts)


def _apply_per_shard(
    messages: DataFrame, shards: range, write_fn: Callable
) -> DataFrame:
    """Call `write_fn` with the messages for each of `shards`, including shards that have no messages."""

    def write_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from write_fn(key[0].as_py(), batches)

    all_shards = messages.sparkSession.range(
        shards.start, shards.stop, numPartitions=1
    ).selectExpr("int(id) AS shard")
    padded_messages = messages.select(*_PACKED_FIELDS).unionByName(
        all_shards, allowMissingColumns=True
    )
    return group_round_robin(padded_messages, "shard", len(shards)).applyInArrow(
        write_group, _MESSAGE_DDL
    )


def train_language_model(
    docs: DataFrame,
    model_dir: str,
    order: int = ORDER,
    shard_tokens: int = SHARD_TOKENS,
    scans: int = SCANS,
) -> LanguageModel:
    """Train a model of the given `order` on all texts and write it to `model_dir` on shared storage.

    Texts are split on ASCII whitespace, ASCII letters are lowercased, and an end-of-text token is
    appended, so a null or empty text is one token. Duplicate rows are each counted. An empty table
    produces a model that assigns every text probability 1. `shard_tokens` and `scans` do not affect
    the model. Raises `FileExistsError` if `model_dir` already contains a model.
    """
    if order < 2:
        raise ValueError("a Kneser-Ney model has an order of 2 or more")
    spark = docs.sparkSession
    texts = docs.select(text_or_empty())
    arrays_dir = f"arrays{temp_column_name()}"
    if folders.exists(spark, f"{model_dir}/model.json"):
        raise FileExistsError(f"{model_dir} already holds a model")
    configure_arrow_batch_size(spark)
    url = f"{folders.qualify_path(spark, model_dir)}/{arrays_dir}"
    sharding = _plan_shards(texts, shard_tokens)

    with Scratch(spark) as scratch:
        shards_per_scan = math.ceil(sharding.size / scans)
        staged = []
        for start in range(0, sharding.size, shards_per_scan):
            shards = range(sharding.size)[start : start + shards_per_scan]
            counts = texts.mapInArrow(
                partial(_count_windows, order, sharding, shards), _MESSAGE_DDL
            )
            staged.append(
                scratch.stage(
                    _apply_per_shard(
                        counts,
                        shards,
                        partial(_write_ngram_shard, url, order, sharding),
                    )
                )
            )
        messages = reduce(lambda acc, df: acc.union(df), staged)
        unigram_totals = _apply_per_shard(
            messages.filter("shard IS NOT NULL"),
            range(sharding.size, 3 * sharding.size),
            partial(_write_summed_shard, url, sharding),
        )
        shard_totals = messages.union(scratch.stage(unigram_totals)).filter(
            "length IS NOT NULL"
        )
        sums = {
            length: values
            for length, *values in shard_totals.groupBy("length")
            .sum(*_TOTAL_FIELDS)
            .collect()
        }

    totals = [
        dict(zip(_TOTAL_FIELDS, sums.get(length, [0] * len(_TOTAL_FIELDS))))
        for length in range(1, order + 1)
    ]
    metadata = {
        "arrays": arrays_dir,
        "shards": sharding.size,
        "totals": totals,
        "salts": sharding.salts.tolist(),
    }
    folders.create_text_file(spark, f"{model_dir}/model.json", json.dumps(metadata))
    return LanguageModel(url, sharding, totals)


def _score_texts(
    sharding: Sharding,
    totals: list[dict[str, int]],
    arrays: HashArrays,
    texts: pa.Array,
) -> pa.StructArray:
    windows, tokens_per_text = token_windows(texts, len(totals))
    probabilities, counts = ngrams.token_probabilities(
        windows, arrays, sharding, totals
    )
    unigrams = totals[0]
    starts = offsets_of(tokens_per_text)[:-1]
    baseline = (counts + BASELINE_SMOOTHING) / (
        unigrams["tokens"] + BASELINE_SMOOTHING * (unigrams["distinct"] + 1)
    )
    scores = [
        np.add.reduceat(np.log10(values), starts)
        for values in (baseline, probabilities)
    ]
    names = ["n_tokens", "n_known", "base_score", "score"]
    return pa.StructArray.from_arrays(
        [tokens_per_text, segment_sums(counts > 0, tokens_per_text), *scores], names
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the columns `n_tokens`, `n_known`, `score`, `perplexity` and `base_score`.

    `score` is the log10 probability of the text, including its end-of-text token. `base_score` is the
    same under a unigram model with additive smoothing. Both are finite, even for out-of-vocabulary
    words. A null or empty text is scored as just the end-of-text token.

    A model on a mounted file system is memory-mapped in place. For any other storage, Spark first
    copies the model to each executor.
    """
    configure_arrow_batch_size(docs.sparkSession)
    # Capture only the model's fields in the closure: its class uses modules that executors may lack.
    url = model.url
    score_fn = partial(_score_texts, model.sharding, model.totals)
    sc = docs.sparkSession.sparkContext
    is_mounted = url.startswith("file:")
    if not is_mounted:
        sc.addFile(url, recursive=True)
    # A broadcast value persists across tasks, so each worker can reuse its memory-mapped pages.
    worker_cache = sc.broadcast({})

    @arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_url = (
            url if is_mounted else f"file:{SparkFiles.get(posixpath.basename(url))}"
        )
        arrays = worker_cache.value.setdefault("arrays", HashArrays(local_url))
        for texts in batches:
            yield pa.concat_arrays(
                [
                    score_fn(arrays, texts[rows])
                    for rows in row_slices(texts, _SCORING_BYTES)
                ]
            )

    scores = score_udf(text_or_empty())
    score_columns = {
        name: scores[name] for name in ("n_tokens", "n_known", "base_score", "score")
    }
    return docs.withColumns(
        score_columns
        | {"perplexity": F.pow(10.0, -scores["score"] / scores["n_tokens"])}
    )
