"""Exact map-side token counting with a two-tier lookup of pre-token lengths.

The first scan finds the corpus's frequent pre-tokens and broadcasts their lengths in tokens as a
compact hash table. The second scan sums the lengths per document, encoding lookup misses through
the worker's cache. Neither scan shuffles by pre-token: the first shuffles one fixed-size summary
row per task, and the second needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tablework.llm.documents import text_or_empty
from tablework.llm.kernels.arrays import (
    argsort_hashes,
    pack,
    find_runs,
    segment_sums,
    unpack,
)
from tablework.llm.kernels.pieces import HashTable, PieceCache
from tablework.llm.kernels.texts import (
    to_text_block,
    hash_spans,
    row_slices,
    split_batches,
    spans_to_strings,
)
from tablework.llm.tokenizing import CACHE_ENTRIES, BroadcastTokenizer
from tablework.tasks.files import iter_rows

TABLE_ENTRIES = 1 << 16
_MAX_TABLE_LENGTH = np.iinfo(np.uint8).max
_SUMMARY_BLOCK_BYTES = 5 << 20
# Number of tasks that merge the summaries, which limits the data collected to the driver.
_POOLS = 16


def _top_k_hashes(
    hashes: np.ndarray, counts: np.ndarray, entries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first-occurrence indices (ascending) and total counts of the `entries` most frequent hashes."""
    order = argsort_hashes(hashes)
    run_starts, _ = find_runs(hashes[order])
    totals = np.add.reduceat(counts[order], run_starts)
    top_k = np.argsort(totals)[-entries:]
    top_k = top_k[np.argsort(order[run_starts[top_k]])]
    return order[run_starts[top_k]], totals[top_k]


def _summarise_partition(
    tokenizer: BroadcastTokenizer, entries: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row with the hashes, counts and lengths of a partition's approximate top `entries` pre-tokens."""
    encoder = tokenizer.worker_cache().encoder
    hashes = np.zeros(0, np.uint64)
    counts = np.zeros(0, np.uint64)
    pieces = pa.array([], pa.large_string())
    for batch in split_batches(batches, _SUMMARY_BLOCK_BYTES):
        block = to_text_block(batch["text"])
        starts, sizes, _ = encoder.cut(block)
        hashes = np.concatenate([hashes, hash_spans(block.data, starts, sizes)])
        indices, counts = _top_k_hashes(
            hashes, np.concatenate([counts, np.ones(len(sizes), np.uint64)]), entries
        )
        existing_indices = indices[indices < len(pieces)]
        new_indices = indices[indices >= len(pieces)] - len(pieces)
        pieces = pa.concat_arrays(
            [
                pieces.take(existing_indices),
                spans_to_strings(block.data, starts[new_indices], sizes[new_indices]),
            ]
        )
        hashes = hashes[indices]
    lengths = encoder.encode(pieces)[1].astype(np.uint64)
    yield pa.record_batch(
        {
            "summary": [
                pack(
                    np.stack([hashes, counts, lengths])[:, lengths <= _MAX_TABLE_LENGTH]
                )
            ]
        }
    )


def _merge_summaries(entries: int, batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    merged = np.zeros((3, 0), np.uint64)
    for (summary,) in iter_rows(batches):
        merged = np.hstack([merged, unpack(summary, np.uint64).reshape(3, -1)])
        indices, counts = _top_k_hashes(merged[0], merged[1], entries)
        merged = np.stack([merged[0, indices], counts, merged[2, indices]])
    return merged


def _build_token_count_table(
    docs: DataFrame, tokenizer: BroadcastTokenizer, entries: int
) -> HashTable:
    """Build a lookup table of token counts for at most `entries` frequent pre-tokens."""

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"summary": [pack(_merge_summaries(entries, batches))]})

    summaries = docs.select(text_or_empty()).mapInArrow(
        partial(_summarise_partition, tokenizer, entries), "summary binary"
    )
    merged_summaries = summaries.repartition(_POOLS).mapInArrow(
        merge_partition, summaries.schema
    )
    hashes, _, lengths = _merge_summaries(
        entries, merged_summaries.toArrow().to_batches()
    )
    table = HashTable.empty(entries, np.uint8)
    table.add(hashes, lengths)
    return table


def _count(table: HashTable, cache: PieceCache, texts: pa.Array) -> np.ndarray:
    block = to_text_block(texts)
    starts, sizes, pieces_per_text = cache.encoder.cut(block)
    hashes = hash_spans(block.data, starts, sizes)
    lengths, misses = table.find(hashes)
    lengths = lengths.astype(np.int64)
    lengths[misses] = cache.encode(
        block.data, starts[misses], sizes[misses], hashes[misses]
    )[1]
    return segment_sums(lengths, pieces_per_text)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = TABLE_ENTRIES,
    cache_entries: int = CACHE_ENTRIES,
) -> DataFrame:
    """Add `n_tokens`, matching the tokenizer library's count without BOS, EOS or padding tokens.

    Each row is counted independently, including duplicates. Null and empty texts have 0 tokens, and
    malformed UTF-8 is treated as U+FFFD. `table_entries` and `cache_entries` limit the size of the
    broadcast table and each worker's cache; they affect performance but not the counts.
    """
    spark = docs.sparkSession
    tokenizer = BroadcastTokenizer(spark, tokenizer_path, cache_entries)
    lookup_table = _build_token_count_table(docs, tokenizer, table_entries)
    broadcast_table = spark.sparkContext.broadcast(
        (lookup_table.keys, lookup_table.values)
    )

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        table = HashTable(*broadcast_table.value)
        cache = tokenizer.worker_cache()
        return pa.array(
            np.concatenate(
                [
                    _count(table, cache, texts[row_slice])
                    for row_slice in row_slices(texts)
                ]
            )
        )

    return docs.withColumn("n_tokens", token_count(text_or_empty()))
