"""Exact substring deduplication across documents, using a distributed sparse suffix array.

1. Sample the suffixes to choose splitters that range-partition them into equally sized buckets.
2. Each task partitions its suffixes by their leading bytes and packs them into one row per bucket.
3. Sort each bucket with multikey quicksort and compare adjacent suffixes.
4. Suffixes that share a prefix with a splitter may have matches in the next bucket, so an aggregation
   compares their windows across the boundary. This also handles passages that fill many buckets.

Comparisons use bytes rather than hashes, so the result is exact.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    size,
    struct,
    when,
    xxhash64,
)

from tablework.llm.documents import (
    join_results,
    doc_id,
    group_round_robin,
    temp_column_name,
    configure_arrow_batch_size,
    text_or_empty,
)
from tablework.llm.kernels.arrays import group_indices_by_target, pack, unpack
from tablework.llm.kernels.suffixes import SuffixLayout, Suffixes, compare_bucket
from tablework.llm.kernels.texts import to_text_block, split_batches
from tablework.llm.spans import (
    EMPTY_SPANS_SQL,
    total_span_length,
    merge_spans,
    replace_spans,
)
from tablework.operators.joins import join_lookup
from tablework.operators.ordering import with_offsets
from tablework.workspace import Scratch, stage

MIN_REPEAT_BYTES = 50
# A bucket of this many suffixes takes about 130 MB to sort.
BUCKET_SUFFIXES = 400_000
# Limits each splitter broadcast, here to 80 MB. Additional buckets require additional scans of the
# texts. Packed suffixes are twice the size of their texts, but each scan only stores its own buckets.
BUCKETS_PER_SCAN = 1_000_000

_SAMPLES_PER_BUCKET = 100
_BUFFER_BYTES = 1 << 26
_PACKING_LEVEL = 6
_PACKED_SCHEMA = (
    "bucket int, keys binary, docs binary, variants binary, positions binary"
)
_MATCH_SCHEMA = "doc long, variant long, start int, end int, window binary"


def _iter_suffixes(
    layout: SuffixLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[Suffixes]:
    for batch in split_batches(batches):
        yield from layout.suffixes(
            to_text_block(batch["text"]),
            batch["doc"].to_numpy(),
            batch["variant"].to_numpy(),
        )


def _sample_suffix_keys(
    layout: SuffixLayout, one_in: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    salt, keys = TaskContext.get().partitionId(), []
    for suffixes in _iter_suffixes(layout, batches):
        keys += (
            suffixes.take(np.flatnonzero(suffixes.lots(salt) % one_in == 0))
            .sort_keys(salt)
            .tolist()
        )
    yield pa.record_batch({"key": pa.array(keys, pa.binary())})


def _partition_suffixes(
    layout: SuffixLayout,
    splitters: Broadcast,
    limit: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield rows of packed suffixes for the first `limit` buckets. Bucket i starts at splitter i."""
    salt, metadata_chunks, bucket_id_chunks, n_buffered = (
        TaskContext.get().partitionId(),
        [],
        [],
        0,
    )
    keys = np.empty(
        (max(_BUFFER_BYTES // layout.width, layout.TILE), layout.width), np.uint8
    )

    def flush() -> Iterator[pa.RecordBatch]:
        buffered = Suffixes(
            keys[:n_buffered], *map(np.concatenate, zip(*metadata_chunks))
        )
        for bucket_id, indices in group_indices_by_target(
            np.concatenate(bucket_id_chunks)
        ):
            bucket = buffered.take(indices)
            columns = bucket._replace(docs=np.diff(bucket.docs, prepend=0))._asdict()
            yield pa.record_batch(
                {"bucket": np.int32([bucket_id])}
                | {name: [pack(data, _PACKING_LEVEL)] for name, data in columns.items()}
            )

    for suffixes in _iter_suffixes(layout, batches):
        bucket_ids = (
            np.searchsorted(splitters.value, suffixes.sort_keys(salt), "right") - 1
        )
        selected = np.flatnonzero((bucket_ids >= 0) & (bucket_ids < limit))
        if n_buffered + len(selected) > len(keys):
            yield from flush()
            metadata_chunks, bucket_id_chunks, n_buffered = [], [], 0
        keys[n_buffered : n_buffered + len(selected)], *metadata = suffixes.take(
            selected
        )
        metadata_chunks.append(metadata)
        bucket_id_chunks.append(bucket_ids[selected])
        n_buffered += len(selected)
    if n_buffered:
        yield from flush()


def _find_bucket_repeats(
    layout: SuffixLayout, splitters: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    packed = pa.Table.from_batches(batches).to_pydict()
    bucket = Suffixes(
        np.concatenate(
            [unpack(chunk, np.uint8) for chunk in packed.pop("keys")]
        ).reshape(-1, layout.width),
        np.concatenate([unpack(chunk, np.int64).cumsum() for chunk in packed["docs"]]),
        np.concatenate([unpack(chunk, np.int64) for chunk in packed["variants"]]),
        np.concatenate([unpack(chunk, np.int32) for chunk in packed["positions"]]),
    )
    bounds = splitters.view(np.uint8).reshape(len(splitters), -1)
    for indices, starts, ends, windows in compare_bucket(layout, bucket, bounds):
        window = (
            pa.nulls(len(indices), pa.binary())
            if windows is None
            else pa.array(map(bytes, windows), pa.binary())
        )
        yield pa.record_batch(
            {
                "doc": bucket.docs[indices],
                "variant": bucket.variants[indices],
                "start": starts,
                "end": ends,
                "window": window,
            }
        )


def _scan_for_repeats(
    texts: DataFrame, layout: SuffixLayout, splitters: Broadcast, n_buckets: int
) -> DataFrame:
    def process_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from _find_bucket_repeats(
            layout, splitters.value[key[0].as_py() :][:2], batches
        )

    packed_suffixes = texts.mapInArrow(
        partial(_partition_suffixes, layout, splitters, n_buckets), _PACKED_SCHEMA
    )
    return group_round_robin(packed_suffixes, "bucket", n_buckets).applyInArrow(
        process_bucket, _MATCH_SCHEMA
    )


def _select_scan_splitters(
    layout: SuffixLayout, keys: list[bytes], is_first_scan: bool, n_buckets: int
) -> np.ndarray:
    """Return the splitters that start this scan's buckets, plus the next scan's first splitter, if any.

    The salted tie-breakers in the sort keys depend on input partitioning, which may change between scans.
    They are stripped from the boundary splitters so that equal suffixes always belong to the same scan.
    """
    keys = sorted([b""] * is_first_scan + keys)
    keys[0] = keys[0][: layout.width]
    if len(keys) > n_buckets:
        keys = [min(key, keys[-1][: layout.width]) for key in keys]
    return np.array(keys, f"S{layout.width + 8}")


def _find_repeated_spans(
    texts: DataFrame, layout: SuffixLayout, bucket_suffixes: int, buckets_per_scan: int
) -> DataFrame:
    """Return a staged DataFrame of `spans` for each (`doc`, `variant`) that contains repeats."""
    spark = texts.sparkSession
    configure_arrow_batch_size(spark)
    one_in = max(1, bucket_suffixes // _SAMPLES_PER_BUCKET)
    with Scratch(spark) as scratch:
        sample = with_offsets(
            scratch.stage(
                texts.mapInArrow(
                    partial(_sample_suffix_keys, layout, one_in), "key binary"
                )
            ),
            ["key"],
        )
        step = bucket_suffixes // one_in
        splitters = sample.filter(f"row_offset > 0 AND row_offset % {step} = 0")
        n_buckets = splitters.count() + 1
        scan_results = []
        for first_bucket in range(0, n_buckets, buckets_per_scan):
            scan_splitters = splitters.filter(
                col("row_offset").between(
                    first_bucket * step, (first_bucket + buckets_per_scan) * step
                )
            )
            bounds = _select_scan_splitters(
                layout,
                scan_splitters.toArrow()["key"].to_pylist(),
                first_bucket == 0,
                buckets_per_scan,
            )
            broadcast_bounds = spark.sparkContext.broadcast(bounds)
            scan_results.append(
                scratch.stage(
                    _scan_for_repeats(
                        texts,
                        layout,
                        broadcast_bounds,
                        min(buckets_per_scan, n_buckets - first_bucket),
                    )
                )
            )
            broadcast_bounds.destroy()

        matches = reduce(lambda left, right: left.union(right), scan_results)
        boundary_candidates = matches.filter("window IS NOT NULL")
        doc_bounds = boundary_candidates.groupBy("window").agg(
            F.min("doc").alias("earliest"), F.max("doc").alias("latest")
        )
        boundary_matches = join_lookup(
            boundary_candidates,
            doc_bounds.filter("earliest < latest"),
            "window",
            "inner",
        ).filter("doc > earliest")
        ranges = matches.filter("window IS NULL").unionByName(
            boundary_matches.select(matches.columns)
        )
        return stage(merge_spans(ranges, "doc", "variant"))


def _doc_order_key() -> Column:
    return coalesce(doc_id(), lit(np.iinfo(np.int64).max)).alias("doc")


def _with_repeated_spans(
    docs: DataFrame,
    name: str,
    min_bytes: int = MIN_REPEAT_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
    buckets_per_scan: int = BUCKETS_PER_SCAN,
) -> DataFrame:
    if min(min_bytes, bucket_suffixes, buckets_per_scan) < 1:
        raise ValueError("lengths and sizes must be positive")
    # Suffixes only need a text hash to disambiguate duplicate ids. The rest use 0, which compresses away.
    duplicate_ids = docs.groupBy(_doc_order_key()).count().filter("count > 1")
    id_count_column = temp_column_name()
    marked = join_results(
        docs, stage(duplicate_ids).toDF("key", id_count_column), _doc_order_key()
    )
    variant = (
        when(col(id_count_column).isNull(), 0)
        .otherwise(xxhash64(text_or_empty()))
        .alias("variant")
    )

    texts = marked.select(_doc_order_key(), variant, text_or_empty())
    spans = _find_repeated_spans(
        texts, SuffixLayout(min_bytes), bucket_suffixes, buckets_per_scan
    )
    keyed_spans = spans.select(
        struct("doc", "variant").alias("key"), col("spans").alias(name)
    )
    joined = join_results(marked, keyed_spans, struct(_doc_order_key(), variant)).drop(
        id_count_column
    )
    return joined.withColumn(name, coalesce(name, expr(EMPTY_SPANS_SQL)))


def mark_repeats(docs: DataFrame, **options) -> DataFrame:
    """Add `repeated_spans`, `n_removed` (their total length) and `kept` (the remaining UTF-8 bytes).

    A byte is repeated if it is part of a substring of `min_bytes` (default 50) bytes that also occurs
    in a document with a lower `doc_id`. Matching uses the original input. Repeats within a document
    or between rows with the same id are kept. Null, empty and short texts have no spans. The options
    `bucket_suffixes` and `buckets_per_scan` limit memory use and do not affect the result.
    """
    spans = col("repeated_spans")
    remaining_bytes = replace_spans(text_or_empty().cast("binary"), spans).cast(
        "binary"
    )
    return _with_repeated_spans(docs, "repeated_spans", **options).withColumns(
        {"n_removed": total_span_length(spans), "kept": remaining_bytes}
    )


def remove_repeats(docs: DataFrame, **options) -> DataFrame:
    """Remove the spans found by `mark_repeats` from `text`, keeping all rows. Partial characters become U+FFFD."""
    spans_column = temp_column_name()
    deduplicated_text = make_valid_utf8(
        replace_spans(col("text").cast("binary"), col(spans_column))
    )
    marked = _with_repeated_spans(docs, spans_column, **options)
    return marked.withColumn(
        "text", when(size(spans_column) > 0, deduplicated_text).otherwise(col("text"))
    ).drop(spans_column)
