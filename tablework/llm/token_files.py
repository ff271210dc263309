"""Read and write a corpus as flat files of token ids that a trainer can memory-map.

Documents are range-partitioned by id, and each task writes one shard of three files:

- `<shard>.bin`: the token ids, as little-endian uint16, or uint32 for larger vocabularies
- `<shard>.idx`: the uint64 token offset of each document's start, followed by the final end offset
- `<shard>.docs`: the `doc_id`s, as an Arrow stream

The Parquet table `manifest` lists the shards. Its `base` column, a prefix sum of shard sizes, converts
shard offsets to global corpus offsets. The manifest is written last and lists only files from task
attempts that Spark accepted, so orphaned files from lost executors are never read.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    lit,
    spark_partition_id,
    xxhash64,
)

from tablework.folders import exists, qualify_path
from tablework.llm.documents import select_id_and_text
from tablework.llm.kernels.arrays import offsets_of, find_runs, segment_sums
from tablework.llm.kernels.files import map_file, open_mapped
from tablework.llm.kernels.pieces import PieceCache
from tablework.llm.kernels.texts import to_text_block, hash_spans, split_batches
from tablework.llm.tokenizing import BroadcastTokenizer
from tablework.session import get_shuffle_partitions
from tablework.tasks.files import OutputFolder, iter_rows

_MANIFEST_SCHEMA = "part long, shard string, id_bytes long, n_docs long, n_tokens long"
_DOC_ID_SCHEMA = pa.schema({"doc_id": pa.int64()})
_IDS_PER_BATCH = 1 << 20


def _encode(
    cache: PieceCache, texts: pa.Array, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode the texts, appending `end_id` to each. Return the flat token ids and the token count per text."""
    block = to_text_block(texts)
    starts, sizes, pieces_per_text = cache.encoder.cut(block)
    ids, lengths = cache.encode(
        block.data, starts, sizes, hash_spans(block.data, starts, sizes)
    )
    counts = segment_sums(lengths, pieces_per_text)
    return np.insert(ids, np.cumsum(counts), end_id), counts + 1


def _write_shard(
    url: str,
    tokenizer: BroadcastTokenizer,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    shard = f"{partition_id:06}-{uuid.uuid4().hex[:12]}"
    id_bytes = 2 if max(tokenizer.id_count - 1, end_id) < 1 << 16 else 4
    folder = OutputFolder(url)
    cache = tokenizer.worker_cache()
    n_docs = 0
    n_tokens = 0
    with (
        folder.create(f"{shard}.bin") as id_file,
        folder.create(f"{shard}.idx") as offset_file,
        folder.create(f"{shard}.docs") as doc_file,
        pa.ipc.new_stream(doc_file, _DOC_ID_SCHEMA) as doc_id_writer,
    ):
        offset_file.write(bytes(8))
        for batch in split_batches(chain([first_batch], batches)):
            ids, counts = _encode(cache, batch["text"], end_id)
            id_file.write(ids.astype(f"<u{id_bytes}"))
            offset_file.write((n_tokens + np.cumsum(counts)).astype("<u8"))
            doc_id_writer.write(pa.record_batch([batch["doc_id"]], _DOC_ID_SCHEMA))
            n_docs, n_tokens = n_docs + len(counts), n_tokens + len(ids)
    yield pa.RecordBatch.from_pylist(
        [
            {
                "part": partition_id,
                "shard": shard,
                "id_bytes": id_bytes,
                "n_docs": n_docs,
                "n_tokens": n_tokens,
            }
        ]
    )


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int
) -> DataFrame:
    """Write each document's token ids followed by `end_id`, in ascending `doc_id` order, and return the manifest.

    Null and empty texts produce only `end_id`, and malformed UTF-8 is encoded as U+FFFD. Duplicate
    rows are preserved, and rows with the same id are ordered by a hash of their text. Null ids sort
    last. Empty input produces an empty manifest. Raises `FileExistsError` if the folder already
    contains a manifest.
    """
    spark = docs.sparkSession
    if not 0 <= end_id < 1 << 32:
        raise ValueError("the end id must be an unsigned 32-bit integer")
    url = qualify_path(spark, folder)
    if exists(spark, f"{url}/manifest"):
        raise FileExistsError(f"{folder} already holds token files")
    write_partition = partial(
        _write_shard, url, BroadcastTokenizer(spark, tokenizer_path), end_id
    )

    # The input partition id is only a tie-breaker, so that large groups of duplicate rows can span shards.
    texts = select_id_and_text(docs).withColumns(
        {"content": xxhash64("text"), "origin": spark_partition_id()}
    )
    sort_keys = [asc_nulls_last("doc_id"), "content", "origin"]
    shards = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shards.withColumn(
        "base", coalesce(F.sum("n_tokens").over(preceding_window), lit(0))
    ).write.parquet(f"{url}/manifest")
    return read_manifest(spark, url)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest: one row per shard with its partition id, file name, id width, counts and base offset."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, base long").parquet(
        f"{folder}/manifest"
    )


def _read_shard(
    url: str, shard: str, id_bytes: int, n_tokens: int, base_offset: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's documents. Token ids are read in batches, so the shard need not fit in the task's memory."""
    offsets = np.frombuffer(map_file(url, f"{shard}.idx"), "<i8")
    doc_ids = (
        pa.ipc.open_stream(map_file(url, f"{shard}.docs"))
        .read_all()["doc_id"]
        .combine_chunks()
    )
    with open_mapped(url, f"{shard}.bin") as id_file:
        if offsets[-1] != n_tokens or id_file.size() != n_tokens * id_bytes:
            raise OSError(
                f"the token files {shard} do not have the size that the manifest gives"
            )
        for first_doc, n_docs in zip(*find_runs(offsets[:-1] // _IDS_PER_BATCH)):
            batch_offsets = offsets[first_doc : first_doc + n_docs + 1]
            token_counts = np.diff(batch_offsets)
            ids = np.frombuffer(
                id_file.read_buffer(int(token_counts.sum()) * id_bytes), f"<u{id_bytes}"
            )
            buffers = [offsets_of(4 * token_counts).astype(np.int32), ids.astype("<u4")]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.slice(first_doc, n_docs),
                    "start": base_offset + batch_offsets[:-1],
                    "n_tokens": token_counts,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), n_docs, [None, *map(pa.py_buffer, buffers)]
                    ),
                }
            )


def _read_shards(
    url: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in iter_rows(batches):
        yield from _read_shard(url, *shard)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read token files as one row per document: `doc_id`, `start` (its corpus offset), `n_tokens` and `ids`.

    `ids` contains little-endian uint32 values, regardless of their width on disk.
    """
    manifest = read_manifest(spark, folder).repartitionByRange(
        get_shuffle_partitions(spark), "part"
    )
    shards = manifest.select("shard", "id_bytes", "n_tokens", "base")
    read_partition = partial(_read_shards, qualify_path(spark, folder))
    return shards.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
