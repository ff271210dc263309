"""Tests for token counts and token files against the reference tokenizer libraries."""

import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablework import session
from tablework.llm.kernels.pieces import Encoder, PieceCache
from tablework.llm.kernels.texts import to_text_block, hash_spans
from tablework.llm.queries import document_token_counts, token_file_index
from tablework.llm.token_counts import count_tokens
from tablework.llm.token_files import read_token_files, write_token_files
from tablework.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, data_dir, plan_of, read_sample_rows

PIECES, WORDS, BYTES = TOKENIZERS = [
    "piece_bpe_32k.model",
    "word_bpe_49k.json",
    "byte_bpe_50k.json",
]
EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    " ",
    " ",
    "▁",
    ".",
    ",",
    "'s",
    "a",
    "The",
    "́",
    "<|endoftext|>",
]


@cache
def library(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def small_cache(name):
    return PieceCache(
        Encoder(Path(name).suffix, Path(resolve_tokenizer_path(name)).read_bytes()), 64
    )


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=500, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_cached_pre_token_ids_match_full_text_encoding(name, texts):
    block = to_text_block(pa.array(texts))
    piece_cache = small_cache(name)
    starts, sizes, _ = piece_cache.encoder.cut(block)
    ids, _ = piece_cache.encode(
        block.data, starts, sizes, hash_spans(block.data, starts, sizes)
    )
    assert ids.tolist() == [token for text in texts for token in library(name)(text)]


@pytest.mark.parametrize("name", TOKENIZERS)
def test_counts_match_reference_when_table_and_cache_overflow(documents, name):
    assert (
        len(
            small_cache(name)
            .encoder.cut(to_text_block(pa.array(["is really cut"])))
            .starts
        )
        == 3
    )
    rows = [(n, generate_text(n, 200)) for n in range(50)] + make_edge_case_rows()
    counts_df = count_tokens(
        documents(rows),
        resolve_tokenizer_path(name),
        table_entries=512,
        cache_entries=2048,
    )
    assert_rows_equal(
        counts_df.select("doc_id", "n_tokens"),
        [(n, len(library(name)(text or ""))) for n, text in rows],
    )


def test_token_count_query_avoids_shuffle(spark):
    counts_df = document_token_counts(spark, data_dir("sf0.01"))
    assert "Exchange" not in plan_of(counts_df)
    texts = {
        row["doc_id"]: row["text"]
        for row in read_sample_rows(data_dir("sf0.01"), "documents")
    }
    expected_counts = {
        doc_id: len(library(PIECES)(text)) for doc_id, text in texts.items()
    }
    assert_rows_equal(
        counts_df,
        [
            (n, len(texts[n].encode()), count, count > 4096)
            for n, count in expected_counts.items()
        ],
    )


@pytest.mark.parametrize(
    ("name", "end_id", "dtype"), [(WORDS, 1, "<u2"), (BYTES, 70_000, "<u4")]
)
def test_token_files_contain_all_ids_in_order(
    spark, documents, as_if_large, tmp_path, name, end_id, dtype
):
    rows = [
        (n * 7 % 101 - 50, generate_text(n, 100)) for n in range(101)
    ] + make_edge_case_rows()
    manifest = (
        write_token_files(
            documents(rows), resolve_tokenizer_path(name), str(tmp_path), end_id
        )
        .orderBy("part")
        .collect()
    )
    (tmp_path / "000000-lost-attempt.bin").write_bytes(b"left by a lost executor")
    token_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    assert len(manifest) > 1
    assert [row.doc_id for row in token_rows] == [
        *sorted(n for n, _ in rows if n is not None),
        None,
    ]
    ids = [tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in token_rows]
    assert_rows_equal(
        zip((row.doc_id for row in token_rows), ids),
        [(n, (*library(name)(text or ""), end_id)) for n, text in rows],
    )
    flat_ids = np.concatenate(
        [np.memmap(tmp_path / f"{shard.shard}.bin", dtype, "r") for shard in manifest]
    )
    assert len(flat_ids) == sum(row.n_tokens for row in token_rows)
    assert [
        tuple(flat_ids[row.start : row.start + row.n_tokens].tolist())
        for row in token_rows
    ] == ids


def test_multi_batch_shard_is_fully_read_and_rejected_if_truncated(
    spark, documents, tmp_path
):
    text = generate_text(1, 50_000)
    ids = np.array([*library(WORDS)(text), 1], "<u4")
    with session.settings(spark, {"spark.sql.shuffle.partitions": 1}):
        manifest = write_token_files(
            documents([(n, text) for n in range(30)]),
            resolve_tokenizer_path(WORDS),
            str(tmp_path),
            1,
        )
    (shard,) = manifest.collect()
    assert shard.n_tokens > 2 << 20
    tokens_df = read_token_files(spark, str(tmp_path))
    assert_rows_equal(
        tokens_df.selectExpr("start", "crc32(ids)"),
        [(n * len(ids), zlib.crc32(ids)) for n in range(30)],
    )

    (tmp_path / f"{shard.shard}.bin").write_bytes(bytes(10))
    with pytest.raises(PythonException, match="do not have the size"):
        tokens_df.collect()


def test_malformed_bytes_count_as_replacement_characters(spark, frame, tmp_path):
    # Synthetic test data with intentionally invalid UTF-8.
    corrupted = b"a\xff cut \xe4\xb8 letter\xc3. \x80\x80 end\xf0\x9f"
    text = corrupted.decode(errors="replace")
    docs = frame("doc_id long, text binary", [(1, corrupted)]).selectExpr(
        "doc_id", "string(text) AS text"
    )
    assert count_tokens(docs, resolve_tokenizer_path(PIECES)).select(
        "n_tokens"
    ).first()[0] == len(library(PIECES)(text))
    write_token_files(docs, resolve_tokenizer_path(WORDS), str(tmp_path), 1)
    ids = np.frombuffer(read_token_files(spark, str(tmp_path)).first().ids, "<u4")
    assert ids.tolist() == [*library(WORDS)(text), 1]


def test_token_file_index_matches_reference(spark):
    expected, start = [], 0
    for row in sorted(
        read_sample_rows(data_dir("sf0.001"), "documents"),
        key=lambda row: row["doc_id"],
    ):
        ids = np.array([*library(WORDS)(row["text"]), 1], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(token_file_index(spark, data_dir("sf0.001")), expected)


def test_empty_table(spark, documents, tmp_path):
    assert count_tokens(documents([]), resolve_tokenizer_path(PIECES)).collect() == []
    assert (
        write_token_files(
            documents([]), resolve_tokenizer_path(WORDS), str(tmp_path), 1
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            documents([]), resolve_tokenizer_path(WORDS), str(tmp_path), 1
        )
