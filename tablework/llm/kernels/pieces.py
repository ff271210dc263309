"""Splitting texts into pre-tokens that a tokenizer encodes independently, and caching their token ids."""

from itertools import chain

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablework.llm.kernels.arrays import (
    argsort_hashes,
    offsets_of,
    concat_ranges,
    find_runs,
)
from tablework.llm.kernels.texts import (
    TextBlock,
    Spans,
    to_text_block,
    is_whitespace,
    spans_from_mask,
    spans_to_strings,
)

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
# The last two UTF-8 bytes of each non-ASCII character that tokenizers treat as a space.
_WIDE_SPACE_ENDS = [
    int.from_bytes(character.encode()[-2:])
    for character in map(chr, range(0x80, 0x3001))
    if character.isspace() or character == _SPACE_MARK
]
# A splitter is used only if it preserves the token ids of this text.
_PROBE = " It's one of the  Tests,   don't\tcut 12 345.\n\n  New line \n x\r\ny  z▁ e.g. 中文 a., b "


def _split_on_whitespace(block: TextBlock) -> Spans:
    """Split on whitespace, for tokenizers that drop it. Also split periods and commas from the preceding word."""
    data = block.data
    pre_punct = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    return spans_from_mask(
        ~is_whitespace(data),
        block.offsets,
        pre_punct[data[pre_punct] - np.uint8(ord("a")) < 26] + 1,
    )


def _find_boundary_spaces(block: TextBlock) -> np.ndarray:
    """Return the offsets of spaces that follow a visible character and do not end their text."""
    data = block.data
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
    is_boundary[block.offsets] = is_boundary[block.offsets - 1] = False
    spaces = np.flatnonzero(is_boundary)
    return spaces[
        ~np.isin(
            data[spaces - 2].astype(np.uint16) << 8 | data[spaces - 1], _WIDE_SPACE_ENDS
        )
    ]


def _split_before_spaces(block: TextBlock) -> Spans:
    """Split before boundary spaces, for tokenizers that attach a space to the following word."""
    return spans_from_mask(
        np.ones(len(block.data), bool), block.offsets, _find_boundary_spaces(block)
    )


def _split_dropping_spaces(block: TextBlock) -> Spans:
    """Split on boundary spaces and drop them, for tokenizers that restore them by adding a prefix space."""
    in_span = np.ones(len(block.data), bool)
    in_span[_find_boundary_spaces(block)] = False
    return spans_from_mask(in_span, block.offsets)


def _whole_text_spans(block: TextBlock) -> Spans:
    return spans_from_mask(np.ones(len(block.data), bool), block.offsets)


class Encoder:
    """A `tokenizers` (.json) or SentencePiece (.model) tokenizer that adds no special tokens.

    `cut` splits a block into pre-tokens. Encoding them in order gives the same ids as encoding the whole texts.
    """

    def __init__(self, suffix: str, content: bytes):
        if suffix == ".json":
            tokenizer = Tokenizer.from_buffer(content)
            tokenizer.no_padding()
            tokenizer.no_truncation()
            self._encode = lambda texts: [
                tokenizer.encode(text, add_special_tokens=False).ids for text in texts
            ]
            self.id_count = max(tokenizer.get_vocab().values()) + 1
            merges_across_words = tokenizer.pre_tokenizer is None
        elif suffix == ".model":
            processor = SentencePieceProcessor(model_proto=content)
            self._encode = lambda texts: processor.encode(texts, num_threads=1)
            self.id_count = processor.vocab_size()
            pieces = processor.id_to_piece(list(range(self.id_count)))
            merges_across_words = any(
                _SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces
            )
        else:
            raise ValueError("a tokenizer file ends in .json or .model")
        splitters = (
            []
            if merges_across_words
            else [_split_on_whitespace, _split_before_spaces, _split_dropping_spaces]
        )
        self.cut = next(filter(self._keeps_ids, splitters), _whole_text_spans)

    def _keeps_ids(self, splitter) -> bool:
        block = to_text_block(pa.array([_PROBE]))
        starts, sizes, _ = splitter(block)
        return (
            self.encode(spans_to_strings(block.data, starts, sizes))[0].tolist()
            == self._encode([_PROBE])[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text. Malformed UTF-8 is decoded as U+FFFD."""
        strings = [
            text.decode(errors="replace")
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        encoded = self._encode(strings) if strings else []
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )


class HashTable:
    """An open-addressing table from 64-bit hashes to integers, in two flat arrays. Load factor must not exceed 0.5."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values

    @classmethod
    def empty(cls, capacity: int, dtype: type) -> "HashTable":
        num_slots = 2 << max(capacity - 1, 1).bit_length()
        return cls(np.zeros(num_slots, np.uint64), np.zeros(num_slots, dtype))

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's matching or first empty slot, found by linear probing, and the key stored there."""
        slot_mask = len(self.keys) - 1
        slots = (keys >> 1).view(np.int64) & slot_mask
        stored_keys = self.keys[slots]
        pending = np.flatnonzero((stored_keys != keys) & (stored_keys != 0))
        while len(pending):
            slots[pending] = next_slots = (slots[pending] + 1) & slot_mask
            stored_keys[pending] = next_keys = self.keys[next_slots]
            pending = pending[(next_keys != keys[pending]) & (next_keys != 0)]
        return slots, stored_keys

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the value for each hash (0 if missing) and the indices of the missing hashes."""
        slots, stored_keys = self._probe(hashes | 1)
        return self.values[slots], np.flatnonzero(stored_keys == 0)

    def add(self, hashes: np.ndarray, values: np.ndarray) -> None:
        keys = hashes | 1
        while len(keys):
            slots, _ = self._probe(keys)
            self.keys[slots] = keys
            inserted = self.keys[slots] == keys
            self.values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]


class PieceCache:
    """A per-worker cache of token ids for up to `capacity` pre-tokens. It is cleared when full."""

    _IDS_PER_ENTRY = 8

    def __init__(self, encoder: Encoder, capacity: int):
        self.encoder, self._capacity = encoder, capacity
        self._clear()

    def _clear(self) -> None:
        # Each value packs the offset of the first id into its high 32 bits and the id count into its low 32 bits.
        self._table = HashTable.empty(self._capacity, np.int64)
        self._ids = np.empty(self._IDS_PER_ENTRY * self._capacity, np.uint32)
        self._entries = self._used = 0

    def _learn(self, pre_tokens: pa.Array, hashes: np.ndarray) -> None:
        ids, lengths = self.encoder.encode(pre_tokens)
        if self._used + len(ids) > len(self._ids):
            self._ids = np.concatenate([self._ids[: self._used], ids])
        self._ids[self._used : self._used + len(ids)] = ids
        self._table.add(hashes, (self._used + offsets_of(lengths)[:-1]) << 32 | lengths)
        self._entries += len(hashes)
        self._used += len(ids)

    def _encode_some(
        self, data, starts, sizes, hashes
    ) -> tuple[np.ndarray, np.ndarray]:
        if self._entries + len(hashes) > self._capacity or self._used >= len(self._ids):
            self._clear()
        packed_ranges, misses = self._table.find(hashes)
        sorted_misses = misses[argsort_hashes(hashes[misses])]
        unique_misses = sorted_misses[find_runs(hashes[sorted_misses])[0]]
        self._learn(
            spans_to_strings(data, starts[unique_misses], sizes[unique_misses]),
            hashes[unique_misses],
        )
        packed_ranges[misses] = self._table.find(hashes[misses])[0]
        lengths = packed_ranges & 0xFFFFFFFF
        return self._ids[concat_ranges(packed_ranges >> 32, lengths)], lengths

    def encode(self, data, starts, sizes, hashes) -> tuple[np.ndarray, np.ndarray]:
        """Encode byte spans like `Encoder.encode`, using their hashes as cache keys."""
        batch_size = max(1, self._capacity // 8)
        batches = [
            slice(offset, offset + batch_size)
            for offset in range(0, max(len(hashes), 1), batch_size)
        ]
        ids, lengths = zip(
            *(
                self._encode_some(data, starts[batch], sizes[batch], hashes[batch])
                for batch in batches
            )
        )
        return np.concatenate(ids), np.concatenate(lengths)
