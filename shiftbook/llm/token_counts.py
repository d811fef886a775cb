"""Exact token counts without encoding most of the text, and without shuffling pre-tokens.

A text's token count is the sum of the token counts of its pre-tokens, which are resolved by a
two-tier lookup inside the task that reads the text. Frequent pre-tokens are stored in a small
broadcast hash table. The rest are encoded by the tokenizer library and cached on the worker. Both
tiers compare whole pre-tokens, so their contents affect performance but never the result.
"""

import json
import os
import re
from collections.abc import Callable, Sized
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shiftbook.llm.batches import (
    Batches,
    get_utf8_buffers,
    map_text_batches,
    lengths_to_offsets,
)
from shiftbook.llm.pretokens import PreTokenizer, splits_by_character_class
from shiftbook.llm.word_pieces import (
    WordSplitter,
    drops_whitespace,
    uses_space_prefix,
    word_lengths,
)

TABLE_ENTRIES = 1 << 16
SAMPLED_DOCUMENTS = 8192
CACHE_ENTRIES = 1 << 20

# A table key packs a pre-token of up to 15 bytes and its byte length into two 64-bit words.
_KEY_BYTES = 15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)

_SAMPLE_TASKS = 8
_MAX_CACHED_LENGTH = 64
_PIECES_PER_CALL = 1000


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    table_entries: int = TABLE_ENTRIES,
    sampled_documents: int = SAMPLED_DOCUMENTS,
    cache_entries: int = CACHE_ENTRIES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (the UTF-8 size of ``text``) and ``n_tokens`` for each row.

    Counts match the library's output for a ``tokenizers`` (``.json``) or ``sentencepiece``
    (``.model``) file, with no tokens added, truncation or padding. A special token in a text counts
    as one. The broadcast table uses under 70 bytes for each of its ``table_entries``; pre-token
    frequencies are estimated from about ``sampled_documents`` texts. Tokenizers that are neither
    plain byte-level nor known to encode words independently fall back to encoding whole texts.

    Null text is treated as empty, and long texts are not truncated. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input returns no rows.
    """
    docs = docs.select("doc_id", "text")
    definition = Path(tokenizer_path).read_bytes()
    is_json, table = not tokenizer_path.endswith(".model"), None
    if splitter_cls := _select_splitter(definition, is_json):
        frequent = find_frequent_pretokens(
            docs, table_entries, sampled_documents, splitter_cls
        )
        if splitter_cls is WordSplitter:
            lengths = word_lengths(
                _load_encoder(definition, is_json), frequent.to_pylist()
            )
        else:
            lengths = encoded_lengths(_tokenizer(definition), frequent.to_pylist())
        table = tuple(LengthTable.of(frequent, lengths))
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition, "table": table}
    )

    def build_counter(
        definition: bytes, table: tuple | None
    ) -> Callable[[pa.Array], np.ndarray]:
        if splitter_cls is PreTokenizer:
            return TwoTierCounter(
                _tokenizer(definition), LengthTable(*table), cache_entries
            ).count
        encode = _load_encoder(definition, is_json)
        if splitter_cls is WordSplitter:
            return WordCounter(encode, LengthTable(*table), cache_entries).count
        return lambda texts: np.array(
            [len(encode(text)) for text in texts.to_pylist()], np.int64
        )

    def count_batches(batches: Batches) -> Batches:
        # Workers retain broadcast values between tasks, so the counter and its cache are reused.
        if "counter" not in broadcast.value:
            broadcast.value["counter"] = build_counter(**broadcast.value)
        for batch in batches:
            texts = batch["text"].fill_null("").cast(pa.string())
            byte_lengths = pc.binary_length(texts).cast(pa.int64())
            columns = [batch["doc_id"], byte_lengths, broadcast.value["counter"](texts)]
            yield pa.record_batch(columns, ["doc_id", "n_bytes", "n_tokens"])

    return map_text_batches(
        docs, count_batches, f"doc_id {docs.dtypes[0][1]}, n_bytes long, n_tokens long"
    )


def find_frequent_pretokens(
    docs: DataFrame,
    top_k: int,
    sampled_documents: int,
    splitter_cls: type = PreTokenizer,
) -> pa.StringArray:
    """Return the most frequent short pre-tokens in a sample, merging each task's ``top_k``."""

    def aggregate_top_k(counts: pa.Table) -> pa.Table:
        totals = counts.group_by("piece", use_threads=False).aggregate([("n", "sum")])
        return (
            totals.rename_columns(["piece", "n"])
            .sort_by([("n", "descending")])
            .slice(0, top_k)
        )

    def count_pretokens(batches: Batches) -> Batches:
        splitter, batch_counts = splitter_cls(), []
        for batch in batches:
            pieces, _ = splitter.cut(batch["text"].fill_null("").cast(pa.string()))
            short_pieces = pieces.filter(
                pc.less_equal(pc.binary_length(pieces), _KEY_BYTES)
            )
            batch_counts.append(
                pa.table(short_pieces.value_counts().flatten(), ["piece", "n"])
            )
        if batch_counts:
            yield from aggregate_top_k(pa.concat_tables(batch_counts)).to_batches()

    fraction = min(1.0, sampled_documents / max(docs.count(), 1))
    sample = docs.select("text").sample(fraction, seed=0).repartition(_SAMPLE_TASKS)
    counts = map_text_batches(sample, count_pretokens, "piece string, n long").toArrow()
    return aggregate_top_k(counts)["piece"].combine_chunks().cast(pa.string())


def encoded_lengths(tokenizer: Tokenizer, pieces: list[str]) -> np.ndarray:
    """Return the token count of each pre-token when encoded independently."""
    lengths = np.zeros(len(pieces), np.int64)
    for start in range(0, len(pieces), _PIECES_PER_CALL):
        batch = pieces[start : start + _PIECES_PER_CALL]
        word_ids = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        ).word_ids
        lengths[start : start + len(batch)] = np.bincount(
            np.array(word_ids, int), minlength=len(batch)
        )
    return lengths


class LengthTable(NamedTuple):
    """Open-addressing hash table from short pre-tokens to token counts; 0 marks an empty slot."""

    low: np.ndarray
    high: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def of(pieces: pa.StringArray, lengths: np.ndarray) -> "LengthTable":
        """Build a table from distinct pre-tokens that fit in a key, with load factor <= 0.5."""
        capacity = 2 << max(len(pieces) - 1, 0).bit_length()
        table = LengthTable(
            *(np.zeros(capacity, dtype) for dtype in (np.uint64, np.uint64, np.uint8))
        )
        low, high, slots = table._keys(pieces)
        pending = np.flatnonzero(lengths)
        while len(pending):
            candidates = pending[table.lengths[slots[pending]] == 0]
            target_slots, first_indices = np.unique(
                slots[candidates], return_index=True
            )
            inserted = candidates[first_indices]
            table.low[target_slots], table.high[target_slots] = (
                low[inserted],
                high[inserted],
            )
            table.lengths[target_slots] = lengths[inserted]
            pending = np.setdiff1d(pending, inserted, assume_unique=True)
            slots[pending] = (slots[pending] + 1) % capacity
        return table

    def look_up(self, pieces: pa.StringArray) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        low, high, slots = self._keys(pieces)
        lengths = np.zeros(len(pieces), np.int64)
        pending = np.arange(len(pieces))
        while len(pending):
            slot_lengths = self.lengths[slots]
            is_match = (self.low[slots] == low) & (self.high[slots] == high)
            lengths[pending] = slot_lengths * is_match
            collisions = np.flatnonzero((slot_lengths > 0) & ~is_match)
            pending = pending[collisions]
            low = low[collisions]
            high = high[collisions]
            slots = (slots[collisions] + 1) % len(self.lengths)
        return lengths

    def _keys(
        self, pieces: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each key's two words and initial slot. Oversized pre-tokens never match."""
        content, offsets = get_utf8_buffers(pieces)
        padded = np.concatenate((content, np.zeros(16, np.uint8)))
        words = np.ndarray(len(content) + 9, "<u8", padded, strides=(1,))
        starts = offsets[:-1]
        sizes = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
        low = words[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        high = words[starts + 8] & _LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
        high |= sizes.astype(np.uint64) << 56
        hashes = (low ^ low >> 29 ^ high * _HASH_MULTIPLIERS[0]) * _HASH_MULTIPLIERS[1]
        return (
            low,
            high,
            (hashes >> 65 - len(self.lengths).bit_length()).astype(np.int64),
        )


class _TwoTierCache:
    """Looks up token counts in a shared table, falling back to a local cache on a miss."""

    def __init__(
        self,
        length_fn: Callable[[list[str]], np.ndarray],
        table: LengthTable,
        cache_entries: int,
    ):
        self._measure, self._table = length_fn, table
        self._recent = {}
        self._older = {}
        self._cache_entries = cache_entries
        self.encoded = 0

    def _sums(self, pieces: pa.StringArray, offsets: np.ndarray) -> np.ndarray:
        """Return the total token count of each segment of ``pieces`` delimited by ``offsets``."""
        lengths = self._table.look_up(pieces)
        misses = np.flatnonzero(lengths == 0)
        dict_encoded = pieces.take(misses).dictionary_encode()
        lengths[misses] = self._cached(dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ]
        return np.diff(lengths_to_offsets(lengths)[offsets])

    def _cached(self, distinct: pa.StringArray) -> np.ndarray:
        """Return token counts via a two-generation cache that evicts only long-unused entries."""
        pieces = distinct.to_numpy(zero_copy_only=False)
        recent = self._recent
        older = self._older
        lengths = np.array(
            [recent.get(piece) or older.get(piece, 0) for piece in pieces], np.int64
        )
        misses = np.flatnonzero(lengths == 0)
        lengths[misses] = self._measure(pieces[misses].tolist())
        self.encoded += len(misses)
        is_cacheable = pc.binary_length(distinct).to_numpy() <= _MAX_CACHED_LENGTH
        recent.update(
            zip(pieces[is_cacheable], lengths[is_cacheable].tolist(), strict=True)
        )
        if 2 * len(recent) >= self._cache_entries:
            self._recent, self._older = {}, recent
        return lengths


class TwoTierCounter(_TwoTierCache):
    """Token counter for plain byte-level tokenizers."""

    def __init__(self, tokenizer: Tokenizer, table: LengthTable, cache_entries: int):
        super().__init__(partial(encoded_lengths, tokenizer), table, cache_entries)
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._cutter = PreTokenizer()

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null."""
        segments = texts
        segment_offsets = np.arange(len(texts) + 1)
        if self._special:
            split = pc.split_pattern_regex(texts, self._special)
            segments = split.flatten()
            segment_offsets = lengths_to_offsets(split.value_lengths().to_numpy())
        pieces, piece_offsets = self._cutter.cut(segments)
        return (
            self._sums(pieces, piece_offsets[segment_offsets])
            + np.diff(segment_offsets)
            - 1
        )


class WordCounter(_TwoTierCache):
    """Token counter for tokenizers that encode each word independently."""

    def __init__(
        self, encode: Callable[[str], Sized], table: LengthTable, cache_entries: int
    ):
        super().__init__(partial(word_lengths, encode), table, cache_entries)

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null."""
        return self._sums(*WordSplitter().cut(texts))


def _select_splitter(definition: bytes, is_json: bool) -> type | None:
    if not is_json:
        model = SentencePieceProcessor(model_proto=definition)
        return WordSplitter if uses_space_prefix(model) else None
    if splits_by_character_class(parsed := json.loads(definition)):
        return PreTokenizer
    return WordSplitter if drops_whitespace(parsed) else None


def _tokenizer(definition: bytes) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _load_encoder(definition: bytes, is_json: bool) -> Callable[[str], Sized]:
    if is_json:
        return partial(_tokenizer(definition).encode, add_special_tokens=False)
    return SentencePieceProcessor(model_proto=definition).encode
