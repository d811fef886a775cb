"""Harmonic bin packing of documents into training sequences.

See Lee and Lee, "A simple on-line bin-packing algorithm" (JACM 1985). A piece of more than 1/(k+1)
and at most 1/k of the capacity is in size class k, and a sequence of that class is closed at
exactly k pieces. Pieces are classified independently, so each task packs its partition in a single
pass, with one open sequence per class and no shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    inline,
    monotonically_increasing_id,
    substring,
    transform,
    xxhash64,
)

from shiftbook.llm.batches import (
    Batches,
    map_text_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_list_array,
)
from shiftbook.llm.tokenizer import Encoder, broadcast_encoder

SEQUENCES_SCHEMA = (
    "sequence_id long, size_class int, n_tokens long, ids binary, pieces array<struct<"
    "doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
_SEQUENCE_BITS = 33


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    *,
    capacity: int = 2048,
    classes: int = 12,
    slack: float = 0.03,
) -> DataFrame:
    """Return one row per packed sequence of at most ``capacity`` token ids, with its ``pieces``.

    ``ids`` are unpadded little-endian unsigned 32-bit integers. Every token belongs to exactly one
    piece. A null or empty text is encoded as just ``end_id``, duplicate rows and null document ids
    are preserved, and other columns are ignored. Task retries produce the same packing: rows are
    processed in a deterministic pseudo-random order, which also spreads out duplicates. A very long
    text spans multiple sequences, and empty input produces none.
    """
    if capacity < 1 or classes < 1 or not 0 <= slack <= 1:
        raise ValueError("Capacity and classes must be positive, and slack a share.")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)
    new_packer = partial(HarmonicPacker, capacity, classes, slack)
    ordered = (
        docs.select(col("doc_id").cast("long"), "text")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("turn", xxhash64(monotonically_increasing_id()))
        .sortWithinPartitions("turn")
    )
    return map_text_batches(
        ordered, partial(_pack_partition, encoder, new_packer), SEQUENCES_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, each with its slice of ``ids``."""

    def with_ids(piece):
        byte_offset, byte_length = (
            (4 * piece[name]).cast("int") for name in ("offset", "length")
        )
        return piece.withField("ids", substring("ids", byte_offset + 1, byte_length))

    return sequences.select(
        "sequence_id", "size_class", inline(transform("pieces", with_ids))
    )


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split after ``length`` ids. The head is copied so it does not retain the full array."""
        doc_id, doc_tokens, start, ids = self
        head = Piece(doc_id, doc_tokens, start, ids[:length].copy())
        return head, Piece(doc_id, doc_tokens, start + length, ids[length:])


PackedSequence = tuple[int, list[Piece]]


@dataclass
class HarmonicPacker:
    """Packs documents into sequences, each tagged with its size class.

    A document is kept whole if it leaves at most the fraction ``slack`` of its slot empty.
    Otherwise it is split: the head exactly fills a slot of the next class, and the remainder is
    packed in the same way. With a slack of 1, only documents longer than the capacity are split.
    The last class uses next-fit packing for all smaller pieces and for those left open at the end.
    """

    capacity: int
    classes: int
    slack: float
    _open: dict[int, list[Piece]] = field(default_factory=dict, init=False)
    _mixed: list[Piece] = field(default_factory=list, init=False)
    _mixed_tokens: int = field(default=0, init=False)

    def add(self, piece: Piece) -> Iterator[PackedSequence]:
        """Add a document and yield any sequences that it completes."""
        while length := len(piece.ids):
            size_class = max(1, self.capacity // length)
            if size_class >= self.classes:
                yield from self._next_fit(piece)
                return
            if length < (1 - self.slack) * (self.capacity // size_class):
                size_class += 1
            head, piece = piece.cut(self.capacity // size_class)
            self._open.setdefault(size_class, []).append(head)
            if len(self._open[size_class]) == size_class:
                yield size_class, self._open.pop(size_class)

    def finish(self) -> Iterator[PackedSequence]:
        """Merge and flush the remaining open sequences."""
        for size_class in sorted(self._open):
            for piece in self._open.pop(size_class):
                yield from self._next_fit(piece)
        if self._mixed:
            yield self._close_mixed()

    def _next_fit(self, piece: Piece) -> Iterator[PackedSequence]:
        while len(piece.ids):
            remaining = self.capacity - self._mixed_tokens
            if (
                self._mixed
                and remaining < len(piece.ids)
                and remaining <= self.slack * self.capacity
            ):
                yield self._close_mixed()
            head, piece = piece.cut(self.capacity - self._mixed_tokens)
            self._mixed.append(head)
            self._mixed_tokens += len(head.ids)

    def _close_mixed(self) -> PackedSequence:
        pieces, self._mixed, self._mixed_tokens = self._mixed, [], 0
        return self.classes, pieces


def _pack_partition(
    encoder: Callable[[], Encoder],
    new_packer: Callable[[], HarmonicPacker],
    chunks: Batches,
) -> Batches:
    packer = new_packer()

    def pack_chunks() -> Iterator[list[PackedSequence]]:
        for chunk in chunks:
            ids, offsets = encoder().encode(chunk["text"])
            documents = zip(
                chunk["doc_id"].to_pylist(), np.split(ids, offsets[1:-1]), strict=True
            )
            pieces = (
                Piece(doc_id, len(tokens), 0, tokens) for doc_id, tokens in documents
            )
            yield [sequence for piece in pieces for sequence in packer.add(piece)]
        yield list(packer.finish())

    next_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
    for sequences in filter(None, pack_chunks()):
        yield _to_batch(sequences, next_id)
        next_id += len(sequences)


def _to_batch(sequences: list[PackedSequence], first_id: int) -> pa.RecordBatch:
    size_classes, piece_groups = zip(*sequences, strict=True)
    doc_ids, doc_tokens, starts, ids = zip(
        *(piece for group in piece_groups for piece in group)
    )
    piece_offsets = lengths_to_offsets([len(group) for group in piece_groups])
    token_offsets = lengths_to_offsets([len(tokens) for tokens in ids])
    sequence_offsets = token_offsets[piece_offsets]
    pieces = pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "start": pa.array(starts, pa.int64()),
            "length": np.diff(token_offsets),
            "doc_tokens": pa.array(doc_tokens, pa.int64()),
            "offset": token_offsets[:-1]
            - sequence_offsets[offsets_to_parent_indices(piece_offsets)],
        }
    )
    packed = np.split(np.concatenate(ids).astype("<u4"), sequence_offsets[1:-1])
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(sequences)),
            "size_class": pa.array(size_classes, pa.int32()),
            "n_tokens": np.diff(sequence_offsets),
            "ids": [tokens.tobytes() for tokens in packed],
            "pieces": to_list_array(pieces.to_struct_array(), piece_offsets),
        }
    )
