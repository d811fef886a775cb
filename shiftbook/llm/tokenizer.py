"""Encode texts to token ids using a ``tokenizers`` file.

Nearly all words in a corpus are repeats. Texts are therefore split at boundaries that no token can
span, and only pieces missing from the worker's cache are passed to the tokenizer. This produces
the same ids as encoding the whole text, at a fraction of the cost.
"""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shiftbook.llm.batches import lengths_to_offsets, ranges

_REMEMBERED_BYTES = 48 << 20
_WORDS_PER_CALL = 500
# The last character must remain a letter after normalisation and lowercasing, or it would merge
# with the comma delimiter.
_PLAIN_WORD_PATTERN = r"^ ?\pL*[A-Za-zß-öø-įı-žα-ωа-я]$"
_PROBE_TEXT = "It's  a probe, née é.\nNext\n\n line 12.5,x\tend. \nß,ab.cd straße\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str, end_id: int
) -> Callable[[], "Encoder"]:
    """Broadcast the tokenizer and return a function that gets the worker-local encoder.

    Executors do not need access to ``path``. A worker retains a broadcast value while its tasks
    use it, so those tasks share one encoder and its cache.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"], end_id)
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Encodes texts without adding special tokens, and appends ``end_id`` to each.

    A probe text detects tokenizers whose output would change with splitting, such as those that
    add a leading space. These fall back to encoding whole texts.
    """

    def __init__(self, definition: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._comma = self._encode_each([","])[0]
        self._forget()
        whole_result = self._encode_each([_PROBE_TEXT])
        split_result = self._encode_cut(pa.array([_PROBE_TEXT]))
        self._may_cut = np.array_equal(whole_result[0], split_result[0])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened ``uint32`` token ids and per-text offsets. Null is treated as empty."""
        texts = texts.fill_null("").cast(pa.string())
        if self._may_cut:
            ids, offsets = self._encode_cut(texts)
        else:
            ids, lengths = self._encode_each(texts.to_pylist())
            offsets = lengths_to_offsets(lengths)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_cut(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        pieces, piece_offsets = _split_texts(texts)
        dict_encoded = pieces.dictionary_encode()
        slots = self._slots_of(dict_encoded.dictionary)
        codes = dict_encoded.indices.to_numpy()
        starts = self._offsets[slots]
        lengths = (self._offsets[slots + 1] - starts)[codes]
        return (
            self._ids[ranges(starts[codes], lengths)],
            lengths_to_offsets(lengths)[piece_offsets],
        )

    def _slots_of(self, pieces: pa.StringArray) -> np.ndarray:
        """Return the cache slot of each distinct piece, encoding and caching any misses."""
        if (
            self._pieces.nbytes + self._ids.nbytes + self._offsets.nbytes
            > _REMEMBERED_BYTES
        ):
            self._forget()
        piece_indices = (
            pc.index_in(self._pieces, value_set=pieces).fill_null(-1).to_numpy()
        )
        hit_slots = np.flatnonzero(piece_indices >= 0)
        slots = np.full(len(pieces), -1)
        slots[piece_indices[hit_slots]] = hit_slots
        misses = np.flatnonzero(slots < 0)
        is_word = np.asarray(
            pc.match_substring_regex(pieces.take(misses), _PLAIN_WORD_PATTERN),
            dtype=bool,
        )
        for mask, encode in (
            (is_word, self._encode_words),
            (~is_word, self._encode_each),
        ):
            if len(new_pieces := pieces.take(misses[mask])):
                ids, lengths = encode(new_pieces.to_pylist())
                slots[misses[mask]] = len(self._pieces) + np.arange(len(new_pieces))
                self._pieces = pa.concat_arrays([self._pieces, new_pieces])
                self._offsets = np.concatenate(
                    (self._offsets, len(self._ids) + lengths.cumsum())
                )
                self._ids = np.concatenate((self._ids, ids))
        return slots

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in batches, using commas as word delimiters."""
        batch_starts = range(0, len(words), _WORDS_PER_CALL)
        ids, _ = self._encode_each(
            [",".join(words[i : i + _WORDS_PER_CALL]) + "," for i in batch_starts]
        )
        is_comma = np.isin(ids, self._comma)
        word_ends = np.flatnonzero(is_comma)
        if len(word_ends) != len(words):
            return self._encode_each(words)
        return ids[~is_comma], np.diff(word_ends, prepend=-1) - 1

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        id_lists = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        lengths = np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        return (
            np.fromiter(chain.from_iterable(id_lists), np.uint32, lengths.sum()),
            lengths,
        )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.string())
        self._ids = np.empty(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)


def _split_texts(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts and return the flattened pieces with per-text offsets.

    Splits occur before a space or line feed that follows a visible character, after a single line
    feed, and before a full stop or comma that follows a Latin letter.
    """
    bounds = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    content = (texts.buffers()[2] or pa.py_buffer(b""))[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    # Zero padding covers reads past the last byte and, via negative indices, before the first.
    data = np.concatenate((np.frombuffer(content, np.uint8), np.zeros(3, np.uint8)))
    is_boundary = np.zeros(len(content) + 1, bool)

    # In UTF-8, non-ASCII whitespace starts with one of the bytes C2, E1, E2 or E3.
    pos = np.flatnonzero((data == 0x20) | (data == 0x0A))
    prev1 = data[pos - 1]
    prev2 = data[pos - 2]
    prev3 = data[pos - 3]
    pos = pos[
        np.where(
            prev1 < 0x80,
            prev1 > 0x20,
            (prev2 > 0xC2) | (prev3 == 0xE0) | (prev3 > 0xE3),
        )
    ]
    is_boundary[pos] = True
    pos = pos[data[pos] == 0x0A] + 1
    is_boundary[
        pos[(data[pos] > 0x20) & ~np.isin(data[pos], (0xC2, 0xE1, 0xE2, 0xE3))]
    ] = True

    # Lead byte C3 covers accented letters, plus the multiplication (97) and division (B7) signs.
    pos = np.flatnonzero((data == 0x2E) | (data == 0x2C))
    prev1, prev2 = data[pos - 1], data[pos - 2]
    is_ascii_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    is_boundary[
        pos[is_ascii_letter | ((prev2 == 0xC3) & (prev1 != 0x97) & (prev1 != 0xB7))]
    ] = True

    is_boundary[bounds] = True
    split_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), content
    )
    return pieces, np.searchsorted(split_offsets, bounds)
