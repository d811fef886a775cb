"""Shingle sets, MinHash signatures and odd sketches for estimating Jaccard similarity.

See Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd sketches"
(WWW 2014). Each MinHash value flips one bit. Values shared by two documents cancel in the XOR of
their sketches, so it encodes only their difference, and accuracy improves as that shrinks.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from shiftbook.llm.batches import split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 512


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = hashes[encoded.indices.to_numpy()]
    windows = _hash_windows(hashes, width)
    shingle_sets = []
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        if end - start < width:
            shingle_sets.append(_hash_windows(hashes[start:end], max(1, end - start)))
        else:
            shingles = np.sort(windows[start : end - width + 1])
            shingle_sets.append(
                np.concatenate(
                    (shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
                )
            )
    return shingle_sets


@dataclass(frozen=True)
class Sketcher:
    """Computes MinHash signatures, LSH band keys and odd sketches of a configured size.

    With the defaults, the probability that two sets share no band is 2 in a million at a similarity
    of 0.75, and under one in a hundred million at 0.8 or above.
    """

    bands: int = 48
    rows: int = 5
    bits: int = 1024
    seed: int = 0

    def samples(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the MinHash signatures, one row per shingle set."""
        n_hashes = self.bands * self.rows
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=n_hashes, dtype=np.uint32
            )
            | 1
        )
        signatures = np.full((len(shingle_sets), n_hashes), 2**32 - 1, np.uint32)
        for signature, shingles in zip(signatures, shingle_sets):
            values = (shingles.astype(np.uint32) | 1)[:, None]
            for start in range(0, len(values), _SHINGLES_PER_STEP):
                permuted = values[start : start + _SHINGLES_PER_STEP] * multipliers
                np.minimum(signature, permuted.min(axis=0), out=signature)
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH key per band, salted by position so that keys differ across bands."""
        return (
            _hash_with_index(signatures)
            .reshape(-1, self.bands, self.rows)
            .sum(axis=2)
            .view(np.int64)
        )

    def sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Return the odd sketches (parity bitmaps) as rows of 64-bit words."""
        positions = (_hash_with_index(signatures) % np.uint64(self.bits)).astype(
            np.int64
        )
        positions += np.arange(len(signatures))[:, None] * self.bits
        is_odd = (
            np.bincount(positions.ravel(), minlength=len(signatures) * self.bits) % 2
            == 1
        )
        return np.packbits(is_odd).view(np.int64).reshape(-1, self.bits // 64)

    def similarity(self, sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from the Hamming distances between sketches."""
        distances = np.bitwise_count((sketch ^ others).view(np.uint64)).sum(axis=-1)
        parity_bias = np.maximum(1 - 2 * distances / self.bits, 1e-9)
        return np.maximum(
            0, 1 + self.bits / (4 * self.bands * self.rows) * np.log(parity_bias)
        )

    def standard_error(self, similarity: float) -> float:
        """Return an estimate's standard error due to MinHash sampling and bitmap collisions."""
        n_hashes = self.bands * self.rows
        n_differing = 2 * n_hashes * (1 - similarity)
        collision_term = (
            (self.bits / 4 * math.expm1(4 * n_differing / self.bits) - n_differing)
            / n_hashes
            / 4
        )
        return math.sqrt(
            (similarity * (1 - similarity) + max(0, collision_term)) / n_hashes
        )


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(0, len(hashes) - width + 1)
    combined = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        combined = combined * _HASH_MULTIPLIER + hashes[offset : offset + n_windows]
    return _mix_bits(combined).view(np.int64)


def _hash_with_index(signatures: np.ndarray) -> np.ndarray:
    """Hash each MinHash value together with its position in the signature."""
    return _mix_bits(
        (np.arange(1, signatures.shape[1] + 1, dtype=np.uint64) << 32) | signatures
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> 31)) * _HASH_MULTIPLIER
    return values ^ (values >> 32)
