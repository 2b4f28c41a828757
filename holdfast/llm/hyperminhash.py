"""HyperMinHash sketches of shingle sets (Yu and Weber, "MinHash in LogLog space", 2017).

The top bits of a shingle's hash select a bucket. Each bucket's register encodes its minimum hash in
16 bits: the leading zero count and the mantissa bits after the first set bit.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from holdfast.llm.words import dictionary_encode_words, splitmix64, sorted_distinct

NUM_BUCKETS = 256
MANTISSA_BITS = 10
EMPTY_REGISTER = 0
_BUCKET_STARTS = np.arange(NUM_BUCKETS, dtype=np.uint64) << 56
# The paper's limiting collision probability for registers of unrelated, equal-sized sets.
_COLLISION_RATE = 0.169919487159739 / 2**MANTISSA_BITS
# An empty bucket (column) is filled from the non-empty bucket (row) with the lowest value here.
_DENSIFICATION_ORDER = (
    splitmix64(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64))
    .reshape(NUM_BUCKETS, NUM_BUCKETS)
    .argsort(axis=0)
    .astype(np.uint8)
)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    A shorter text yields a single shingle of all its words. A text with no words yields none.
    """
    hashes, codes, offsets = dictionary_encode_words(texts)
    word_hashes, shingle_sets = hashes[codes], []
    for start, end in pairwise(offsets.tolist()):
        width = max(1, min(shingle_size, end - start))
        shingles = word_hashes[start : end - width + 1]
        for step in range(1, width):
            shingles = (
                splitmix64(shingles)
                + word_hashes[start + step : end - width + 1 + step]
            )
        shingle_sets.append(sorted_distinct(shingles))
    return shingle_sets


def build_sketches(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Build one row of registers per shingle set. Hashes must be sorted in ascending order."""
    min_hashes = np.tile(~_BUCKET_STARTS, (len(shingle_sets), 1))
    for row, hashes in zip(min_hashes, shingle_sets, strict=True):
        if len(hashes):
            hashes.take(hashes.searchsorted(_BUCKET_STARTS), mode="clip", out=row)
    bucket_offsets = min_hashes ^ _BUCKET_STARTS
    fraction, bit_length = np.frexp((bucket_offsets >> 3).astype(np.float64))
    mantissa = (fraction * 2 ** (MANTISSA_BITS + 1)).astype(np.int32) % 2**MANTISSA_BITS
    leading_zeros = 53 - bit_length
    registers = (leading_zeros + 1) << MANTISSA_BITS | mantissa
    return np.where(bucket_offsets >> 56 == 0, registers, EMPTY_REGISTER).astype(
        np.uint16
    )


def choose_band_width(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band width that meets ``miss_rate`` at the threshold, or else 1."""
    valid_widths = (
        w
        for w in range(NUM_BUCKETS, 0, -1)
        if (1 - threshold**w) ** (NUM_BUCKETS // w) <= miss_rate
    )
    return next(valid_widths, 1)


def compute_band_keys(registers: np.ndarray, band_width: int) -> np.ndarray:
    """Compute one LSH key per band for sketches of non-empty sets.

    Empty buckets are first filled from non-empty ones (Shrivastava, "Optimal Densification", 2017).
    Otherwise, unrelated short texts would collide on bands of empty registers.
    """
    dense = registers.astype(np.uint64)
    for row in np.flatnonzero((registers == EMPTY_REGISTER).any(axis=1)):
        filled = registers[row].nonzero()[0]
        empty = (registers[row] == EMPTY_REGISTER).nonzero()[0]
        source_idx = (
            _DENSIFICATION_ORDER.take(filled, axis=0).take(empty, axis=1).argmin(axis=0)
        )
        dense[row, empty] = registers[row, filled[source_idx]]
    num_bands = NUM_BUCKETS // band_width
    keys = splitmix64(np.arange(1, num_bands + 1, dtype=np.uint64))
    for step in range(band_width):
        keys = splitmix64(keys + dense[:, step * num_bands : (step + 1) * num_bands])
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate and the number of buckets it is based on."""
    left_filled = left != EMPTY_REGISTER
    right_filled = right != EMPTY_REGISTER
    num_either = np.count_nonzero(left_filled | right_filled, axis=-1)
    num_both = np.count_nonzero(left_filled & right_filled, axis=-1)
    num_matches = np.count_nonzero(left == right, axis=-1) - (NUM_BUCKETS - num_either)
    collision_rate = (
        _COLLISION_RATE
        * 4
        * left_sizes
        * right_sizes
        / (left_sizes + right_sizes) ** 2.0
    )
    return (num_matches - collision_rate * num_both) / (
        (1 - collision_rate) * num_either
    ), num_either
