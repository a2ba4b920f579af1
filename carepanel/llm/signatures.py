"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Sets are grouped into bands by size. For each band, the shingle domain is split into partitions,
and each partition into three sub-partitions. A set has one signature per pair of sub-partitions:
the hash of its shingles in that pair. A single differing shingle leaves one signature of its
partition unchanged, and there are more partitions than the differences between two similar sets
can invalidate, so similar sets always share a signature.

Prefix filtering reduces the number of signatures. They are ordered rarest first, and each set keeps
the shortest prefix that its mismatch budget cannot fully invalidate. Two similar sets then both keep
their rarest shared signature, while boilerplate and empty signatures are usually dropped.
"""

from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from carepanel.llm.arrays import (
    ascii_lower,
    flatten_bytes,
    combine_hashes,
    changes,
    hash_spans,
    lengths_to_offsets,
    lengths_to_parent_indices,
    slice_by_size,
    expand_ranges,
    hash64,
    segment_sums,
    find_word_spans,
)

SUB_PARTITIONS = 3
MIN_PARTITIONS = 16

_SUBSETS = np.array(list(combinations(range(SUB_PARTITIONS), SUB_PARTITIONS - 1)))
_SLICE_BYTES = 1 << 18
_EMPTY_FREQUENCY = 1 << 30


def _shingle_slice(
    data: np.ndarray, offsets: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    starts, lengths, word_offsets = find_word_spans(data, offsets)
    n_words = np.diff(word_offsets)
    # Zero-pad each text so that one with fewer than shingle_words words still yields a single shingle.
    padded_starts = word_offsets[:-1] + shingle_words * np.arange(len(n_words))
    word_hashes = np.zeros(len(starts) + shingle_words * len(n_words), np.uint64)
    word_hashes[expand_ranges(padded_starts, n_words)] = hash_spans(
        ascii_lower(data), starts, lengths
    )
    hashes = word_hashes
    for shift in range(1, shingle_words):
        hashes = combine_hashes(hashes[:-1], word_hashes[shift:])
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    hashes = hashes[expand_ranges(padded_starts, counts)]
    bounds = lengths_to_offsets(counts)
    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    is_distinct = changes(hashes, lengths_to_parent_indices(counts))
    return hashes[is_distinct], segment_sums(is_distinct, bounds)


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, concatenated, and the size of each set."""
    data, offsets = flatten_bytes(texts)
    batches = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for rows in slice_by_size(np.diff(offsets), _SLICE_BYTES):
        bounds = offsets[rows.start : rows.stop + 1]
        batches.append(
            _shingle_slice(
                data[bounds[0] : bounds[-1]], bounds - bounds[0], shingle_words
            )
        )
    return tuple(map(np.concatenate, zip(*batches)))


def max_candidate_size(
    sizes: np.ndarray, n_shared: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the largest possible size of a similar set, given that only ``n_shared`` shingles occur in other sets."""
    return n_shared * threshold.denominator // threshold.numerator - (sizes - n_shared)


def _size_band(sizes: np.ndarray) -> np.ndarray:
    return np.frexp(sizes)[1].astype(np.int64)


def _count_partitions(bands: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return 1.5 times the partitions required for the maximum Hamming distance, leaving slack for prefix filtering."""
    max_distance = (
        (1 << bands)
        * (threshold.denominator - threshold.numerator)
        // threshold.numerator
    )
    return np.maximum(MIN_PARTITIONS, 3 * (max_distance // 2 + 1) // 2)


def sign(
    shingles: np.ndarray,
    frequencies: np.ndarray,
    n_shared: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix-filtered signatures of all sets, concatenated, and the signature count per set.

    ``shingles`` and their document ``frequencies`` list the ``n_shared`` shared shingles of each set, sorted.
    Shingles unique to a set are omitted: they are guaranteed mismatches and are deducted from its mismatch budget.
    Each set gets signatures for its own size band and for the bands of any larger sets it could match.
    """
    max_sizes = max_candidate_size(sizes, n_shared, threshold)
    n_bands = _size_band(np.maximum(sizes, max_sizes)) - _size_band(sizes) + 1
    set_indices = lengths_to_parent_indices(n_bands)
    bands = expand_ranges(_size_band(sizes), n_bands)
    n_cells = SUB_PARTITIONS * _count_partitions(bands, threshold)
    cell_offsets = lengths_to_offsets(n_cells)

    shingle_indices = expand_ranges(
        lengths_to_offsets(n_shared)[set_indices], n_shared[set_indices]
    )
    set_band_indices = lengths_to_parent_indices(n_shared[set_indices])
    cells = cell_offsets[set_band_indices] + (
        (shingles[shingle_indices] >> np.uint64(33)).astype(np.int64)
        * n_cells[set_band_indices]
        >> 31
    )
    cell_hashes = segment_sums(
        hash64(shingles[shingle_indices]),
        lengths_to_offsets(np.bincount(cells, minlength=cell_offsets[-1])),
    )
    min_frequencies = np.full(cell_offsets[-1], _EMPTY_FREQUENCY)
    np.minimum.at(min_frequencies, cells, frequencies[shingle_indices].astype(np.int64))

    set_band_indices = lengths_to_parent_indices(n_cells)
    salts = hash64(bands[set_band_indices] << 40 | expand_ranges(0, n_cells))
    signatures = combine_hashes(
        salts, cell_hashes.reshape(-1, SUB_PARTITIONS)[:, _SUBSETS].sum(2).ravel()
    )
    order = np.lexsort(
        (
            signatures,
            set_band_indices << 31
            | min_frequencies.reshape(-1, SUB_PARTITIONS)[:, _SUBSETS].min(2).ravel(),
        )
    )

    # One mismatch can invalidate the first two signatures of a partition; the last one requires a second mismatch.
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    cost = np.zeros(len(order), np.int64)
    cost[np.sort(ranks.reshape(-1, SUB_PARTITIONS))[:, [0, -1]]] = 1
    cumulative_cost = lengths_to_offsets(cost)
    in_prefix = (
        cumulative_cost[:-1] - cumulative_cost[cell_offsets[set_band_indices]]
        <= (max_sizes - n_shared)[set_indices[set_band_indices]]
    )
    return signatures[order[in_prefix]], np.bincount(
        set_indices[set_band_indices[in_prefix]], minlength=len(sizes)
    )
