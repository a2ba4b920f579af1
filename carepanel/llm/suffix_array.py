"""Suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and LCP arrays.

A suffix is *S-type* if it is smaller than the next suffix and *L-type* if it is larger. An S-type suffix right
after an L-type one is *LMS* (leftmost S-type). Once the LMS suffixes are sorted, two linear scans place the rest.
Texts end in a virtual sentinel that is smaller than every symbol, so they may contain any byte.
"""

import numpy as np

from carepanel.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    expand_ranges,
    find_runs,
    segment_sums,
)

_EMPTY = -1
_SMALL_SLOT_COUNT = 24
_SINGLE_STEPS = 256
_COMPARE_BATCH_SIZE = 1 << 15


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. A run of equal symbols takes the type of its last position."""
    starts, lengths = find_runs(text)
    symbols = text[starts]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], False), lengths)


def _scan(slots: np.ndarray, heads: np.ndarray, buckets: np.ndarray) -> None:
    """Scan ``slots`` left to right, inserting each suffix's predecessor at the head of its bucket.

    ``buckets[i]`` is the 1-based bucket of suffix ``i - 1``, or 0 if this scan doesn't place it. Slots are
    filled ahead of the scan, so everything up to the next empty slot can be processed in one vectorised step.
    """
    pos, window_size = 0, _SMALL_SLOT_COUNT
    slot_view = memoryview(slots)
    head_view = memoryview(heads)
    bucket_view = memoryview(buckets)
    while pos < len(slots):
        window = slots[pos : pos + window_size]
        min_index = int(window.argmin())
        ready = window[:min_index] if window[min_index] == _EMPTY else window
        if len(ready) < _SMALL_SLOT_COUNT:
            for suffix in slot_view[pos : pos + _SINGLE_STEPS]:
                if bucket := bucket_view[suffix]:
                    slot_view[head_view[bucket]] = suffix - 1
                    head_view[bucket] += 1
            pos += _SINGLE_STEPS
            continue
        target_buckets = buckets.take(ready)
        order = target_buckets.argsort(kind="stable")[
            len(target_buckets) - np.count_nonzero(target_buckets) :
        ]
        target_buckets = target_buckets.take(order)
        target_slots = (
            heads.take(target_buckets)
            + np.arange(len(target_buckets))
            - target_buckets.searchsorted(target_buckets)
        )
        slots[target_slots] = ready.take(order) - 1
        heads[target_buckets] = target_slots + 1
        pos = pos + len(ready)
        window_size = 2 * len(ready) + _SINGLE_STEPS


def _induce_suffix_type(
    text: np.ndarray, alphabet_size: int, type_mask: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Induce the order of the suffixes in ``type_mask`` from the sorted ``seeds``.

    Return them both merged with the seeds and on their own. Within a bucket, induced suffixes precede the seeds.
    """
    buckets = np.zeros(
        len(text) + 1, np.uint16 if alphabet_size < 1 << 16 else np.int32
    )
    buckets[1:] = text
    buckets[1:] += 1
    seed_buckets = buckets[1:].take(seeds)
    buckets[1:] *= type_mask
    induced_offsets = lengths_to_offsets(
        np.bincount(buckets, minlength=alphabet_size + 1)
        * (np.arange(alphabet_size + 1) > 0)
    )
    seed_offsets = lengths_to_offsets(
        np.bincount(seed_buckets, minlength=alphabet_size + 1)
    )

    slots = np.full(1 + induced_offsets[-1] + len(seeds), _EMPTY, np.int32)
    slots[0] = len(text)
    slots[induced_offsets[1:].take(seed_buckets) + np.arange(1, len(seeds) + 1)] = seeds
    is_induced = slots == _EMPTY
    _scan(slots, 1 + induced_offsets + seed_offsets, buckets)
    return slots[1:], slots[is_induced]


def _induced_sort(
    text: np.ndarray,
    alphabet_size: int,
    is_s_type: np.ndarray,
    lms_suffixes: np.ndarray,
) -> np.ndarray:
    """Return all suffixes in the order induced by ``lms_suffixes``."""
    _, l_suffixes = _induce_suffix_type(text, alphabet_size, ~is_s_type, lms_suffixes)
    # A right-to-left scan is equivalent to a left-to-right scan with the alphabet reversed.
    descending, _ = _induce_suffix_type(
        alphabet_size - 1 - text, alphabet_size, is_s_type, l_suffixes[::-1]
    )
    return descending[::-1]


def _rank_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the dense ranks of already sorted substrings. Equal substrings share a rank."""
    in_bounds = starts + lengths <= len(text)
    candidates = np.flatnonzero(
        (lengths[1:] == lengths[:-1]) & in_bounds[1:] & in_bounds[:-1]
    )
    left = expand_ranges(starts[candidates], lengths[candidates])
    right = left + np.repeat(
        starts[candidates + 1] - starts[candidates], lengths[candidates]
    )
    differs = np.ones(len(starts), bool)
    differs[candidates + 1] = (
        segment_sums(
            text.take(left) != text.take(right), lengths_to_offsets(lengths[candidates])
        )
        > 0
    )
    return np.cumsum(differs, dtype=np.int32) - 1


def build_suffix_array(text: np.ndarray, alphabet_size: int = 256) -> np.ndarray:
    """Return the start positions of all suffixes in sorted order, for symbols from 0 to ``alphabet_size - 1``."""
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    is_s_type = _classify_suffixes(text)
    lms_suffixes = (np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1).astype(
        np.int32
    )
    if len(lms_suffixes) > 1:
        lms_indices = np.full(len(text), _EMPTY, np.int32)
        lms_indices[lms_suffixes] = np.arange(len(lms_suffixes))
        lms_by_symbol = lms_suffixes[text[lms_suffixes].argsort(kind="stable")]
        order = lms_indices.take(
            _induced_sort(text, alphabet_size, is_s_type, lms_by_symbol)
        )
        order = order[order != _EMPTY]
        ranks = _rank_substrings(
            text,
            lms_suffixes[order],
            np.diff(lms_suffixes, append=len(text))[order] + 1,
        )
        if ranks[-1] + 1 < len(lms_suffixes):
            reduced_text = np.empty_like(ranks)
            reduced_text[order] = ranks
            order = build_suffix_array(reduced_text, int(ranks[-1]) + 1)
        lms_suffixes = lms_suffixes[order]
    return _induced_sort(text, alphabet_size, is_s_type, lms_suffixes)


def _common_prefix_lengths(
    text: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of positions. The stride grows as fewer pairs remain."""
    words = sliding_uint64(text)
    max_lengths = len(text) - np.maximum(left, right)
    matched, active = np.zeros(len(left), np.int64), np.flatnonzero(max_lengths)
    while len(active):
        steps = 8 * np.arange(
            1 + min(_COMPARE_BATCH_SIZE // len(active), matched[active[0]] // 8)
        )
        offsets = matched[active, None] + steps
        blocks = [
            words[np.minimum(starts[active, None] + offsets, len(text))]
            for starts in (left, right)
        ]
        mismatches = (blocks[0] ^ blocks[1]).view(np.uint8) != 0
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(active)), first_mismatch]
        matched[active] += np.where(has_mismatch, first_mismatch, mismatches.shape[1])
        active = active[~has_mismatch & (matched[active] < max_lengths[active])]
    return np.minimum(matched, max_lengths)


def build_permuted_lcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each position, how many leading bytes its suffix shares with the previous suffix in sorted order.

    Bytes are compared only for irreducible values; every other value is one less than at the previous position
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(text)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (predecessors[1:] == predecessors[:-1] + 1) & (
        text[:-1] == text.take(predecessors[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(~is_reducible)
    ends = irreducible + _common_prefix_lengths(
        text, irreducible, predecessors[irreducible]
    )
    return np.repeat(ends, np.diff(irreducible, append=size)) - np.arange(size)
