"""Find candidate duplicate windows in a corpus and route them to shards for comparison.

Every window has an anchor: a substring determined only by the window's content, so identical
windows have identical anchors and adjacent windows usually share one (mod-minimizers; Groot
Koerkamp and Pibiri, 2024). Windows whose anchor occurs in only one document are pruned. Every other
anchor is assigned a *route*, a partition key that sends all of its windows to the same shard.

The route is a hash of the region where the anchor first occurs, so a duplicated passage stays
together. The region shrinks as the anchor's frequency grows, which bounds the data volume per
route. Anchors too frequent for a single shard are assigned ``FREQUENT_ROUTE``, and their
windows are prefiltered individually using four-byte keys.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from carepanel.llm.arrays import (
    combine_hashes,
    changes,
    sliding_uint64,
    lengths_to_parent_indices,
    find_runs,
    hash64,
)
from carepanel.llm.exchange import (
    lookup_responses,
    read_sorted_records,
    pack_records,
    build_messages,
    to_bucketed_keys,
)

FREQUENT_ROUTE = 0
MIN_WINDOW_BYTES = 8

OCCURRENCE_DTYPE = np.dtype(
    [("key", "<u4"), ("place", "<u2"), ("count", "<u2"), ("documents", "u1")]
)
ROUTE_DTYPE = np.dtype([("key", "<u4"), ("route", "<u4")])

_WINDOW_DTYPE = np.dtype([("key", "<u4"), ("documents", "u1")])
_SHARED_WINDOW_DTYPE = np.dtype([("key", "<u4")])
_POSITION_BIN_BYTES = 256
_SLICE_BYTES = 1 << 16
_FEW_DOCUMENTS_THRESHOLD = 8
_TYPICAL_SEGMENT_WINDOWS = 64
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


class Segments(NamedTuple):
    """Runs of consecutive windows that share a document and an anchor, in document order."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    key: np.ndarray


def _find_anchor_runs(
    seeds: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and anchor hash of each run of windows that share an anchor."""
    seeds_per_window = window_size - 7
    num_anchor_positions = max(1, seeds_per_window // 2)
    num_candidate_seeds = min(2 * num_anchor_positions, seeds_per_window)
    num_windows = len(seeds) - seeds_per_window + 1
    # Pack the position into the low 32 bits so the sliding minimum preserves it and breaks ties leftmost.
    min_hashes = (
        (seeds ^ (seeds >> np.uint64(29))) * _HASH_MULTIPLIER
        >> np.uint64(32)
        << np.uint64(32)
    ).view(np.int64)
    min_hashes += np.arange(len(seeds))
    num_covered = 1
    while num_covered < num_candidate_seeds:
        step = min(num_covered, num_candidate_seeds - num_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered += step
    seed_pos = min_hashes[:num_windows].astype(np.int32)
    anchor_pos = seed_pos - np.int32(num_anchor_positions) * (
        seed_pos - np.arange(num_windows, dtype=np.int32) >= num_anchor_positions
    )
    run_starts = np.flatnonzero(changes(anchor_pos))
    anchor_pos = anchor_pos[run_starts].astype(np.int64)
    anchor_length = window_size - num_anchor_positions + 1
    hashes = hash64(seeds[anchor_pos + anchor_length - 8])
    for byte_offset in range(0, anchor_length - 8, 8):
        hashes = combine_hashes(hashes, seeds[anchor_pos + byte_offset])
    is_new_hash = changes(hashes)
    return run_starts[is_new_hash], hashes[is_new_hash]


def find_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int, num_buckets: int
) -> Segments:
    """Group all windows of the documents into segments."""
    num_windows = max(0, len(data) - window_size + 1)
    starts, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for chunk_start in range(0, num_windows, _SLICE_BYTES):
        chunk = data[chunk_start : chunk_start + _SLICE_BYTES + window_size - 1]
        run_starts, hashes = _find_anchor_runs(
            sliding_uint64(chunk)[: len(chunk) - 7].copy(), window_size
        )
        starts.append(chunk_start + run_starts)
        keys.append(to_bucketed_keys(hashes, num_buckets))
    starts, keys = np.concatenate(starts), np.concatenate(keys)

    doc_starts = offsets[offsets < num_windows]
    insert_indices = np.searchsorted(starts, doc_starts, "right")
    starts, keys = np.insert(starts, insert_indices, doc_starts), np.insert(
        keys, insert_indices, keys[insert_indices - 1]
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    window_counts = (
        np.minimum(
            np.append(starts[1:], num_windows), offsets[rows + 1] - window_size + 1
        )
        - starts
    )
    return Segments(
        *(column[window_counts > 0] for column in (rows, starts, window_counts, keys))
    )


def emit_anchor_occurrences(block_id: int, segments: Segments) -> pa.Table:
    """Emit each anchor's first position and counts in this block to the anchor's bucket.

    A long periodic segment is weighted as multiple occurrences.
    """
    order = np.argsort(segments.key)
    keys = segments.key[order]
    starts = segments.start[order]
    rows = segments.row[order]
    run_starts, run_lengths = find_runs(keys)
    doc_counts = np.add.reduceat(
        changes(np.sort(lengths_to_parent_indices(run_lengths) << 32 | rows)),
        run_starts,
        dtype=np.int64,
    )
    weighted_counts = np.add.reduceat(
        segments.windows[order] // _TYPICAL_SEGMENT_WINDOWS + 1, run_starts
    )
    position_bins = np.minimum.reduceat(starts, run_starts) // _POSITION_BIN_BYTES
    occurrences = pack_records(
        OCCURRENCE_DTYPE,
        keys[run_starts],
        position_bins,
        np.minimum(weighted_counts, 0xFFFF),
        np.minimum(doc_counts, 0xFF),
    )
    return build_messages(block_id, keys[run_starts] >> 32, occurrences)


def assign_routes(
    bucket_id: int, messages: pa.Table, frequency_threshold: int
) -> pa.Table:
    """Assign a route to each anchor found in multiple documents and send it to the blocks that reported it."""
    block_ids, occurrences = read_sorted_records(messages, OCCURRENCE_DTYPE)
    run_starts, run_lengths = find_runs(occurrences["key"])
    counts, doc_counts = (
        np.add.reduceat(occurrences[name].astype(np.int64), run_starts)
        for name in ("count", "documents")
    )

    is_shared = np.repeat(doc_counts > 1, run_lengths)
    run_starts, run_lengths, counts, doc_counts = (
        column[doc_counts > 1]
        for column in (run_starts, run_lengths, counts, doc_counts)
    )
    # Quantise region sizes to powers of 16 so that anchors with similar frequencies use the same regions.
    region_shift = 4 * (
        np.log2(np.maximum(frequency_threshold // counts, 1)).astype(np.int64) // 4
    )
    region_ids = (
        occurrences["place"][run_starts].astype(np.int64) >> region_shift << 8
        | region_shift
    )
    routes = combine_hashes(hash64(block_ids[run_starts]), region_ids) % np.uint64(
        0xFFFFFFFF
    ) + np.uint64(1)
    routes[
        (counts >= frequency_threshold) & (doc_counts > _FEW_DOCUMENTS_THRESHOLD)
    ] = FREQUENT_ROUTE
    return build_messages(
        bucket_id,
        block_ids[is_shared],
        pack_records(
            ROUTE_DTYPE, occurrences["key"][is_shared], np.repeat(routes, run_lengths)
        ),
    )


def select_routed_segments(
    segments: Segments, responses: pa.Table
) -> tuple[Segments, np.ndarray]:
    """Return the segments whose anchor was assigned a route, along with their routes."""
    has_route, routes = lookup_responses(segments.key, responses, ROUTE_DTYPE)
    return Segments(*(column[has_route] for column in segments)), routes[
        "route"
    ].astype(np.int64)


def emit_window_counts(
    sender_id: int, chunks: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Emit each window key's per-chunk document count, capped at 2, to its bucket. Chunks are ``(keys, doc_ids)``."""
    distinct_keys = [np.zeros(0, np.int64)]
    doc_counts = [np.zeros(0, np.uint8)]
    for keys, doc_ids in chunks:
        order = np.argsort(keys)
        run_starts, _ = find_runs(keys[order])
        has_multiple_docs = np.minimum.reduceat(
            doc_ids[order], run_starts
        ) < np.maximum.reduceat(doc_ids[order], run_starts)
        distinct_keys.append(keys[order[run_starts]])
        doc_counts.append(np.uint8(1) + has_multiple_docs)
    keys = np.concatenate(distinct_keys)
    return build_messages(
        sender_id,
        keys >> 32,
        pack_records(_WINDOW_DTYPE, keys, np.concatenate(doc_counts)),
    )


def find_shared_windows(bucket_id: int, messages: pa.Table) -> pa.Table:
    """Respond to each sender with those of its window keys whose total reported document count exceeds one."""
    sender_ids, windows = read_sorted_records(messages, _WINDOW_DTYPE)
    run_starts, run_lengths = find_runs(windows["key"])
    is_shared = np.repeat(
        np.add.reduceat(windows["documents"], run_starts, dtype=np.int64) > 1,
        run_lengths,
    )
    return build_messages(
        bucket_id,
        sender_ids[is_shared],
        pack_records(_SHARED_WINDOW_DTYPE, windows["key"][is_shared]),
    )


def is_duplicate_candidate(keys: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Return a mask of the keys that appear in the responses from ``find_shared_windows``."""
    return lookup_responses(keys, responses, _SHARED_WINDOW_DTYPE)[0]
