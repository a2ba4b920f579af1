"""Vectorised NumPy and Arrow helpers for use in tasks, where a batch of texts is one byte buffer plus offsets."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Constants of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent item index of each flattened element, given the item lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets. Unsigned 64-bit sums wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Group consecutive items into slices that exceed ``target_size`` by less than the size of their last item."""
    starts = np.flatnonzero(changes(lengths_to_offsets(sizes)[:-1] // target_size))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int, row_overhead_bytes: int = 64
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``target_bytes`` of ``text`` each, which bounds a task's working memory."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy() + row_overhead_bytes,
            target_bytes,
        ):
            yield batch[row_slice]


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as one contiguous array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary column with no nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = whole(texts.cast(pa.large_binary()))
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the values between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from the values between consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list column with no nulls."""
    column = whole(column)
    return column.flatten().to_numpy(), lengths_to_offsets(
        column.value_lengths().to_numpy()
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 starting at each byte offset, including ``len(data)``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def hash64(values: np.ndarray) -> np.ndarray:
    """Compute a bijective 64-bit hash (SplitMix64) of each integer."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Update each running hash with the next value in its sequence."""
    return hash64(hashes * _GOLDEN + next_values.astype(np.uint64, copy=False))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    lanes = sliding_uint64(data)

    def hash_lane(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        unused_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
        return combine_hashes(
            remaining_bytes.astype(np.uint64), lanes[positions] << unused_bits
        )

    hashes = hash_lane(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_lane_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, extra_lane_counts)
    byte_offsets = 8 * expand_ranges(1, extra_lane_counts)
    hashes[long_spans] += segment_sums(
        hash_lane(
            starts[span_indices] + byte_offsets, lengths[span_indices] - byte_offsets
        ),
        lengths_to_offsets(extra_lane_counts),
    )
    return hashes


def find_spans(
    labels: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of the same non-zero label within each text.

    Return the run starts, the run lengths and each text's offset into the runs.
    """
    is_boundary = np.append(changes(labels), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    nonzero_runs = np.flatnonzero(labels[boundaries[:-1]])
    starts = boundaries[nonzero_runs]
    return (
        starts,
        boundaries[nonzero_runs + 1] - starts,
        np.searchsorted(starts, offsets),
    )


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find words delimited by ASCII whitespace, in the format returned by ``find_spans``."""
    return find_spans(
        (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t")),
        offsets,
    )


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase the ASCII letters in a byte array."""
    return data + (data - np.uint8(ord("A")) < 26) * np.uint8(ord("a") - ord("A"))


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Run union-find over the ``(src, dst)`` edges in place, giving connected nodes their smallest root."""
    while (is_unmerged := roots[src] != roots[dst]).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
