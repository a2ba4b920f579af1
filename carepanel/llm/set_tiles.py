"""Shingle set comparison within a chunk (a size-bounded part of a candidate group) or a tile (a pair of chunks)."""

import io
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from carepanel.llm.arrays import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    slice_by_size,
    expand_ranges,
    segment_sums,
    union_components,
)

ColumnOrArray = Column | np.ndarray

LINK_SCHEMA = "source bigint, target bigint"
LINKED_CHUNK_SCHEMA = "cell bigint, chunk bigint, chunks_met bigint, sources array<bigint>, targets array<bigint>, sets binary"

# Serialized dtype per item type. A signature collision only costs an extra comparison, so 32 bits are enough.
_ITEM_DTYPES = {"signatures": np.int32, "shingles": np.int64}
_PAIR_BATCH_SIZE = 1 << 20
# For items in at least this fraction of the sets, a matrix product column is cheaper than a posting list scan.
_FREQUENT_ITEM_SHARE = 1 / 16


def is_similar(
    overlap: ColumnOrArray,
    size: ColumnOrArray,
    other_size: ColumnOrArray,
    threshold: Fraction,
) -> ColumnOrArray:
    """Check whether the Jaccard similarity is at least ``threshold``, using integer arithmetic."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= (size + other_size) * threshold.numerator
    )


class _OverlapCounter:
    """Counts the items (shingles or signatures) that a set shares with each set in ``others``."""

    def __init__(self, column: pa.ChunkedArray, others: np.ndarray) -> None:
        values, self._offsets = flatten_lists(column)
        encoded = pa.array(values).dictionary_encode()
        self._items = encoded.indices.to_numpy()
        self._n_others = len(others)
        set_indices, items = self._entries(others)
        item_counts = np.bincount(items, minlength=len(encoded.dictionary))
        self._is_common = item_counts >= max(_FREQUENT_ITEM_SHARE * len(others), 4)
        self._columns, is_frequent = (
            np.cumsum(self._is_common) - 1,
            self._is_common[items],
        )
        self._matrix = self._indicators(
            set_indices[is_frequent], items[is_frequent], len(others)
        ).T
        self._holders = set_indices[~is_frequent][np.argsort(items[~is_frequent])]
        self._n_holders = item_counts * ~self._is_common
        self._first_holder = lengths_to_offsets(self._n_holders)

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._offsets[rows + 1] - self._offsets[rows]
        return (
            lengths_to_parent_indices(lengths),
            self._items[expand_ranges(self._offsets[rows], lengths)],
        )

    def _indicators(
        self, rows: np.ndarray, items: np.ndarray, n_rows: int
    ) -> np.ndarray:
        matrix = np.zeros((n_rows, self._is_common.sum()), np.float32)
        matrix[rows, self._columns[items]] = 1
        return matrix

    def work(self) -> np.ndarray:
        """Estimate the cost of comparing each set, in array elements."""
        return segment_sums(self._n_holders[self._items], self._offsets) + sum(
            self._matrix.shape
        )

    def of(self, rows: np.ndarray) -> np.ndarray:
        """Return the overlap counts as a ``len(rows)`` by ``len(others)`` matrix."""
        set_indices, items = self._entries(rows)
        is_frequent = self._is_common[items]
        posting_lengths = self._n_holders[items]
        counts = (
            self._indicators(set_indices[is_frequent], items[is_frequent], len(rows))
            @ self._matrix
        ).astype(np.int64)
        matched_sets = self._holders[
            expand_ranges(self._first_holder[items], posting_lengths)
        ]
        pair_indices = (
            np.repeat(set_indices * self._n_others, posting_lengths) + matched_sets
        )
        return counts + np.bincount(pair_indices, minlength=counts.size).reshape(
            counts.shape
        )


def _iter_similar_pairs(
    sets: pa.Table, rows: np.ndarray, others: np.ndarray, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of pairs from ``rows`` and ``others`` that share a signature and meet the Jaccard threshold."""
    if not len(rows):
        return
    signature_overlap, shingle_overlap = (
        _OverlapCounter(sets[name], others) for name in _ITEM_DTYPES
    )
    sizes = sets["size"].to_numpy()
    for batch in slice_by_size(
        (signature_overlap.work() + shingle_overlap.work())[rows], _PAIR_BATCH_SIZE
    ):
        is_candidate = (signature_overlap.of(rows[batch]) > 0) & (
            rows[batch, None] != others
        )
        candidate_rows = rows[batch][is_candidate.any(axis=1)]
        is_candidate = is_candidate[is_candidate.any(axis=1)]
        meets_threshold = is_similar(
            shingle_overlap.of(candidate_rows),
            sizes[candidate_rows, None],
            sizes[others],
            threshold,
        )
        left, right = np.nonzero(is_candidate & meets_threshold)
        yield candidate_rows[left], others[right]


def _link_clusters(
    sets: pa.Table, rows: np.ndarray, others: np.ndarray, threshold: Fraction
) -> pa.Table:
    """Link each ``label`` to the smallest label in its connected component of similar pairs, omitting self-links."""
    labels, cluster_ids = np.unique(sets["label"].to_numpy(), return_inverse=True)
    roots = np.arange(len(labels))
    for left, right in _iter_similar_pairs(sets, rows, others, threshold):
        union_components(roots, cluster_ids[left], cluster_ids[right])
    return pa.table({"source": labels, "target": labels[roots]}).filter(
        labels != labels[roots]
    )


def _serialize_sets(sets: pa.Table) -> bytes:
    """Serialize sets with dictionary and delta encoding, since sets in one group share most of their items."""
    arrays = {name: sets[name].to_numpy() for name in ("label", "size")}
    for name, dtype in _ITEM_DTYPES.items():
        values, offsets = flatten_lists(sets[name])
        dictionary, items, item_counts = np.unique(
            values.astype(dtype), return_inverse=True, return_counts=True
        )
        # Sort by frequency so that items that always co-occur become adjacent and their deltas form runs of 1.
        order = np.argsort(item_counts, kind="stable")
        arrays[name], items = dictionary[order], np.argsort(order)[items]
        deltas = np.diff(
            np.sort(
                lengths_to_parent_indices(np.diff(offsets)) * len(arrays[name]) + items
            ),
            prepend=0,
        )
        arrays[f"{name}_gaps"] = deltas.astype(np.min_scalar_type(deltas.max()))
    np.savez_compressed(buffer := io.BytesIO(), **arrays)
    return buffer.getvalue()


def _deserialize_sets(packed: bytes) -> pa.Table:
    arrays = dict(np.load(io.BytesIO(packed)))
    for name in _ITEM_DTYPES:
        set_indices, items = np.divmod(
            np.cumsum(arrays.pop(f"{name}_gaps"), dtype=np.int64), len(arrays[name])
        )
        arrays[name] = to_list_array(
            arrays[name][items], lengths_to_offsets(np.bincount(set_indices))
        )
    return pa.table(arrays)


def link_chunk(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Return one ``LINKED_CHUNK_SCHEMA`` row with a chunk's cluster links, plus its sets if there are other chunks."""
    _, cluster_ids, cluster_sizes = np.unique(
        sets["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    links = _link_clusters(
        sets,
        np.flatnonzero(cluster_ids != cluster_sizes.argmax()),
        np.arange(len(sets)),
        threshold,
    )
    serialized_sets = _serialize_sets(sets) if sets["n_chunks"][0].as_py() > 1 else None
    link_columns = {
        f"{name}s": pa.array([links[name].to_numpy()], pa.list_(pa.int64()))
        for name in links.column_names
    }
    chunk_columns = {name: sets[name][:1] for name in ("cell", "chunk", "chunks_met")}
    return pa.table(
        chunk_columns
        | link_columns
        | {"sets": pa.array([serialized_sets], pa.binary())}
    )


def link_tile(chunks: pa.Table, threshold: Fraction) -> pa.Table:
    """Return ``LINK_SCHEMA`` rows linking the clusters of two serialized chunks. Empty chunks have no input row."""
    tables = sorted(map(_deserialize_sets, chunks["sets"].to_pylist()), key=len)
    sets = pa.concat_tables(tables)
    return _link_clusters(
        sets, *np.split(np.arange(len(sets)), [-len(tables[-1])]), threshold
    )


def count_similar_documents(sets: pa.Table, threshold: Fraction) -> pa.Table:
    """For each set, sum ``holders`` over the similar sets in the tile's other ``chunk``, or in its only chunk."""
    chunk_ids = sets["chunk"].to_numpy()
    doc_counts = sets["holders"].to_numpy()
    n_links = np.zeros(len(sets), np.int64)
    low, high = (sets[name][0].as_py() for name in ("low", "high"))
    for left, right in _iter_similar_pairs(
        sets,
        np.flatnonzero(chunk_ids == low),
        np.flatnonzero(chunk_ids == high),
        threshold,
    ):
        np.add.at(n_links, left, doc_counts[right])
        np.add.at(n_links, right, doc_counts[left] * (low != high))
    return sets.select(["digest"]).append_column("n_links", pa.array(n_links))
