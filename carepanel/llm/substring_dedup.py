"""Exact substring deduplication with sharded suffix arrays: removes text that occurs in an earlier document.

1. Documents are hash-partitioned into blocks, and the ``anchors`` module finds candidate duplicate windows.
2. Candidate windows are extracted as passages and shuffled so that identical windows land in the same shard.
3. Each shard builds a suffix array. Suffixes with a common prefix of at least the window length start
   with the same window, and every occurrence outside the group's earliest document is a duplicate.
4. Duplicates are shuffled back to their blocks and merged into spans.

Passages around a very frequent anchor would skew one shard. They are partitioned by content hash
instead, deduplicated to their earliest document, and then repartitioned by individual window. A window's
bytes are only shuffled if its key shows that it may occur in another document.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from carepanel.llm.anchors import (
    FREQUENT_ROUTE,
    MIN_WINDOW_BYTES,
    find_shared_windows,
    assign_routes,
    find_segments,
    is_duplicate_candidate,
    emit_anchor_occurrences,
    emit_window_counts,
    select_routed_segments,
)
from carepanel.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    changes,
    hash_spans,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    slice_by_size,
    expand_ranges,
    find_runs,
    find_spans,
    whole,
)
from carepanel.llm.corpus import select_id_and_text, text_or_empty
from carepanel.llm.exchange import (
    MESSAGE_SCHEMA,
    choose_bucket_count,
    group_by_bucket,
    pack_records,
    settle,
    to_bucketed_keys,
    total_text_bytes,
)
from carepanel.llm.suffix_array import build_permuted_lcp_array, build_suffix_array
from carepanel.operators.relational import null_safe_join

# A location is a byte range in a document. The text hash distinguishes rows that share an ID. Contiguous
# repetitions of a window share one location: if it is a duplicate, so are the next ``overhang`` bytes.
_DOCUMENT_FIELDS = [("doc_id", "<i8"), ("text_hash", "<i8"), ("block", "<u4")]
_LOCATION_DTYPE = np.dtype(
    [
        *_DOCUMENT_FIELDS,
        ("start", "<i4"),
        ("length", "<i4"),
        ("overhang", "<i4"),
        ("route", "<u4"),
    ]
)
_FOR_SHARD = "shard"
_FOR_SPLITTING = "split"
_REPEATED = "repeated"
_SHUFFLE_SCHEMA = "kind string, bucket bigint, places binary, texts binary"
_SPANS_SCHEMA = (
    "doc_id bigint, text_hash bigint, spans array<struct<start: int, stop: int>>"
)
_WINDOW_BATCH_SIZE = 1 << 16


class _Passages(NamedTuple):
    places: np.ndarray
    texts: pa.Array

    def take(self, rows: np.ndarray) -> "_Passages":
        return _Passages(self.places.take(rows), self.texts.take(rows))


def _pack_by_bucket(
    kind: str, bucket_ids: np.ndarray, places: np.ndarray, texts: pa.Array | None = None
) -> pa.Table:
    """Return one row per bucket with its packed locations and their concatenated texts."""
    order = np.argsort(bucket_ids, kind="stable")
    bounds = np.append(find_runs(bucket_ids[order])[0], len(order))
    data, offsets = flatten_bytes(
        pa.repeat(b"", len(order)) if texts is None else texts.take(order)
    )
    return pa.table(
        {
            "kind": pa.repeat(kind, len(bounds) - 1),
            "bucket": bucket_ids[order[bounds[:-1]]].astype(np.int64),
            "places": to_binary_array(places.take(order), bounds),
            "texts": to_binary_array(data, offsets[bounds]),
        }
    )


def _pack_duplicates(*location_arrays: np.ndarray) -> pa.Table:
    locations = np.concatenate(location_arrays)
    return _pack_by_bucket(_REPEATED, locations["block"], locations)


def _unpack_passages(shipments: pa.Table) -> _Passages:
    locations = flatten_bytes(shipments["places"])[0].view(_LOCATION_DTYPE)
    return _Passages(
        locations,
        to_binary_array(
            flatten_bytes(shipments["texts"])[0],
            lengths_to_offsets(locations["length"]),
        ),
    )


def _slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    batches = [
        to_binary_array(
            data[expand_ranges(starts[rows], lengths[rows])],
            lengths_to_offsets(lengths[rows]),
        )
        for rows in slice_by_size(lengths, 1 << 20)
    ]
    return pa.concat_arrays([pa.array([], pa.binary()), *batches])


def _deduplicate_passages(passages: _Passages) -> tuple[_Passages, np.ndarray]:
    """Return each passage's occurrences in its earliest document, and the locations of its later duplicates."""
    group_ids = pc.dictionary_encode(passages.texts).indices.to_numpy()
    doc_ids = passages.places["doc_id"]
    min_doc_ids = np.full(len(group_ids), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[group_ids]
    return passages.take(np.flatnonzero(~is_duplicate)), passages.places[is_duplicate]


def _partition_by_content(kind: str, passages: _Passages, n_buckets: int) -> pa.Table:
    (locations, texts), duplicates = _deduplicate_passages(passages)
    data, offsets = flatten_bytes(texts)
    locations["route"] = hash_spans(data, offsets[:-1], np.diff(offsets))
    return pa.concat_tables(
        [
            _pack_by_bucket(kind, locations["route"] % n_buckets, locations, texts),
            _pack_duplicates(duplicates),
        ]
    )


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])


def _extract_passages(
    block: int, docs: pa.Table, responses: pa.Table, window: int, n_buckets: int
) -> pa.Table:
    data, offsets = flatten_bytes(docs["text"])
    segments, routes = select_routed_segments(
        find_segments(data, offsets, window, n_buckets), responses
    )
    skipped_bytes = segments.start - lengths_to_offsets(segments.windows)[:-1]
    run_starts, _ = find_runs(
        segments.row, skipped_bytes, routes, segments.key * (routes == FREQUENT_ROUTE)
    )
    rows, starts, routes = (
        segments.row[run_starts],
        segments.start[run_starts],
        routes[run_starts],
    )
    lengths = np.add.reduceat(segments.windows, run_starts) + window - 1
    doc_keys = (docs[name].to_numpy()[rows] for name in ("doc_id", "text_hash"))
    locations = pack_records(
        _LOCATION_DTYPE, *doc_keys, block, starts - offsets[rows], lengths, 0, routes
    )
    passages = _Passages(locations, _slice_bytes(data, starts, lengths))
    regular, frequent = (
        passages.take(np.flatnonzero(mask))
        for mask in (routes != FREQUENT_ROUTE, routes == FREQUENT_ROUTE)
    )
    shard_rows = _pack_by_bucket(
        _FOR_SHARD, regular.places["route"] % n_buckets, *regular
    )
    return pa.concat_tables(
        [shard_rows, _partition_by_content(_FOR_SPLITTING, frequent, n_buckets)]
    )


def _collapse_periodic_windows(windows: _Passages, sources: np.ndarray) -> _Passages:
    """Keep one window per run of identical, overlapping windows in a source passage, so periodic text yields few."""
    group_ids = pc.dictionary_encode(windows.texts).indices.to_numpy()
    order = np.argsort(group_ids, kind="stable")
    starts = windows.places["start"][order]
    gap_counts = np.cumsum(np.diff(starts, prepend=0) > windows.places["length"])
    run_starts, run_lengths = find_runs(group_ids[order], sources[order], gap_counts)
    collapsed = windows.take(order[run_starts])
    collapsed.places["overhang"] = (
        starts[run_starts + run_lengths - 1] - starts[run_starts]
    )
    return collapsed


def _iter_window_keys(
    passages: _Passages, window: int, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the bucketed hash key and document ID of every window in the passages, in batches."""
    (data, offsets), window_offsets = flatten_bytes(passages.texts), lengths_to_offsets(
        passages.places["length"] - window + 1
    )
    for batch_start in range(0, window_offsets[-1], _WINDOW_BATCH_SIZE):
        window_indices = np.arange(
            batch_start, min(batch_start + _WINDOW_BATCH_SIZE, window_offsets[-1])
        )
        rows = np.searchsorted(window_offsets, window_indices, "right") - 1
        starts = offsets[rows] + window_indices - window_offsets[rows]
        hashes = hash_spans(
            data[starts[0] : starts[-1] + window],
            starts - starts[0],
            np.full(len(rows), window),
        )
        yield to_bucketed_keys(hashes, n_buckets), passages.places["doc_id"][rows]


def _split_into_windows(
    shipments: pa.Table, responses: pa.Table, window: int, n_buckets: int
) -> pa.Table:
    passages, duplicates = _deduplicate_passages(_unpack_passages(shipments))
    (data, offsets), window_offsets = flatten_bytes(passages.texts), lengths_to_offsets(
        passages.places["length"] - window + 1
    )
    keys = np.concatenate(
        [
            np.zeros(0, np.int64),
            *(
                batch_keys
                for batch_keys, _ in _iter_window_keys(passages, window, n_buckets)
            ),
        ]
    )
    candidates = np.flatnonzero(is_duplicate_candidate(keys, responses))
    tables = [_pack_duplicates(duplicates)]
    for batch_start in range(0, len(candidates), _WINDOW_BATCH_SIZE):
        window_indices = candidates[batch_start : batch_start + _WINDOW_BATCH_SIZE]
        rows = np.searchsorted(window_offsets, window_indices, "right") - 1
        locations = passages.places.take(rows)
        relative_starts = window_indices - window_offsets[rows]
        locations["start"] += relative_starts
        locations["length"] = window
        windows = _Passages(
            locations,
            _slice_bytes(data, offsets[rows] + relative_starts, locations["length"]),
        )
        tables.append(
            _partition_by_content(
                _FOR_SHARD, _collapse_periodic_windows(windows, rows), n_buckets
            )
        )
    return pa.concat_tables(tables)


def _find_duplicates_in_shard(
    places: np.ndarray, texts: pa.Array, window: int
) -> np.ndarray:
    """Return the locations covered by windows that also occur in a passage of an earlier document."""
    text, offsets = flatten_bytes(texts)
    suffixes = build_suffix_array(text)
    group_starts = np.flatnonzero(
        (build_permuted_lcp_array(text, suffixes) < window).take(suffixes)
    )

    # Passages are concatenated, so a window that crosses a passage boundary gets a sentinel instead of a document.
    sentinel = np.int32(len(places))
    doc_ranks = np.repeat(
        np.unique(places["doc_id"], return_inverse=True)[1].astype(np.int32),
        places["length"],
    )
    doc_ranks[(offsets[1:, None] - np.arange(1, window)).ravel()] = sentinel
    doc_ranks = doc_ranks.take(suffixes)
    min_doc_ranks = np.repeat(
        np.minimum.reduceat(doc_ranks, group_starts),
        np.diff(group_starts, append=len(text)),
    )
    is_duplicate = np.zeros(len(text), bool)
    is_duplicate[suffixes[(doc_ranks > min_doc_ranks) & (doc_ranks != sentinel)]] = True

    starts, counts, run_offsets = find_spans(is_duplicate, offsets)
    rows = lengths_to_parent_indices(np.diff(run_offsets))
    duplicates = places.take(rows)
    duplicates["start"] += starts - offsets[rows]
    duplicates["length"] = counts + window - 1
    return duplicates


def _search_shards(shipments: pa.Table, window: int, shard_bytes: int) -> pa.Table:
    """Group a bucket's routes into shards and search each shard for duplicates."""
    passages, duplicates = _deduplicate_passages(_unpack_passages(shipments))
    locations, texts = passages.take(
        np.argsort(passages.places["route"], kind="stable")
    )
    route_starts, _ = find_runs(locations["route"])
    bounds = np.append(route_starts, len(locations))
    duplicate_batches = [duplicates]
    for routes in slice_by_size(
        np.add.reduceat(locations["length"].astype(np.int64), route_starts), shard_bytes
    ):
        rows = slice(bounds[routes.start], bounds[routes.stop])
        duplicate_batches.append(
            _find_duplicates_in_shard(locations[rows], texts[rows], window)
        )
    return _pack_duplicates(*duplicate_batches)


def _merge_spans(shipments: pa.Table) -> pa.Table:
    locations = flatten_bytes(shipments["places"])[0].view(_LOCATION_DTYPE)
    locations = locations.take(
        np.lexsort((locations["start"], locations["text_hash"], locations["doc_id"]))
    )
    is_new_document = changes(locations["doc_id"], locations["text_hash"])
    # Put the document index in the high 32 bits so that a single running maximum works across all documents.
    starts = np.cumsum(is_new_document) << 32 | locations["start"]
    max_stops = np.maximum.accumulate(
        starts + locations["length"] + locations["overhang"]
    )
    span_start_rows = np.flatnonzero(starts > np.append(-1, max_stops[:-1]))
    stops = max_stops[np.append(span_start_rows[1:], len(locations)) - 1].astype(
        np.int32
    )
    spans = pa.StructArray.from_arrays(
        [locations["start"][span_start_rows], stops], ["start", "stop"]
    )
    offsets = np.append(
        np.flatnonzero(is_new_document[span_start_rows]), len(span_start_rows)
    )
    doc_keys = {
        name: locations[name][is_new_document] for name in ("doc_id", "text_hash")
    }
    return pa.table(doc_keys | {"spans": to_list_array(spans, offsets)})


def find_duplicate_spans(
    docs: DataFrame,
    window: int = 50,
    block_bytes: int = 8 << 20,
    shard_bytes: int = 2 << 20,
    frequent_from: int = 4096,
) -> DataFrame:
    """Find the maximal byte ``spans`` covered by windows that also occur in a document with a smaller ID.

    Returns one row per ``doc_id`` and ``text_hash`` (``xxhash64``) with at least one span. The result is exact:
    hashes only route windows to shards, where their bytes are compared. Each task holds about
    ``block_bytes`` of text and indexes ``shard_bytes`` at a time, and an anchor is considered frequent
    at ``frequent_from`` or more occurrences. These three tuning parameters do not affect the result.
    """
    if window < MIN_WINDOW_BYTES:
        raise ValueError(f"A window needs at least {MIN_WINDOW_BYTES} bytes.")
    texts_df = select_id_and_text(docs).filter(
        col("doc_id").isNotNull() & (octet_length("text") >= window)
    )
    n_buckets = choose_bucket_count(
        docs.sparkSession, total_text_bytes(texts_df), block_bytes
    )

    def emit_anchors(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        segments = find_segments(
            *flatten_bytes(_sort_documents(block)["text"]), window, n_buckets
        )
        return emit_anchor_occurrences(key[0].as_py(), segments)

    def route_anchors(key: tuple[pa.Scalar], messages: pa.Table) -> pa.Table:
        return assign_routes(key[0].as_py(), messages, frequent_from)

    def extract_passages(
        key: tuple[pa.Scalar], block: pa.Table, responses: pa.Table
    ) -> pa.Table:
        return _extract_passages(
            key[0].as_py(), _sort_documents(block), responses, window, n_buckets
        )

    def count_windows(key: tuple[pa.Scalar], shipments: pa.Table) -> pa.Table:
        passages, _ = _deduplicate_passages(_unpack_passages(shipments))
        return emit_window_counts(
            key[0].as_py(), _iter_window_keys(passages, window, n_buckets)
        )

    def find_candidates(key: tuple[pa.Scalar], messages: pa.Table) -> pa.Table:
        return find_shared_windows(key[0].as_py(), messages)

    def split_passages(shipments: pa.Table, responses: pa.Table) -> pa.Table:
        return _split_into_windows(shipments, responses, window, n_buckets)

    def group_into_blocks() -> GroupedData:
        hashed_df = texts_df.select(
            "doc_id", xxhash64("text").alias("text_hash"), col("text").cast("binary")
        )
        return group_by_bucket(
            hashed_df.withColumn(
                "bucket", pmod(xxhash64("doc_id", "text_hash"), n_buckets)
            ),
            n_buckets,
        )

    def filter_and_group(shipments: DataFrame, kind: str) -> GroupedData:
        return group_by_bucket(shipments.filter(col("kind") == kind), n_buckets)

    routes_df = group_by_bucket(
        group_into_blocks().applyInArrow(emit_anchors, MESSAGE_SCHEMA), n_buckets
    ).applyInArrow(route_anchors, MESSAGE_SCHEMA)
    passages_df = settle(
        group_into_blocks()
        .cogroup(group_by_bucket(routes_df, n_buckets))
        .applyInArrow(extract_passages, _SHUFFLE_SCHEMA)
    )
    window_counts = group_by_bucket(
        filter_and_group(passages_df, _FOR_SPLITTING).applyInArrow(
            count_windows, MESSAGE_SCHEMA
        ),
        n_buckets,
    )
    candidates = group_by_bucket(
        window_counts.applyInArrow(find_candidates, MESSAGE_SCHEMA), n_buckets
    )
    frequent_passages = filter_and_group(
        passages_df.toDF(*passages_df.columns), _FOR_SPLITTING
    )
    windows_df = frequent_passages.cogroup(candidates).applyInArrow(
        split_passages, _SHUFFLE_SCHEMA
    )
    passages_df = passages_df.unionByName(settle(windows_df))
    shards = filter_and_group(passages_df, _FOR_SHARD)
    duplicates_df = shards.applyInArrow(
        lambda shipments: _search_shards(shipments, window, shard_bytes),
        _SHUFFLE_SCHEMA,
    )
    return settle(
        filter_and_group(
            passages_df.unionByName(duplicates_df), _REPEATED
        ).applyInArrow(_merge_spans, _SPANS_SCHEMA)
    )


def _iter_bytes_outside_spans(
    text: bytes, spans: list[dict[str, int]]
) -> Iterator[bytes]:
    position = 0
    for span in spans:
        yield text[position : span["start"]]
        position = span["stop"]
    yield text[position:]


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    fragments_by_doc = [
        list(_iter_bytes_outside_spans(text or b"", doc_spans))
        for text, doc_spans in zip(texts.to_pylist(), spans.to_pylist())
    ]
    kept_bytes = pa.array(
        [b"".join(fragments) for fragments in fragments_by_doc], pa.binary()
    )
    kept_text = pa.array(
        [
            "".join(fragment.decode(errors="ignore") for fragment in fragments)
            for fragments in fragments_by_doc
        ],
        pa.string(),
    )
    return pa.StructArray.from_arrays(
        [whole(kept_bytes), whole(kept_text)], ["bytes", "text"]
    )


def remove_repeats(
    docs: DataFrame, window: int = 50, **tuning_options: int
) -> DataFrame:
    """Return each ``document`` (a struct of all input columns) with its duplicate ``spans`` and remaining text.

    A byte is removed if it lies in a ``window``-byte substring of the UTF-8 text that also occurs in a document
    with a smaller ``doc_id``. ``kept_bytes`` holds exactly the remaining bytes. ``kept_text`` also drops partial
    characters left at span boundaries. ``tuning_options`` are forwarded to ``find_duplicate_spans``.

    Each input row produces one output row. A null text is treated as empty, and its ``kept_text`` stays null.
    Rows that share an ID are not deduplicated against each other, and rows with a null ID are excluded from
    matching. Very long texts are processed in full, and empty input produces empty output.
    """
    keyed_df = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
        struct("*").alias("document"),
    )
    joined_df = null_safe_join(
        keyed_df,
        find_duplicate_spans(docs, window, **tuning_options),
        ["doc_id", "text_hash"],
    )
    text = col("document.text").cast("string")
    has_duplicates = col("spans").isNotNull()
    spans = coalesce("spans", array())
    # Nondeterministic so that a filter on the kept text reuses the result instead of starting a second Python worker per task.
    remove_spans_udf = arrow_udf(
        _remove_spans, "bytes binary, text string"
    ).asNondeterministic()
    return joined_df.withColumn(
        "kept", remove_spans_udf(when(has_duplicates, text.cast("binary")), spans)
    ).select(
        "doc_id",
        "document",
        spans.alias("spans"),
        when(has_duplicates | text.isNull(), col("kept.bytes"))
        .otherwise(text.cast("binary"))
        .alias("kept_bytes"),
        when(has_duplicates, col("kept.text")).otherwise(text).alias("kept_text"),
    )
