"""Shingle sets for a corpus, pruned to the shingles shared between texts, and their signatures.

Texts are hash-partitioned into blocks. Each block sends its shingle counts to the buckets, which
aggregate them and respond with the document frequency of each shingle that occurs in multiple texts.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import pmod, xxhash64

from carepanel.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
    find_runs,
    segment_sums,
)
from carepanel.llm.exchange import (
    MESSAGE_SCHEMA,
    group_by_bucket,
    lookup_responses,
    read_sorted_records,
    pack_records,
    build_messages,
    settle,
    to_bucketed_keys,
)
from carepanel.llm.signatures import max_candidate_size, build_shingle_sets, sign
from carepanel.operators.relational import union_by_name

_COUNT_DTYPE = np.dtype([("key", "<u4"), ("count", "u1")])
_FREQUENCY_DTYPE = np.dtype([("key", "<u4"), ("count", "<u2")])
_SET_SCHEMA = """doc_id bigint, digest binary, size bigint, reach bigint, shingles array<bigint>,
    signatures array<bigint>"""
_SIGNATURE_BATCH_SIZE = 1 << 16


def _deduplicate_texts(block: pa.Table) -> pa.Table:
    """Keep one row per ``(doc_id, digest)``, dropping keys that a null-text tombstone row marks as duplicates."""
    keys = list(zip(block["doc_id"].to_pylist(), block["digest"].to_pylist()))
    duplicate_keys = {
        key
        for key, is_tombstone in zip(keys, block["text"].is_null().to_pylist())
        if is_tombstone
    }
    row_by_key = {key: row for row, key in enumerate(keys) if key not in duplicate_keys}
    return block.take(pa.array(row_by_key.values(), pa.int64()))


def _count_shingles_by_bucket(
    block_id: int, block: pa.Table, shingle_words: int, n_buckets: int
) -> pa.Table:
    keys = np.sort(
        to_bucketed_keys(build_shingle_sets(block["text"], shingle_words)[0], n_buckets)
    )
    run_starts, counts = find_runs(keys)
    return build_messages(
        block_id,
        keys[run_starts] >> 32,
        pack_records(_COUNT_DTYPE, keys[run_starts], np.minimum(counts, 0xFF)),
    )


def _lookup_shingle_frequencies(key: tuple[pa.Scalar], parcels: pa.Table) -> pa.Table:
    block_ids, records = read_sorted_records(parcels, _COUNT_DTYPE)
    run_starts, run_lengths = find_runs(records["key"])
    totals = np.repeat(
        np.add.reduceat(records["count"], run_starts, dtype=np.int64), run_lengths
    )
    is_shared = totals > 1
    responses = pack_records(
        _FREQUENCY_DTYPE,
        records["key"][is_shared],
        np.minimum(totals[is_shared], 0xFFFF),
    )
    return build_messages(key[0].as_py(), block_ids[is_shared], responses)


def _compute_block_signatures(
    block: pa.Table,
    responses: pa.Table,
    shingle_words: int,
    threshold: Fraction,
    n_buckets: int,
) -> pa.Table:
    shingles, sizes = build_shingle_sets(block["text"], shingle_words)
    is_shared, frequency_records = lookup_responses(
        to_bucketed_keys(shingles, n_buckets), responses, _FREQUENCY_DTYPE
    )
    n_shared = segment_sums(is_shared, lengths_to_offsets(sizes))

    is_candidate = (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    ) & block["doc_id"].is_valid().to_numpy()
    shingle_mask = np.repeat(is_candidate, n_shared)
    offsets = lengths_to_offsets(n_shared * is_candidate)
    shingles = shingles[is_shared][shingle_mask]
    frequencies = frequency_records["count"][shingle_mask]
    signatures = [np.zeros(0, np.uint64)]
    n_signatures = np.zeros(len(sizes), np.int64)
    for batch in slice_by_size(sizes[is_candidate] + 64, _SIGNATURE_BATCH_SIZE):
        rows = np.flatnonzero(is_candidate)[batch]
        shingle_slice = slice(offsets[rows[0]], offsets[rows[-1] + 1])
        batch_signatures, n_signatures[rows] = sign(
            shingles[shingle_slice],
            frequencies[shingle_slice],
            n_shared[rows],
            sizes[rows],
            threshold,
        )
        signatures.append(batch_signatures)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "digest": block["digest"],
            "size": sizes,
            "reach": max_candidate_size(sizes, n_shared, threshold) * is_candidate,
            "shingles": to_list_array(shingles.view(np.int64), offsets),
            "signatures": to_list_array(
                np.concatenate(signatures).view(np.int64),
                lengths_to_offsets(n_signatures),
            ),
        }
    )


def build_shingle_signatures(
    texts_df: DataFrame,
    duplicates_df: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    n_buckets: int,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``digest`` that is in ``texts_df`` but not in ``duplicates_df``.

    ``size`` is the text's total shingle count, and ``reach`` is the size of the largest set it could match. If it
    has too many unique shingles to match any set, ``reach`` is 0 and ``shingles`` and ``signatures`` are empty.
    """

    def count_shingles(key: tuple[pa.Scalar], block: pa.Table) -> pa.Table:
        return _count_shingles_by_bucket(
            key[0].as_py(), _deduplicate_texts(block), shingle_words, n_buckets
        )

    def compute_signatures(block: pa.Table, responses: pa.Table) -> pa.Table:
        return _compute_block_signatures(
            _deduplicate_texts(block), responses, shingle_words, threshold, n_buckets
        )

    def group_into_blocks() -> GroupedData:
        combined_df = union_by_name(
            [texts_df, duplicates_df.select("doc_id", "digest")]
        )
        return group_by_bucket(
            combined_df.withColumn(
                "bucket", pmod(xxhash64("doc_id", "digest"), n_buckets)
            ),
            n_buckets,
        )

    responses_df = group_by_bucket(
        group_into_blocks().applyInArrow(count_shingles, MESSAGE_SCHEMA), n_buckets
    ).applyInArrow(_lookup_shingle_frequencies, MESSAGE_SCHEMA)
    return settle(
        group_into_blocks()
        .cogroup(group_by_bucket(responses_df, n_buckets))
        .applyInArrow(compute_signatures, _SET_SCHEMA)
    )
