"""Bin-pack pieces into as few training sequences as possible, without splitting them further.

Only the length histogram is collected to the driver. The resulting plan assigns a sequence and
offset to the n-th piece of each length, so the executors only need to rank the pieces.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    sort_array,
    struct,
    when,
    xxhash64,
)

from carepanel.llm.configurations import LENGTH_CLASSES, PackingPattern, plan_sequences
from carepanel.llm.prefix_sums import with_exclusive_prefix_sum
from carepanel.operators.relational import with_columns
from carepanel.workspace import materialise

MAX_BROADCAST_SLOTS = 1_000_000

_SLOT_FIELDS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern and length, with its range of piece ranks and its first sequence and offset."""
    rows, next_rank, sequence_id = [], {}, 0
    for length_counts, n_sequences in patterns:
        offset = 0
        for length, count in sorted(length_counts.items(), reverse=True):
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + count * n_sequences
            rows.append(
                dict(
                    zip(
                        _SLOT_FIELDS,
                        (
                            length,
                            first_rank,
                            next_rank[length],
                            count,
                            sequence_id,
                            offset,
                        ),
                    )
                )
            )
            offset += count * length
        sequence_id += n_sequences
    return pa.Table.from_pylist(
        rows, pa.schema((name, pa.int64()) for name in _SLOT_FIELDS)
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, n_classes: int = LENGTH_CLASSES
) -> DataFrame:
    """Assign each row of ``pieces`` a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises
    ``ValueError``. Other columns pass through, but existing ``sequence_id`` and ``offset`` columns are replaced.
    Sequences are contiguous from offset 0. Duplicate rows and null ids are packed like any other row. Pieces
    of equal length are ordered by a hash of the id, so results are deterministic. Empty input gives empty
    output. Raising ``n_classes``, the number of length classes, slows planning but may save a few sequences.
    """
    pieces = materialise(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    slot_table = _build_slot_table(plan_sequences(histogram, capacity, n_classes))
    plan = pieces.sparkSession.createDataFrame(slot_table)

    hashed = pieces.select(
        "length", xxhash64("doc_id", "piece").alias("draw"), struct("*").alias("row")
    )
    bucketed = with_columns(
        hashed, stretch=f"pmod(draw, {math.isqrt(max(histogram.values(), default=1))})"
    )
    ranked = with_exclusive_prefix_sum(
        bucketed, ["length"], ["draw", "xxhash64(to_json(row))"], "1"
    )
    joined = ranked.join(
        broadcast(plan) if len(slot_table) <= MAX_BROADCAST_SLOTS else plan, "length"
    )
    return joined.filter(
        "total_before >= first_rank AND total_before < end_rank"
    ).selectExpr(
        "row.*",
        "first_sequence + (total_before - first_rank) div copies AS sequence_id",
        "first_offset + (total_before - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed ``tokenize_into_pieces`` output into one row per sequence.

    Each row has the concatenated token ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces.
    A group is a single sequence, so its token count is bounded by the capacity.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
