"""Format conversations for training, with loss masks and attachment metadata."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carepanel.llm.chat_template import (
    BOS_TOKEN,
    AttachmentTokenCosts,
    TurnWriter,
    parse_turns,
    unescape,
)
from carepanel.operators.relational import union_by_name, aggregate_by

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

_SEGMENT_SCHEMA = """conv_id bigint, segment struct<block: bigint, part: int>, is_whole boolean, text string,
    loss_spans array<struct<start: bigint, stop: bigint>>,
    attachments array<struct<position: bigint, kind: string, uri: string, tokens: bigint>>"""
_DIGEST_SCHEMA = """digest struct<n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string,
    formatted_chars: bigint>"""
_MAX_BLOCK_ID = 2**63 - 1
_ROW_BATCH_SIZE = 64


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a ``parts`` column that wraps each turn's ``text`` in a single text part."""
    return turns.withColumn(
        "parts", array(struct(lit("text").alias("type"), col("text").alias("text")))
    )


def _stream_rows(
    df: DataFrame, func: Callable[[Iterable[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, streaming rows in small batches without materialising the partition."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, _ROW_BATCH_SIZE)
            for batch in batches
            for offset in range(0, len(batch), _ROW_BATCH_SIZE)
        )
        for results in batched(
            func(row for chunk in chunks for row in chunk.to_pylist()), _ROW_BATCH_SIZE
        ):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return df.mapInArrow(process_batches, output_schema)


def _stream_groups(
    df: DataFrame,
    keys: list[str],
    order_by: list,
    func: Callable[[Iterable[dict]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and stream each group's rows through ``func``, sorted by ``order_by``."""

    def process_groups(sorted_rows: Iterable[dict]) -> Iterator[dict]:
        for _, group in groupby(sorted_rows, key=itemgetter(*keys)):
            yield from func(group)

    return _stream_rows(
        df.repartition(*keys).sortWithinPartitions(*keys, *order_by),
        process_groups,
        schema,
    )


def _format_segments(
    rows: Iterable[dict], token_costs: AttachmentTokenCosts, segment_chars: int
) -> Iterator[dict]:
    """Format one block of turns into segments.

    A conversation's first block starts with a header row that indicates whether it is the only block.
    """
    segment = None
    part_index = 0
    prefix = ""
    is_only_block = False
    for row in rows:
        if row["is_only_block"] is not None:
            prefix = BOS_TOKEN
            is_only_block = row["is_only_block"]
            continue
        if segment and len(segment["text"]) >= segment_chars:
            yield segment
            segment = None
            part_index = part_index + 1
            prefix = ""
        if segment is None:
            metadata = {
                "conv_id": row["conv_id"],
                "segment": (row["block"], part_index),
                "is_whole": False,
            }
            segment = metadata | {"text": prefix, "loss_spans": [], "attachments": []}
        rendered, offset = TurnWriter(row["role"], token_costs).write(
            row["parts"] or ()
        ), len(segment["text"])
        segment["text"] += rendered.text
        segment["loss_spans"] += [
            (offset + start, offset + stop) for start, stop in rendered.loss_spans
        ]
        segment["attachments"] += [
            (offset + position, *details) for position, *details in rendered.attachments
        ]
    yield segment | {"is_whole": is_only_block and part_index == 0}


def format_conversations(
    turns: DataFrame,
    token_costs: AttachmentTokenCosts = AttachmentTokenCosts(),
    segment_turns: int = 1024,
    segment_chars: int = 1 << 18,
) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART_SCHEMA``).

    A conversation normally produces one row with ``is_whole`` set. Very long conversations are split at
    turn boundaries, at multiples of ``segment_turns`` and after ``segment_chars`` characters. Concatenating
    ``text`` in ``segment`` order gives the full conversation. ``loss_spans`` cover the assistant's text, as
    zero-based code point offsets. ``attachments`` holds the position, kind, URI and token count of each
    placeholder, and ``attachment_tokens`` is the sum of those counts.

    Null texts, parts and roles are treated as empty, and parts may omit fields. Null turn numbers sort
    last, ties are broken by role and content, and duplicate rows are preserved. Rows with a null ID form
    one conversation. Other columns are ignored, and empty input produces empty output.
    """
    rows = turns.select(
        col("conv_id").cast("bigint"),
        expr(f"coalesce(bigint(turn) div {segment_turns}, {_MAX_BLOCK_ID})").alias(
            "block"
        ),
        "turn",
        coalesce(col("role").cast("string"), lit("")).alias("role"),
        "parts",
    )
    headers = aggregate_by(
        rows, ["conv_id"], block="min(block)", is_only_block="min(block) = max(block)"
    )
    rows = union_by_name([rows, headers])
    order_by = [*map(asc_nulls_last, ("is_only_block", "turn")), "role", "parts"]
    segments = _stream_groups(
        rows,
        ["conv_id", "block"],
        order_by,
        lambda group: _format_segments(group, token_costs, segment_chars),
        _SEGMENT_SCHEMA,
    )
    return segments.withColumn(
        "attachment_tokens",
        expr("aggregate(attachments.tokens, 0L, (sum, n) -> sum + n)"),
    )


def _compute_digest(segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for segment in segments:
        if segment.get("digest"):
            return segment
        for role, text in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["start"] : span["stop"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(segment["text"])
    digest = totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": segment["conv_id"], "digest": digest}


def compute_round_trip_digests(segments: DataFrame) -> DataFrame:
    """Compute sizes and SHA-256 digests per conversation to verify that formatting is lossless.

    ``turns_sha256`` hashes each parsed turn as role, line feed, text, line feed. ``loss_sha256`` hashes
    the unescaped text within the loss spans. Single-segment conversations are hashed before the shuffle.
    Hashing is order-dependent, so all segments of a longer conversation stream through one task.
    """
    partially_hashed = _stream_rows(
        segments.select("conv_id", "segment", "is_whole", "text", "loss_spans"),
        lambda rows: (
            _compute_digest([row]) if row["is_whole"] else row for row in rows
        ),
        f"{_SEGMENT_SCHEMA}, {_DIGEST_SCHEMA}",
    )
    digests = _stream_groups(
        partially_hashed,
        ["conv_id"],
        ["segment"],
        lambda group: [_compute_digest(group)],
        f"conv_id bigint, {_DIGEST_SCHEMA}",
    )
    return digests.select("conv_id", "digest.*")
