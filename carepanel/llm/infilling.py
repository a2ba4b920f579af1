"""Fill-in-the-middle (FIM): reorder texts to train a model on infilling (Bavarian et al., 2022).

Each batch of texts is processed as one byte buffer. All bytes of a prefix, middle or suffix shift by
the same offset, so the cumulative sum of a difference array with three entries per text gives every
byte's output index, and a scatter copies them. Restoring gathers from the same indices. The transform
is fully vectorised and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    lit,
    sha2,
    when,
)

from carepanel.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    split_batches,
    find_word_spans,
)
from carepanel.llm.corpus import select_id_and_text, text_or_empty

SPLIT_UNITS = ("line", "word", "character")
FIM_FORMATS = ("plain", "psm", "spm")

# Output order of prefix (0), middle (1) and suffix (2) for each format.
_PART_ORDERS = np.array([[0, 1, 2], [0, 2, 1], [2, 0, 1]])
_PLAIN_INDEX = FIM_FORMATS.index("plain")
_BATCH_BYTES = 1 << 21
_COPY_CHUNK_BYTES = 1 << 16
_FIM_SCHEMA = "doc_id bigint, n_units bigint, form string, prefix_chars bigint, middle_chars bigint, output binary"


@dataclass(frozen=True)
class InfillingConfig:
    """Configuration for how texts are split and which sentinels delimit the parts.

    Texts are split at ``unit`` boundaries. ``rate`` percent of them are transformed, and ``suffix_first_rate``
    percent of those start with the suffix. ``sentinels`` precede the prefix, middle and suffix respectively.
    """

    unit: str = "line"
    seed: int = 7
    rate: int = 100
    suffix_first_rate: int = 50
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if self.unit not in SPLIT_UNITS:
            raise ValueError(f"unit must be one of {SPLIT_UNITS}, not {self.unit!r}.")
        is_nested = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        pairs = product(self.sentinels, repeat=2)
        if is_nested or any(
            right.startswith(left[i:])
            for left, right in pairs
            for i in range(1, len(left))
        ):
            raise ValueError(
                "Sentinels must not contain or overlap each other, or text beside one could fake another."
            )

    @property
    def marks(self) -> list[bytes]:
        return [sentinel.encode() for sentinel in self.sentinels]


def _find_unit_starts(data: np.ndarray, offsets: np.ndarray, unit: str) -> np.ndarray:
    """Return each unit's start offset, plus the final end offset. Whitespace belongs to the preceding word."""
    is_start = np.zeros(len(data) + 1, bool)
    if unit == "line":
        is_start[1:] = data == ord("\n")
    elif unit == "word":
        is_start[find_word_spans(data, offsets)[0]] = True
    else:
        is_start[:-1] = data & 0xC0 != 0x80
    is_start[offsets] = True
    return np.flatnonzero(is_start)


def _compute_layout(
    lengths: np.ndarray, formats: np.ndarray, sentinels: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the output start positions of each text's prefix, middle and suffix, and the output row offsets."""
    output_lengths = lengths + np.outer(
        formats != _PLAIN_INDEX, [len(sentinel) for sentinel in sentinels]
    )
    bounds = lengths_to_offsets(
        np.take_along_axis(output_lengths, _PART_ORDERS[formats], axis=1).ravel()
    )
    ends = np.empty_like(lengths)
    np.put_along_axis(ends, _PART_ORDERS[formats], bounds[1:].reshape(-1, 3), axis=1)
    return ends - lengths, bounds[::3]


def _iter_copy_indices(
    lengths: np.ndarray, output_starts: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each chunk of the text buffer as a slice, with the output index of each of its bytes."""
    bounds = lengths_to_offsets(lengths.ravel())
    shift_deltas = np.diff(output_starts.ravel() - bounds[:-1], prepend=0)
    carry = 0
    for start in range(0, bounds[-1], _COPY_CHUNK_BYTES):
        stop = min(start + _COPY_CHUNK_BYTES, bounds[-1])
        parts = slice(*np.searchsorted(bounds[:-1], [start, stop]))
        differences = np.zeros(stop - start, np.int64)
        np.add.at(differences, bounds[parts] - start, shift_deltas[parts])
        shifts = carry + np.cumsum(differences)
        carry = shifts[-1]
        yield slice(start, stop), np.arange(start, stop) + shifts


def _encode_formats(format_names: pa.Array) -> np.ndarray:
    return pc.index_in(format_names, pa.array(FIM_FORMATS)).fill_null(-1).to_numpy()


def _apply_fim_to_batch(
    batch: pa.RecordBatch, config: InfillingConfig
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(batch["text"])
    unit_starts = _find_unit_starts(data, offsets, config.unit)
    unit_offsets = np.searchsorted(unit_starts, offsets)
    n_units = np.diff(unit_offsets)
    formats = _encode_formats(batch["form"])
    split_points = np.sort(
        [batch[name].to_numpy() % (n_units + 1) for name in ("one_cut", "other_cut")],
        axis=0,
    )
    lengths = np.diff(
        np.column_stack(
            [offsets[:-1], *unit_starts[unit_offsets[:-1] + split_points], offsets[1:]]
        )
    )

    output_starts, output_offsets = _compute_layout(lengths, formats, config.marks)
    output = np.empty(output_offsets[-1], np.uint8)
    for chunk, indices in _iter_copy_indices(lengths, output_starts):
        output[indices] = data[chunk]
    for part, sentinel in enumerate(config.marks):
        output[
            output_starts[formats != _PLAIN_INDEX, part, None]
            + np.arange(-len(sentinel), 0)
        ] = np.frombuffer(sentinel, np.uint8)

    char_counts = (
        pc.utf8_length(
            to_binary_array(data, lengths_to_offsets(lengths.ravel())).view(pa.string())
        )
        .to_numpy()
        .reshape(-1, 3)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_units": n_units,
            "form": batch["form"],
            "prefix_chars": pa.array(
                char_counts[:, 0], pa.int64(), mask=formats == _PLAIN_INDEX
            ),
            "middle_chars": pa.array(
                char_counts[:, 1], pa.int64(), mask=formats == _PLAIN_INDEX
            ),
            "output": to_binary_array(output, output_offsets),
        }
    )


def _restore_texts(
    outputs: pa.Array, format_names: pa.Array, sentinels: list[bytes]
) -> pa.Array:
    data, offsets = flatten_bytes(outputs)
    formats = _encode_formats(format_names)
    sizes = np.diff(offsets)
    sentinel_starts = np.column_stack(
        [pc.find_substring(outputs, sentinel).to_numpy() for sentinel in sentinels]
    ).astype(np.int64)
    sentinel_lengths = np.outer(
        formats != _PLAIN_INDEX, [len(sentinel) for sentinel in sentinels]
    )
    sentinel_starts[formats == _PLAIN_INDEX] = 0
    ordered_starts = np.take_along_axis(sentinel_starts, _PART_ORDERS[formats], axis=1)
    lengths = np.empty_like(sentinel_starts)
    np.put_along_axis(
        lengths,
        _PART_ORDERS[formats],
        np.diff(ordered_starts, append=sizes[:, None]),
        axis=1,
    )
    is_valid = (
        (formats >= 0)
        & (ordered_starts[:, 0] == 0)
        & (lengths >= sentinel_lengths).all(axis=1)
    )
    lengths = (lengths - sentinel_lengths) * is_valid[:, None]

    texts = np.empty(lengths.sum(), np.uint8)
    for chunk, indices in _iter_copy_indices(
        lengths, offsets[:-1, None] + sentinel_starts + sentinel_lengths
    ):
        texts[chunk] = data[indices]
    return pc.if_else(
        is_valid, to_binary_array(texts, lengths_to_offsets(lengths.sum(axis=1))), None
    )


def apply_fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Return each ``doc_id`` with its FIM-transformed ``output``, ``n_units``, format (``form``) and split positions.

    The ``psm`` format is prefix, suffix, middle, each preceded by its sentinel; ``spm`` starts with the suffix.
    ``prefix_chars`` and ``middle_chars`` count code points. Split points and format derive from the SHA-256 of
    ``<seed>:<doc_id>``, so they are stable across runs and partitionings. Equal split points give an empty middle.

    A text that is null, is empty or contains a sentinel stays ``plain``: its output is the text (empty for null),
    and both character counts are null. A null id is hashed as an empty string. Each input row produces one
    output row, duplicates produce identical rows, and empty input produces empty output. Other columns are
    ignored. Very long texts are copied in chunks and need a few times their size in memory.
    """
    digest = sha2(
        concat(lit(f"{config.seed}:"), coalesce(col("doc_id").cast("string"), lit(""))),
        256,
    )
    random_ints = [
        conv(digest.substr(8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)
    ]
    is_plain = (col("text") == "") | (random_ints[2] % 100 >= config.rate)
    for sentinel in config.sentinels:
        is_plain |= col("text").contains(sentinel)
    fim_format = (
        when(is_plain, "plain")
        .when(random_ints[3] % 100 < config.suffix_first_rate, "spm")
        .otherwise("psm")
    )
    prepared = select_id_and_text(docs).withColumns(
        {
            "form": fim_format,
            "one_cut": random_ints[0],
            "other_cut": random_ints[1],
            "text": text_or_empty().cast("binary"),
        }
    )

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _apply_fim_to_batch(batch, config)
            for batch in split_batches(batches, _BATCH_BYTES)
        )

    return prepared.mapInArrow(transform_partition, _FIM_SCHEMA).withColumn(
        "output", col("output").cast("string")
    )


def restored(
    output: Column, fim_format: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the original text, byte for byte, from an output of ``apply_fill_in_middle``.

    The result is null if the format is unknown, or if its sentinels are missing or out of order, as can
    happen in model-generated output. A null output is treated as empty.
    """

    @arrow_udf("binary")
    def restore_udf(outputs: pa.Array, format_names: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"text": outputs, "form": format_names})], _BATCH_BYTES
        )
        return pa.concat_arrays(
            [
                _restore_texts(batch["text"], batch["form"], config.marks)
                for batch in batches
            ]
        )

    return restore_udf(coalesce(output, lit("")).cast("binary"), fim_format).cast(
        "string"
    )
