"""Exact token counts for byte-level BPE tokenizers, without materialising the tokens.

The tokenizer file is compiled into two stages. The first replaces the pre-tokenizer regex: it marks
piece (pre-token) boundaries, which depend only on the classes of a few neighbouring characters. The
second is the ``transducer`` built from the merges. Texts are split into chunks that it processes in
lockstep, so one very long text vectorises as well as many short ones. No shuffle is needed.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers.pre_tokenizers import ByteLevel

from carepanel.llm.arrays import (
    flatten_bytes,
    changes,
    lengths_to_offsets,
    slice_by_size,
    expand_ranges,
    split_batches,
    segment_sums,
)
from carepanel.llm.corpus import select_id_and_valid_utf8
from carepanel.llm.exchange import limit_arrow_batch_size, cache_per_worker
from carepanel.llm.transducer import (
    ADDED_TOKEN,
    ENDS_PIECE,
    NOTHING,
    MergeTransducer,
    cumulative_token_counts,
)

# Suffixes that the pre-tokenizer regex keeps attached to a preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_BATCH_BYTES = 1 << 20
_MAX_STATES = 200_000


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = (
        model["type"] != "BPE"
        or config["normalizer"]
        or (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or any(model.get(option) for option in model_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
    if unsupported:
        raise ValueError(
            "Only plain byte-level BPE tokenizers, with the standard split pattern, can be compiled."
        )


def _parse_merges(model: dict) -> list[tuple[bytes, bytes]]:
    """Decode the merge table to bytes. The file stores printable bytes as is and maps the rest to U+0100 onwards."""
    unprintable = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = {0x100 + index: byte for index, byte in enumerate(unprintable)}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return [
        tuple(token.translate(byte_decoder).encode("latin-1") for token in pair)
        for pair in pairs
    ]


class TokenCounter:
    """Token counter compiled from the contents of a tokenizer JSON file."""

    def __init__(self, tokenizer_json: str, chunk_bytes: int = 128) -> None:
        config = json.loads(tokenizer_json)
        added_tokens = sorted(
            (token["content"].encode() for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._added = re.compile(b"|".join(map(re.escape, added_tokens)) or b"(?!)")
        self._machine = MergeTransducer(_parse_merges(config["model"]))
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)
        self._chunk_bytes = chunk_bytes

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return each character's class. Cache misses query ``tokenizers``, whose Unicode version may differ from Python's."""
        classes = self._classes.take(code_points)
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        if classes.all():
            return classes
        for code_point in np.unique(code_points[classes == _UNSEEN]).tolist():
            samples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}.items()
            matches = (
                char_class
                for char_class, sample in samples
                if len(pre_tokenizer.pre_tokenize_str(sample + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _SPACE)
        return self._classes.take(code_points)

    def _piece_starts(
        self, code_points: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of piece starts, with an extra entry for the end. Context never crosses a boundary."""
        classes = self._classes_of(code_points)
        starts = np.append(changes(classes), True)
        # The last whitespace character before non-whitespace is split off, and joins the next piece if it is a space.
        last_space = (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
        )
        starts[:-2] |= last_space
        starts[1:-1] &= ~(last_space & (code_points[:-1] == ord(" ")))
        starts |= is_boundary
        apostrophes = np.flatnonzero((code_points == ord("'")) & starts[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            starts[matches + 1], starts[matches + len(suffix) + 1] = False, True
        return starts

    def _symbols(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        raw = data.tobytes()
        text_spans = (
            zip(offsets[:-1].tolist(), offsets[1:].tolist())
            if self._added.search(raw)
            else ()
        )
        added_spans = np.array(
            [
                match.span()
                for span in text_spans
                for match in self._added.finditer(raw, *span)
            ],
            int,
        ).reshape(-1, 2)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[added_spans.ravel()] = True
        is_lead_byte = np.append(data & 0xC0 != 0x80, True)
        starts = np.zeros(len(data) + 1, bool)
        starts[is_lead_byte] = self._piece_starts(
            np.frombuffer(raw.decode().encode("utf-32-le"), "<u4"),
            is_boundary[is_lead_byte],
        )
        symbols = data + starts[1:] * np.uint16(ENDS_PIECE)
        symbols[
            expand_ranges(added_spans[:, 0], added_spans[:, 1] - added_spans[:, 0])
        ] = NOTHING
        symbols[added_spans[:, 0]] = ADDED_TOKEN
        return symbols

    def _count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        if len(self._machine.pending) > _MAX_STATES:
            self._machine.forget()
        lengths = np.diff(offsets)
        chunk_offsets = lengths_to_offsets(lengths // self._chunk_bytes + 1)
        chunks = np.full((chunk_offsets[-1], self._chunk_bytes), NOTHING, np.uint16)
        chunks.ravel()[
            expand_ranges(chunk_offsets[:-1] * self._chunk_bytes, lengths)
        ] = self._symbols(data, offsets)
        return np.diff(
            cumulative_token_counts(self._machine, chunks)[chunk_offsets[1:] - 1],
            prepend=0,
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        data, offsets = flatten_bytes(texts)
        segment_offsets = offsets
        if len(data) > 2 * _BATCH_BYTES and b" " not in self._added.pattern:
            # A space after a visible ASCII character always starts a piece, so long texts can safely be split there.
            split_points = (
                np.flatnonzero(
                    (data[1:] == ord(" ")) & (data[:-1] > ord(" ")) & (data[:-1] < 0x7F)
                )
                + 1
            )
            segment_offsets = np.sort(
                np.append(offsets, split_points[changes(split_points // _BATCH_BYTES)])
            )
        counts = np.zeros(len(segment_offsets) - 1, np.int64)
        for segments in slice_by_size(np.diff(segment_offsets), 2 * _BATCH_BYTES):
            bounds = segment_offsets[segments.start : segments.stop + 1]
            counts[segments] = self._count(
                data[bounds[0] : bounds[-1]], bounds - bounds[0]
            )
        return segment_sums(counts, np.searchsorted(segment_offsets, offsets))


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 1024
) -> DataFrame:
    """Return each document's UTF-8 byte count and token count, and whether it exceeds ``max_tokens``.

    Counts match the ``tokenizers`` library without BOS and EOS tokens; as in the library, the string
    of an added token counts as a single token. The tokenizer file is read on the driver.

    Every input row produces one output row, including duplicates and rows with a null id. A null text
    is treated as empty. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _check_supported(json.loads(tokenizer_json))
    limit_arrow_batch_size(docs.sparkSession)
    get_counter = cache_per_worker(docs.sparkSession, TokenCounter, tokenizer_json)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            sizes = {
                "n_bytes": np.diff(flatten_bytes(batch["text"])[1]),
                "n_tokens": get_counter().count(batch["text"]),
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **sizes})

    token_counts = select_id_and_valid_utf8(docs).mapInArrow(
        count_partition, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
    return token_counts.withColumn("over_limit", col("n_tokens") > max_tokens)
