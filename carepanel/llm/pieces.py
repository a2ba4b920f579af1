"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

import json
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from carepanel.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    hash_spans,
    lengths_to_offsets,
    lengths_to_parent_indices,
    expand_ranges,
    split_batches,
    segment_sums,
)
from carepanel.llm.corpus import select_id_and_valid_utf8
from carepanel.llm.exchange import limit_arrow_batch_size, cache_per_worker

# Normalizer and pre-tokenizer steps of tokenizers that lowercase words and drop the whitespace between them.
_WORD_LEVEL_STEPS = [
    ("NFC", None),
    ("Replace", r"\s+"),
    ("Lowercase", None),
    ("Split", r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"),
    ("ByteLevel", None),
]
_PLAIN_WORD_PATTERN = re.compile(r"([a-zß-öø-ÿ]+)([!#$%&*,.:;?]*)")
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_BATCH_BYTES = 2 << 20
_REMEMBERED_WORDS = 500_000


def _is_word_level_tokenizer(description: dict) -> bool:
    normalizers = (description["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (description["pre_tokenizer"] or {}).get("pretokenizers", [])
    steps = [
        (step["type"], step.get("pattern", {}).get("Regex"))
        for step in normalizers + pre_tokenizers
    ]
    return (
        steps == _WORD_LEVEL_STEPS
        and (
            normalizers[1]["content"],
            pre_tokenizers[0]["behavior"],
            pre_tokenizers[0]["invert"],
        )
        == (" ", "Removed", True)
        and not pre_tokenizers[1]["add_prefix_space"]
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            for token in description["added_tokens"]
        )
    )


class CachingEncoder:
    """Batch text encoder that caches token ids per word when the tokenizer encodes words independently."""

    def __init__(self, tokenizer_json: str) -> None:
        self.by_words = _is_word_level_tokenizer(json.loads(tokenizer_json))
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Entry 0 is a sentinel (the empty word, with the maximum hash) that keeps every binary search in bounds.
        self._words = pa.array([""])
        self._ids = np.zeros(0, "<u4")
        self._offsets = np.zeros(2, np.int64)
        self._hashes = np.array([np.iinfo(np.uint64).max], np.uint64)
        self._by_hash = np.zeros(1, np.int32)

    def _learn(self, words: pa.Array) -> None:
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        byte_level_map = {
            codepoint: pre_tokenize(chr(codepoint))[0][0]
            for codepoint in range(0x100)
            if _PLAIN_WORD_PATTERN.match(chr(codepoint))
        }

        def encode_word(word: str) -> list[int]:
            # Fast path: normalization and pre-tokenization dominate the library's runtime but are trivial for plain words.
            if plain_match := _PLAIN_WORD_PATTERN.fullmatch(word.lower()):
                return [
                    token.id
                    for part in plain_match.groups()
                    if part
                    for token in tokenize(part.translate(byte_level_map))
                ]
            return self._tokenizer.encode(word, add_special_tokens=False).ids

        encoded = list(map(encode_word, words.to_numpy(zero_copy_only=False)))
        self._offsets = np.append(
            self._offsets,
            len(self._ids) + np.fromiter(map(len, encoded), np.int64).cumsum(),
        )
        self._ids = np.append(
            self._ids, np.fromiter(chain.from_iterable(encoded), "<u4")
        )

    def _entries_of(self, words: pa.Array) -> np.ndarray:
        """Return each distinct word's cache index, encoding any misses. Hash lookups are verified by string comparison."""
        data, offsets = flatten_bytes(words)
        hashes = hash_spans(data, offsets[:-1], np.diff(offsets))
        order = np.argsort(hashes)
        entries = np.empty(len(words), np.int64)
        entries[order] = self._by_hash[np.searchsorted(self._hashes, hashes[order])]
        misses = order[
            pc.not_equal(self._words.take(entries), words).to_numpy(
                zero_copy_only=False
            )[order]
        ]
        entries[misses] = len(self._words) + np.arange(len(misses))
        self._learn(words.take(misses))
        # Words seen first tend to be the most frequent, so a full cache stops growing rather than evicting them.
        if len(to_cache := misses[: _REMEMBERED_WORDS - len(self._words)]):
            insert_positions = np.searchsorted(self._hashes, hashes[to_cache])
            self._hashes = np.insert(self._hashes, insert_positions, hashes[to_cache])
            self._by_hash = np.insert(
                self._by_hash, insert_positions, entries[to_cache]
            )
            self._words = pa.concat_arrays([self._words, words.take(to_cache)])
        return entries

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        vocabulary = pc.dictionary_encode(words.flatten())
        entries = self._entries_of(vocabulary.dictionary).take(
            vocabulary.indices.to_numpy()
        )
        # Otherwise Arrow's pool retains the hash table's memory, which the NumPy arrays below can't reuse.
        pa.default_memory_pool().release_unused()
        starts = self._offsets.take(entries)
        counts = self._offsets.take(entries + 1) - starts
        ids = self._ids.take(expand_ranges(starts, counts))
        self._offsets = self._offsets[: len(self._words) + 1]
        self._ids = self._ids[: self._offsets[-1]]
        return ids, segment_sums(
            counts, lengths_to_offsets(words.value_lengths().to_numpy())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if self.by_words:
            return self._encode_words(texts)
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [np.array(encoding.ids, "<u4") for encoding in encodings]
        return np.concatenate(ids), np.array([len(text_ids) for text_ids in ids])


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_token_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it into pieces of ``capacity`` tokens.

    The last piece may be shorter. ``piece`` is zero-based, ``start`` is its token offset in the document,
    and ``ids`` holds little-endian uint32 token ids. The tokenizer file is read on the driver.

    Every input row produces its own pieces, including duplicates and rows with a null id. A null or
    empty text produces only ``eos_token_id``. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    limit_arrow_batch_size(docs.sparkSession)
    get_encoder = cache_per_worker(docs.sparkSession, CachingEncoder, tokenizer_json)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(
            batches, _BATCH_BYTES if get_encoder().by_words else _BATCH_BYTES // 4
        ):
            ids, counts = get_encoder().encode(batch["text"])
            ids = np.insert(ids, np.cumsum(counts), eos_token_id)
            n_pieces = counts // capacity + 1
            rows = lengths_to_parent_indices(n_pieces)
            piece_indices = expand_ranges(0, n_pieces)
            lengths = np.minimum(counts[rows] + 1 - piece_indices * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
                }
            )

    return select_id_and_valid_utf8(docs).mapInArrow(tokenize_batches, _PIECE_SCHEMA)
