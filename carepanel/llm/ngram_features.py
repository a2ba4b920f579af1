"""Hashed binary n-gram features over a text's words and word shapes.

Word n-grams capture topic; shape n-grams capture style. A word's shape is the byte class of its first,
middle and last byte, plus whether the word repeats earlier text. Any long text contains every shape,
so a shape n-gram emits one feature for each relative frequency threshold that it reaches.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carepanel.llm.arrays import (
    ascii_lower,
    flatten_bytes,
    combine_hashes,
    changes,
    hash_spans,
    lengths_to_parent_indices,
    find_runs,
    find_word_spans,
)

WORD_SLOTS = 1 << 18
SHAPE_SLOTS = 1 << 15
SLOTS = WORD_SLOTS + SHAPE_SLOTS
SHARE_THRESHOLDS = (1 / 32, 1 / 16, 1 / 8, 1 / 4, 1 / 2)

_SLOT_BITS = 32
_REPEAT_WINDOW_WORDS = 4


def _build_byte_class_table() -> np.ndarray:
    """Map each byte to a class: lowercase (including non-ASCII), uppercase or digit. Other bytes map to themselves."""
    byte_classes = np.arange(256, dtype=np.int64)
    for first, last in ("az", "AZ", "09"):
        byte_classes[ord(first) : ord(last) + 1] = ord(first)
    byte_classes[0x80:] = ord("a")
    return byte_classes


def _is_repeat(hashes: np.ndarray) -> np.ndarray:
    return ~changes(
        np.maximum.accumulate(pc.dictionary_encode(pa.array(hashes)).indices.to_numpy())
    )


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct feature indices as a flat array with offsets. Every text has at least one."""
    data, offsets = flatten_bytes(texts)
    starts, lengths, word_offsets = find_word_spans(data, offsets)
    n_words = np.diff(word_offsets)
    word_rows = lengths_to_parent_indices(n_words)
    text_rows = np.arange(len(texts))
    has_previous = ~changes(word_rows)

    def lag(values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * has_previous

    def pack_keys(
        rows: np.ndarray, hashes: np.ndarray, first_slot: int, n_slots: int
    ) -> np.ndarray:
        return rows << _SLOT_BITS | first_slot + (hashes.view(np.int64) & n_slots - 1)

    ngrams = [hash_spans(ascii_lower(data), starts, lengths)]
    for _ in range(1, _REPEAT_WINDOW_WORDS):
        ngrams.append(combine_hashes(lag(ngrams[-1]), ngrams[0]))
    feature_keys = [pack_keys(word_rows, ngram, 0, WORD_SLOTS) for ngram in ngrams[:2]]

    shapes = _is_repeat(combine_hashes(ngrams[-1], word_rows)).astype(np.int64)
    byte_classes = _build_byte_class_table()
    for positions in (starts, starts + lengths // 2, starts + lengths - 1):
        shapes = shapes << 8 | byte_classes.take(data.take(positions))
    for ngram in (shapes, combine_hashes(lag(shapes).view(np.uint64), shapes)):
        keys = np.sort(pack_keys(word_rows, ngram, 0, 1 << _SLOT_BITS))
        run_starts, counts = find_runs(keys)
        run_rows = keys[run_starts] >> _SLOT_BITS
        run_hashes = keys[run_starts].astype(np.uint32).astype(np.uint64)
        for level, threshold in enumerate(SHARE_THRESHOLDS):
            is_frequent = counts >= np.maximum(threshold * n_words[run_rows], 2)
            feature_keys.append(
                pack_keys(
                    run_rows[is_frequent],
                    combine_hashes(run_hashes[is_frequent], np.array([level])),
                    WORD_SLOTS,
                    SHAPE_SLOTS,
                )
            )
    feature_keys.append(
        pack_keys(
            text_rows, np.frexp(n_words)[1].astype(np.int64), WORD_SLOTS, SHAPE_SLOTS
        )
    )

    keys = np.sort(np.concatenate(feature_keys))
    keys = keys[changes(keys)]
    return keys.astype(np.int32), np.searchsorted(
        keys, np.arange(len(texts) + 1) << _SLOT_BITS
    )


def normalize_features(feature_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return feature values such that each text's word features and shape features separately have unit L2 norm."""
    group_ids = 2 * lengths_to_parent_indices(np.diff(offsets)) + (
        feature_indices >= WORD_SLOTS
    )
    return (np.maximum(np.bincount(group_ids), 1) ** -0.5).take(group_ids)
