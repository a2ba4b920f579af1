"""Script-aware word tokenization, where a word is a run of letters from a single Unicode script."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from carepanel.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    expand_ranges,
    find_spans,
)

# Unicode blocks of each script, as inclusive code point ranges. All other letters map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": (
        (0x41, 0x2FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x370, 0x3FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x400, 0x52F), (0xA640, 0xA69F)),
    "Armenian": ((0x530, 0x58F),),
    "Hebrew": ((0x590, 0x5FF), (0xFB1D, 0xFB4F)),
    "Arabic": (
        (0x600, 0x6FF),
        (0x750, 0x77F),
        (0x8A0, 0x8FF),
        (0xFB50, 0xFDFF),
        (0xFE70, 0xFEFF),
    ),
    "Devanagari": ((0x900, 0x97F),),
    "Bengali": ((0x980, 0x9FF),),
    "Gurmukhi": ((0xA00, 0xA7F),),
    "Gujarati": ((0xA80, 0xAFF),),
    "Oriya": ((0xB00, 0xB7F),),
    "Tamil": ((0xB80, 0xBFF),),
    "Telugu": ((0xC00, 0xC7F),),
    "Kannada": ((0xC80, 0xCFF),),
    "Malayalam": ((0xD00, 0xD7F),),
    "Sinhala": ((0xD80, 0xDFF),),
    "Thai": ((0xE00, 0xE7F),),
    "Lao": ((0xE80, 0xEFF),),
    "Tibetan": ((0xF00, 0xFFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF), (0x2D00, 0x2D2F)),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7FF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}
NO_LETTER = 0
OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
MARK = len(SCRIPT_RANGES) + 2


def build_script_table() -> np.ndarray:
    """Build a lookup table from code point to 1-based script ID, ``NO_LETTER`` or ``MARK``."""
    table = np.full(0x110000, OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            table[first : last + 1] = script_id
    table *= np.char.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))
    table[
        [
            code_point
            for code_point in range(0x300, 0x1F000)
            if unicodedata.category(chr(code_point))[0] == "M"
        ]
    ] = MARK
    return table


class Words(NamedTuple):
    """The words of a batch of texts, dictionary-encoded against a vocabulary of distinct lowercase spellings."""

    start: np.ndarray
    length: np.ndarray
    script: np.ndarray
    entry: np.ndarray
    text_offsets: np.ndarray
    spellings: np.ndarray
    spelling_lengths: np.ndarray

    def part(self, word_slice: slice) -> "Words":
        """Return a slice of consecutive words as a single text with its own vocabulary."""
        used_entries, entry = np.unique(self.entry[word_slice], return_inverse=True)
        lengths = self.spelling_lengths[used_entries]
        spellings = self.spellings[
            expand_ranges(
                lengths_to_offsets(self.spelling_lengths)[used_entries], lengths
            )
        ]
        sliced_columns = (
            column[word_slice] for column in (self.start, self.length, self.script)
        )
        return Words(
            *sliced_columns, entry, np.array([0, len(entry)]), spellings, lengths
        )


def split_words(texts: pa.Array, script_table: np.ndarray) -> Words:
    """Tokenize texts using a table from ``build_script_table``. Positions are code point offsets within each text."""
    code_points = np.frombuffer(
        flatten_bytes(pc.utf8_lower(texts))[0].tobytes().decode().encode("utf-32-le"),
        "<u4",
    )
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    script_ids = script_table.take(code_points)
    if (is_mark := script_ids == MARK).any():
        starts, lengths, _ = find_spans(is_mark, offsets)
        script_ids[is_mark] = np.repeat(
            np.where(np.isin(starts, offsets), NO_LETTER, script_ids[starts - 1]),
            lengths,
        )
    starts, lengths, text_offsets = find_spans(script_ids, offsets)
    vocabulary = pc.dictionary_encode(
        to_binary_array(
            code_points[script_ids != NO_LETTER], lengths_to_offsets(lengths)
        )
    )
    spellings, spelling_offsets = flatten_bytes(vocabulary.dictionary)
    return Words(
        start=starts - np.repeat(offsets[:-1], np.diff(text_offsets)),
        length=lengths,
        script=script_ids[starts],
        entry=vocabulary.indices.to_numpy(),
        text_offsets=text_offsets,
        spellings=spellings.view("<u4"),
        spelling_lengths=np.diff(spelling_offsets) // 4,
    )
